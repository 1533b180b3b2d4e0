"""Build the seven topic tables from long-format indicator rows.

Five topics have one column per measure. Life expectancy and population stay in long format, with gender
and age band as dimensions; `to_wide` pivots them to match the others.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.catalog import Catalog
from statlas.functions.values import map_codes
from statlas.operators.reshape import pivot_mean
from statlas.plans.indicators import filter_by_catalog
from statlas.schema import PANEL_KEY

# Topics in panel order, each with the suffix used to resolve column name collisions.
TOPIC_TAGS = {
    "demography": "demo",
    "economy": "econ",
    "education": "edu",
    "employment": "emp",
    "health": "health",
    "life_expectancy": "life",
    "population": "pop",
}


class LongLayout(NamedTuple):
    """Layout of a long-format topic. Its catalog labels are the prefix and dimension values joined by underscores."""

    prefix: str
    dimensions: tuple[str, ...]
    value: str


LONG_TOPICS = {
    "life_expectancy": LongLayout("life_expectancy", ("gender",), "value"),
    "population": LongLayout("pop", ("pop_ages", "gender"), "number"),
}
WIDE_TOPICS = tuple(topic for topic in TOPIC_TAGS if topic not in LONG_TOPICS)


def measure_columns(catalog: Catalog, topic: str) -> dict[str, str]:
    """Map a wide topic's indicator codes to column names, removing suffixes that resolve collisions in the panel."""
    base_names = {f"{name}_{TOPIC_TAGS[topic]}": name for name in catalog.measures}
    return {
        code: base_names.get(name, name)
        for code, name in catalog.topic(topic).measure_by_code.items()
    }


def topic_table(long_rows: DataFrame, catalog: Catalog, topic: str) -> DataFrame:
    """Build the table for `topic`. Wide topics average duplicates; long topics keep duplicates and null values."""
    if topic in LONG_TOPICS:
        return _to_long_topic(long_rows, catalog.topic(topic), LONG_TOPICS[topic])
    return pivot_mean(
        long_rows,
        PANEL_KEY,
        F.col("indicator_code"),
        "value",
        measure_columns(catalog, topic),
    )


def _to_long_topic(
    long_rows: DataFrame, topic_catalog: Catalog, layout: LongLayout
) -> DataFrame:
    label_parts = {
        entry.code: entry.label.removeprefix(f"{layout.prefix}_").split("_")
        for entry in topic_catalog
    }
    dimensions = (
        map_codes(
            F.col("indicator_code"),
            {code: parts[index] for code, parts in label_parts.items()},
        ).alias(name)
        for index, name in enumerate(layout.dimensions)
    )
    return filter_by_catalog(long_rows, topic_catalog).select(
        *PANEL_KEY, *dimensions, F.col("value").alias(layout.value)
    )


def to_wide(table: DataFrame, catalog: Catalog, topic: str) -> DataFrame:
    """Pivot a topic table to one row per country and year. Wide topics are returned unchanged."""
    if topic not in LONG_TOPICS:
        return table
    layout = LONG_TOPICS[topic]
    label = F.concat_ws("_", F.lit(layout.prefix), *layout.dimensions)
    columns = {indicator.label: indicator.measure for indicator in catalog.topic(topic)}
    return pivot_mean(table, PANEL_KEY, label, layout.value, columns)
