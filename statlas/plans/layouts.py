"""Schemas of the tables passed between jobs as CSV."""

from collections.abc import Iterable

from statlas.catalog import Catalog
from statlas.plans import topics
from statlas.plans.surveys import ENTITY_COLUMNS, LEADING_COLUMNS, INTEGER_COLUMN_TYPES
from statlas.schema import (
    DECILES,
    GEOGRAPHY_COLUMNS,
    PANEL_KEY,
    PANEL_TABLE,
    SURVEY_FIELDS,
    SURVEY_KEY,
    SURVEY_TABLE,
)

ENTITIES = ("regions", "countries", "surveys", "deciles", *topics.TOPIC_TAGS)

# Columns not listed here are measures and default to double.
_COLUMN_TYPES = {
    **SURVEY_FIELDS,
    **INTEGER_COLUMN_TYPES,
    "year": "int",
    "name": "string",
    "gender": "string",
    "pop_ages": "string",
}


def table_columns(catalog: Catalog) -> dict[str, tuple[str, ...]]:
    """Return the columns of the eleven entity tables and the two wide tables, keyed by table name."""
    return {
        "regions": ("region_code", "region_name"),
        "countries": ("region_code", "country_name", "country_code"),
        "surveys": ENTITY_COLUMNS,
        "deciles": (*SURVEY_KEY, "name", "value"),
        **{
            topic: (*PANEL_KEY, *topics.measure_columns(catalog, topic).values())
            for topic in topics.WIDE_TOPICS
        },
        **{
            topic: (*PANEL_KEY, *layout.dimensions, layout.value)
            for topic, layout in topics.LONG_TOPICS.items()
        },
        PANEL_TABLE: (*PANEL_KEY, *GEOGRAPHY_COLUMNS, *catalog.measures),
        SURVEY_TABLE: tuple(
            dict.fromkeys((*LEADING_COLUMNS, *ENTITY_COLUMNS, *DECILES))
        ),
    }


def key_columns(table: str) -> tuple[str, ...]:
    """Return the table's required key columns."""
    keys = {
        "regions": ("region_code",),
        "countries": ("country_code",),
        "surveys": SURVEY_KEY,
        "deciles": (*SURVEY_KEY, "name"),
        **{
            topic: (*PANEL_KEY, *layout.dimensions)
            for topic, layout in topics.LONG_TOPICS.items()
        },
        SURVEY_TABLE: SURVEY_KEY,
    }
    return keys.get(table, PANEL_KEY)


def column_types(columns: Iterable[str]) -> dict[str, str]:
    return {name: _COLUMN_TYPES.get(name, "double") for name in columns}
