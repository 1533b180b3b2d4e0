"""Streaming queries over incoming indicator and survey extracts.

Each query builder returns a writer for `feeds.start` or `feeds.run_available_now`. Spark replays the
uncommitted micro-batch after a restart, so every sink here is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from statlas.catalog import STANDARD_CATALOG, Catalog
from statlas.functions.values import map_codes
from statlas.operators.joins import join_dimension
from statlas.operators.selection import last_per_key
from statlas.plans import indicators, surveys
from statlas.schema import ESTIMATE_KEY, PANEL_KEY, SERIES_KEY
from statlas.sources import filesystem
from statlas.sources.versioned import partition_values
from statlas.sources.workspace import checkpoint
from statlas.streaming.state import sum_by_key
from statlas.streaming.table import StreamTable

OBSERVATION_SCHEMA = (
    "country_code string, indicator_code string, topic string, year int, value double"
)

_TREND_CATALOG = STANDARD_CATALOG.select(["gdp", "unemp"])
_REGION_YEAR = ("region_name", "year")


def append_observations(
    extracts: DataFrame, catalog: Catalog, surveyed: DataFrame, path: str
) -> DataStreamWriter:
    """Append in-scope observations to a long-format Parquet table. The sink's log commits each batch exactly once."""
    observations = indicators.to_observations(
        indicators.filter_surveyed_countries(
            indicators.clean(extracts, catalog), surveyed
        )
    )
    topic = map_codes(F.col("indicator_code"), catalog.topic_by_code).alias("topic")
    return (
        observations.select(*SERIES_KEY, topic, "year", "value")
        .writeStream.format("parquet")
        .option("path", path)
    )


def country_sums_table(spark: SparkSession, root: str) -> StreamTable:
    """Return the table of GDP and unemployment sums and counts per surveyed country and year, with the region."""
    return StreamTable(
        spark, root, lambda df: sum_by_key(df, [*PANEL_KEY, "region_name"]), "year"
    )


def regional_trend_table(spark: SparkSession, root: str) -> StreamTable:
    """Return the table of mean GDP and unemployment per region and year, with the last update's `batch_id`."""
    return StreamTable(
        spark, root, lambda df: last_per_key(df, _REGION_YEAR, ["batch_id"])
    )


def track_regional_trend(
    extracts: DataFrame,
    geography: DataFrame,
    country_sums: StreamTable,
    trend: StreamTable,
) -> DataStreamWriter:
    """Build a query that updates a `regional_trend_table`, using a `country_sums_table` as its only state.

    A late row changes its country's mean, not the number of countries. Each batch therefore updates the country
    sums, then recomputes the regional means for the affected years from those sums rather than from earlier means.
    """
    regions = geography.select("country_code", "region_name")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_sums = checkpoint(
            join_dimension(_country_sums(batch_df), regions, ["country_code"], "inner")
        )
        country_sums.update(batch_sums, batch_id)
        affected_sums = country_sums.read().filter(
            F.col("year").isin(partition_values(batch_sums, "year"))
        )
        trend.update(
            _regional_means(affected_sums).withColumn(
                "batch_id", F.lit(batch_id).cast("bigint")
            ),
            batch_id,
        )

    return indicators.clean(extracts, _TREND_CATALOG).writeStream.foreachBatch(
        process_batch
    )


def _country_sums(extract: DataFrame) -> DataFrame:
    measures = {
        entry.measure: F.when(F.col("indicator_code") == entry.code, F.col("value"))
        for entry in _TREND_CATALOG
    }
    return (
        indicators.to_observations(extract)
        .groupBy(*PANEL_KEY)
        .agg(
            *(F.sum(value).alias(f"{name}_sum") for name, value in measures.items()),
            *(
                F.count(value).alias(f"{name}_count")
                for name, value in measures.items()
            ),
        )
    )


def _regional_means(country_sums: DataFrame) -> DataFrame:
    return country_sums.groupBy(*_REGION_YEAR).agg(
        F.avg(F.try_divide("gdp_sum", "gdp_count")).alias("average_gdp"),
        F.avg(F.try_divide("unemp_sum", "unemp_count")).alias("average_unemployment"),
    )


def estimates_table(spark: SparkSession, root: str) -> StreamTable:
    """Return the table holding the latest version of each survey estimate, partitioned by survey year."""
    return StreamTable(
        spark,
        root,
        lambda df: last_per_key(df, ESTIMATE_KEY, ["row_id"]),
        "survey_year",
    )


def upsert_estimates(
    extracts: DataFrame, table: StreamTable, rejected_path: str
) -> DataStreamWriter:
    """Upsert each batch into an `estimates_table`, writing rows with an incomplete key to `rejected_path`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = surveys.validate_estimates(batch_df)
        rejected_df.write.parquet(
            filesystem.join(rejected_path, f"batch={batch_id}"), mode="overwrite"
        )
        table.update(valid_df, batch_id)

    return surveys.clean(extracts).writeStream.foreachBatch(upsert_batch)
