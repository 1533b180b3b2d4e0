"""Streaming queries over the feed of published corrections.

A revision may arrive or be redelivered arbitrarily late. No watermark is used, because it would drop late
revisions and evict old ones from the deduplication state. The state retains one entry per revision indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from statlas.catalog import Catalog
from statlas.functions.values import all_not_null, map_codes, utc_date
from statlas.plans import revisions
from statlas.plans.revisions import VERSION_ORDER
from statlas.schema import OBSERVATION_KEY
from statlas.streaming.state import sum_by_key, deduplicate_stream
from statlas.streaming.table import StreamTable

LATE_AFTER_HOURS = 24

_VERSION_COLUMNS = ("revision_id", "published_at", "withdrawn", "value")


def _latest_per_observation(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy(*OBSERVATION_KEY).agg(
        F.max(F.struct(*VERSION_ORDER, "withdrawn", "value")).alias("latest"),
        F.sum("revision_count").alias("revision_count"),
    )
    return latest_df.select(
        *OBSERVATION_KEY,
        *(f"latest.{name}" for name in _VERSION_COLUMNS),
        "revision_count",
    )


def latest_table(spark: SparkSession, root: str) -> StreamTable:
    """Return the table of each revised observation's latest version and revision count, partitioned by year."""
    return StreamTable(spark, root, _latest_per_observation, "year")


def track_latest(feed: DataFrame, table: StreamTable) -> DataStreamWriter:
    """Build a query that merges deduplicated revisions into a `latest_table`."""
    valid_df = (
        revisions.clean(feed)
        .filter(all_not_null(OBSERVATION_KEY))
        .select(*OBSERVATION_KEY, *_VERSION_COLUMNS)
    )
    new_revisions = deduplicate_stream(valid_df).withColumn("revision_count", F.lit(1))
    return new_revisions.writeStream.outputMode("update").foreachBatch(table.update)


def activity_table(spark: SparkSession, root: str) -> StreamTable:
    """Return the table of revision, withdrawal and late-arrival counts per release day and topic."""
    return StreamTable(
        spark, root, lambda rows: sum_by_key(rows, ["release_day", "topic"])
    )


def track_activity(
    feed: DataFrame, catalog: Catalog, table: StreamTable
) -> DataStreamWriter:
    """Build a query that adds deduplicated revisions to the counts in an `activity_table`."""
    topic = F.coalesce(
        map_codes(F.col("indicator_code"), catalog.topic_by_code), F.lit("unknown")
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("published_at")
    events = feed.select(
        "revision_id",
        utc_date(F.col("published_at")).alias("release_day"),
        topic.alias("topic"),
        F.lit(1).alias("revision_count"),
        F.col("withdrawn").cast("int").alias("withdrawn_count"),
        (delay_micros > LATE_AFTER_HOURS * 3600 * 1_000_000)
        .cast("int")
        .alias("late_count"),
    )
    return (
        deduplicate_stream(events)
        .drop("revision_id")
        .writeStream.outputMode("update")
        .foreachBatch(table.update)
    )
