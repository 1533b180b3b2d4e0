"""Jobs that run a streaming query over an input table in micro-batches and return the sink table.

Rerunning a job with the same `output_dir` resumes it from its checkpoint. A directory input is streamed in place.
A single-file input is first copied to a landing directory in `batches` chunks, unless `batches` is 1.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statlas.jobs.support import Inputs, Outputs
from statlas.sources.workspace import materialize
from statlas.streaming import corrections, extracts, feeds
from statlas.streaming.table import StreamTable

NUM_BATCHES = 3


class _StreamJob:
    """Holds a streaming job's inputs and its output subdirectory, `name`."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, name: str
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.outputs = Outputs(spark, output_dir)
        self.name = name

    def path(self, subdir: str) -> str:
        return self.outputs.path(self.name, subdir)

    def feed(self, table_name: str, batches: int) -> DataFrame:
        landing_dir = self.path("landing") if batches > 1 else None
        return feeds.read_table_stream(
            self.spark, self.inputs.data_dir, table_name, batches, landing_dir
        )

    def run(self, writer: DataStreamWriter) -> None:
        feeds.run_available_now(self.spark, writer, self.path("checkpoint"))

    def run_into(self, sink: StreamTable, writer: DataStreamWriter) -> DataFrame:
        """Run a streaming query that updates `sink`, then compact and read that table."""
        self.run(writer)
        sink.compact()
        return sink.read()


def stream_indicator_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Append incoming indicator values for surveyed countries to a long-format table, with exactly-once semantics.

    Null values are dropped and source duplicates are preserved. Each row includes its topic.
    """
    job = _StreamJob(spark, data_dir, output_dir, "indicator_ingest")
    surveyed_df = materialize(job.inputs.surveyed.select("country_code").distinct())
    path = job.path("table")
    job.run(
        extracts.append_observations(
            job.feed("raw_indicators", batches), job.inputs.catalog, surveyed_df, path
        )
    )
    return spark.read.schema(extracts.OBSERVATION_SCHEMA).parquet(path)


def stream_regional_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally update mean GDP and unemployment per region and year as indicator extracts arrive.

    Duplicate series are averaged into their country's mean, so the result does not depend on arrival order.
    """
    job = _StreamJob(spark, data_dir, output_dir, "regional_trend")
    sums_sink = extracts.country_sums_table(spark, job.path("country_sums"))
    trend_sink = extracts.regional_trend_table(spark, job.path("table"))
    regions_df = materialize(job.inputs.geography.select("country_code", "region_name"))
    writer = extracts.track_regional_trend(
        job.feed("raw_indicators", batches), regions_df, sums_sink, trend_sink
    )
    trend_df = job.run_into(trend_sink, writer)
    sums_sink.compact()
    return trend_df.drop("batch_id")


def stream_survey_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert incoming survey estimates into a table that holds the latest version of each.

    The upsert key is the survey key plus welfare type and poverty line. The row with the highest `row_id` is kept
    regardless of arrival order; rows with an incomplete key are quarantined.
    """
    job = _StreamJob(spark, data_dir, output_dir, "current_estimates")
    sink = extracts.estimates_table(spark, job.path("table"))
    return job.run_into(
        sink,
        extracts.upsert_estimates(
            job.feed("raw_surveys", batches), sink, job.path("rejected")
        ),
    )


def stream_latest_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Maintain the latest version of every revised cell from a stream with late and redelivered rows.

    A withdrawn cell is kept as a tombstone with a null value, so that a late-arriving older revision cannot restore it.
    """
    job = _StreamJob(spark, data_dir, output_dir, "latest_revisions")
    sink = corrections.latest_table(spark, job.path("table"))
    return job.run_into(
        sink, corrections.track_latest(job.feed("indicator_revisions", batches), sink)
    )


def stream_revision_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Count the correction feed's revisions, withdrawals and late arrivals per release day and topic.

    Days are in UTC, a revision is late after 24 hours, and codes outside the catalog have the topic `unknown`.
    Redelivered rows are deduplicated.
    """
    job = _StreamJob(spark, data_dir, output_dir, "revision_activity")
    sink = corrections.activity_table(spark, job.path("table"))
    writer = corrections.track_activity(
        job.feed("indicator_revisions", batches), job.inputs.catalog, sink
    )
    return job.run_into(sink, writer)
