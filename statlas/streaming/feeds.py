"""Streaming sources and helpers for running streaming queries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from statlas.sources import filesystem
from statlas.sources.tables import read_table, table_path
from statlas.sources.workspace import is_local

MAX_FILES_PER_BATCH = 1000

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at `path` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(path))
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    num_batches: int,
    replay_dir: str | None = None,
) -> DataFrame:
    """Stream an input table in place in about `num_batches` micro-batches, or more if it is very large.

    Batches consist of whole files, so a single-file table is read in one batch. To spread it over several,
    pass `replay_dir`: the first run copies the data there, split into multiple files.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if not filesystem.is_folder(spark, path):
        if replay_dir is None:
            # The streaming file source accepts a glob pattern, but not a plain file path.
            return read_parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", df.schema)
        path = replay_dir
        _split_into_files_once(df, path, num_batches)
    files_per_batch = filesystem.list_data_files(spark, path).count() // num_batches
    return read_parquet_stream(
        spark, path, df.schema, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    )


def _split_into_files_once(df: DataFrame, path: str, num_files: int) -> None:
    """Split `df` into files only once: Spark tracks source files by name and would reprocess a second copy."""
    spark = df.sparkSession
    marker_path = filesystem.join(path, "_complete")
    if not filesystem.exists(spark, marker_path):
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            path, mode="overwrite"
        )
        filesystem.create_text_atomically(spark, marker_path, "")


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start a query, resuming from `checkpoint_path` if it has run before.

    State grows with the data, so the RocksDB state store with changelog checkpointing is used unless the session
    overrides it. The query copies these settings at startup, and the session config is then restored.
    """
    default_conf = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is far too many for local mode.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_conf = {
        key: value
        for key, value in default_conf.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        return writer.option("checkpointLocation", str(checkpoint_path)).start()
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    """Process all data that has arrived since the query's last run, then stop."""
    query = start(spark, writer.trigger(availableNow=True), checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
