"""Read and write plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from statlas.errors import MissingInputError
from statlas.sources import filesystem

SMALL_TABLE_BYTES = 32 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet`. Passing `schema` avoids a schema inference job."""
    path = table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"input table {name} not found at {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_table(df: DataFrame, path: str, *, replace: bool = True) -> DataFrame:
    """Write `df` to `path` as Parquet and read it back. If `replace` is false, `path` must not exist."""
    df.write.parquet(path, mode="overwrite" if replace else "errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    A few megabytes of Parquet contain only one or two row groups, which limits parallelism. Larger tables
    already have enough input splits and are returned unchanged, so any shuffle stays small.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _estimated_bytes(df) < SMALL_TABLE_BYTES and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
