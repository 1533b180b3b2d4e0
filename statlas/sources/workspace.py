"""Working storage in the shared folder that `spark.checkpoint.dir` names.

Whatever a job reads more than once is kept there and not on executors, so losing one costs nothing.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from statlas.sources import filesystem
from statlas.sources.tables import write_table


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. In local mode only, fall back to a temporary one that is deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="statlas-")
        filesystem.remove_at_exit(spark, f"file:{checkpoint_dir}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return filesystem.join(
        shared_folder(spark), "statlas", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to reliable storage, preserving its partitions and their order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by staging it as Parquet and reading it back.

    Unlike a checkpoint, the copy supports column pruning and has a known size, so Spark can choose a broadcast
    join before shuffling the other side. The copy is deleted when the application exits.
    """
    staging_dir = new_folder(df.sparkSession, "stage")
    staged_df = write_table(df, staging_dir, replace=False)
    filesystem.remove_at_exit(df.sparkSession, staging_dir)
    return staged_df
