"""SparkSession configuration tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Averaging needs two buffer fields per year column, so extracts with many years exceed the default of 100.
    "spark.sql.codegen.maxFields": "200",
    # Stages with many columns are slow to compile and recur across jobs, so cache and reuse their generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # AQE regenerates the plan description after every stage, which is slow in the default formatted mode.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("statlas").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
