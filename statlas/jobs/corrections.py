"""Jobs that apply published corrections to stored tables.

The first run against an output directory performs the initial load from the extracts. Later runs reuse that table
and only apply the revision feed, which is idempotent. They log a warning if the extracts have changed since.
"""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from statlas.jobs.support import Inputs, Outputs
from statlas.plans import revisions
from statlas.schema import PANEL_TABLE
from statlas.sources import filesystem
from statlas.sources.tables import table_path
from statlas.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def _get_valid_revisions(inputs: Inputs, outputs: Outputs) -> DataFrame:
    valid_df, invalid_df = revisions.validate(
        inputs.revisions, inputs.catalog, inputs.surveyed
    )
    invalid_df.write.parquet(outputs.path("unusable_revisions"), mode="overwrite")
    return valid_df


def _initialize_table(
    inputs: Inputs, table: VersionedTable, initial_load_fn: Callable[[], None]
) -> None:
    spark = inputs.spark
    digest_path = filesystem.join(table.root, "built_from")
    source_paths = (
        table_path(inputs.data_dir, name) for name in ("raw_indicators", "raw_surveys")
    )
    source_digest = " ".join(
        filesystem.listing_digest(spark, path) for path in source_paths
    )
    if not table.version():
        initial_load_fn()
        filesystem.create_text_atomically(spark, digest_path, source_digest)
    elif (
        not filesystem.exists(spark, digest_path)
        or filesystem.read_text(spark, digest_path) != source_digest
    ):
        logger.warning(
            "%s may stem from other extracts; use a new output folder to start from these",
            table.root,
        )


def upsert_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections into the stored observations, applying inserts, updates and deletes.

    The latest published revision of each cell is applied, and a null value deletes the cell. Revisions for unknown
    countries or indicators are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.warehouse.storage("observations")
    _initialize_table(
        inputs,
        table,
        lambda: revisions.initialize_observations(table, inputs.series_in_scope()),
    )
    revisions.merge_into_observations(table, _get_valid_revisions(inputs, outputs))
    outputs.warehouse.register("observations")
    return revisions.current_observations(table)


def refresh_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally apply corrections to the stored panel, rewriting only the affected years.

    A country-year row is inserted when it gets its first value and deleted when its last value is removed. Returns
    the full refreshed panel.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.warehouse.storage(PANEL_TABLE)
    _initialize_table(inputs, table, lambda: outputs.store(PANEL_TABLE, inputs.panel()))
    revisions_table = VersionedTable(spark, outputs.path("panel_revisions"))
    valid_df = _get_valid_revisions(inputs, outputs)
    affected_years = revisions.refresh_panel(
        table, revisions_table, valid_df, inputs.catalog, inputs.geography
    )
    logger.info("rewrote the panel for the years %s", sorted(affected_years))
    outputs.warehouse.register(PANEL_TABLE)
    return table.read()


def observation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every published version of the revised cells with its validity period (SCD Type 2).

    Versions are numbered in publication order rather than arrival order, and redeliveries are deduplicated. Use
    this table to reproduce past reports.
    """
    warehouse = Outputs(spark, output_dir).warehouse
    warehouse.replace(
        "observation_history",
        revisions.build_version_history(Inputs(spark, data_dir).revisions),
    )
    return warehouse.table("observation_history")


def observations_as_of(
    spark: SparkSession, data_dir: str, instant: str = "2025-07-01"
) -> DataFrame:
    """Return the observations as of `instant`, an ISO 8601 timestamp that is UTC unless it has an offset.

    Corrections published later are ignored, which reproduces the figures used in an earlier report.
    """
    inputs = Inputs(spark, data_dir)
    as_of = datetime.fromisoformat(instant)
    published_df = revisions.filter_published_as_of(
        inputs.revisions, as_of.replace(tzinfo=as_of.tzinfo or UTC)
    )
    return revisions.apply_revisions(
        inputs.series_in_scope(),
        revisions.filter_valid(published_df, inputs.catalog, inputs.surveyed),
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per indicator how many values the corrections insert, update and delete, and the size of the changes."""
    inputs = Inputs(spark, data_dir)
    return revisions.summarize_impact(
        inputs.series(),
        revisions.filter_valid(inputs.revisions, inputs.catalog, inputs.surveyed),
    )
