"""Validate and apply published revisions to individual observations, and track their version history.

Revisions can arrive late or more than once, so arrival order is ignored. An observation's versions are
ordered only by `VERSION_ORDER`, and rows with the same `revision_id` are duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.catalog import Catalog
from statlas.functions.names import text_literal
from statlas.functions.values import (
    all_not_null,
    any_not_null,
    evaluate_once,
    safe_ratio,
)
from statlas.operators.columns import blank_to_null, require_columns, union_all
from statlas.operators.joins import join_dimension
from statlas.operators.ordering import with_offset_columns
from statlas.operators.screening import ValidationResult
from statlas.operators.selection import last_per_key
from statlas.plans.geography import join_geography
from statlas.plans.indicators import (
    filter_by_catalog,
    filter_surveyed_countries,
    to_observations,
    year_columns,
)
from statlas.plans.timeseries import observed_points
from statlas.schema import OBSERVATION_KEY, GEOGRAPHY_COLUMNS, PANEL_KEY, SERIES_KEY
from statlas.sources.versioned import VersionedTable, partition_values
from statlas.sources.workspace import checkpoint

VERSION_ORDER = ("published_at", "revision_id")
FEED_COLUMNS = (
    *SERIES_KEY,
    "obs_year",
    "obs_value",
    "withdrawn",
    *VERSION_ORDER,
    "received_at",
)
OBSERVATION_COLUMNS = (*OBSERVATION_KEY, "value", *VERSION_ORDER)


def clean(feed: DataFrame) -> DataFrame:
    """Convert blanks to null, rename `obs_year` to `year` and add `value`, which is null for withdrawals."""
    revisions = blank_to_null(
        require_columns(feed, FEED_COLUMNS, "indicator_revisions")
    )
    value = F.when(~F.col("withdrawn"), F.col("obs_value"))
    return revisions.withColumnRenamed("obs_year", "year").withColumn("value", value)


def validate(
    revisions: DataFrame, catalog: Catalog, surveyed_countries: DataFrame
) -> ValidationResult:
    """Split revisions into accepted and rejected rows, rejecting unknown countries or indicators and null years."""
    known_countries = (
        surveyed_countries.select("country_code")
        .distinct()
        .withColumn("_surveyed", F.lit(True))
    )
    is_in_catalog = F.coalesce(
        F.col("indicator_code").isin(catalog.codes), F.lit(False)
    )
    reason = (
        F.when(F.isnull("_surveyed"), "unknown_country")
        .when(~is_in_catalog, "unknown_indicator")
        .when(F.isnull("year"), "missing_year")
    )
    flagged = join_dimension(revisions, known_countries, ["country_code"]).withColumn(
        "reason", reason
    )
    return ValidationResult.by_reason(checkpoint(flagged.drop("_surveyed")))


def filter_valid(
    revisions: DataFrame, catalog: Catalog, surveyed_countries: DataFrame
) -> DataFrame:
    """Return the revisions that `validate` accepts. Use when the rejected rows are not needed."""
    return filter_surveyed_countries(
        filter_by_catalog(revisions, catalog).filter("year IS NOT NULL"),
        surveyed_countries,
    )


def filter_published_as_of(revisions: DataFrame, as_of: datetime) -> DataFrame:
    return revisions.filter(F.col("published_at") <= as_of)


def winners(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each observation key."""
    return last_per_key(
        revisions.select(*OBSERVATION_COLUMNS), OBSERVATION_KEY, VERSION_ORDER
    )


def apply_revisions(series: DataFrame, valid_revisions: DataFrame) -> DataFrame:
    """Apply valid revisions to `series` and return its observations, with `revision_id` set on revised rows.

    The revised years are joined at series level, before the year columns are unpivoted.
    """
    latest_revisions = winners(valid_revisions).drop("published_at")
    in_extract_years = valid_revisions.filter(
        F.col("year").isin(list(year_columns(series).values()))
    )
    revised_years = in_extract_years.groupBy(*SERIES_KEY).agg(
        F.collect_set("year").alias("overruled")
    )
    observations = to_observations(series.join(revised_years, list(SERIES_KEY), "left"))
    unrevised = observations.filter("array_contains(overruled, year) IS NOT TRUE").drop(
        "overruled"
    )
    return union_all([unrevised, latest_revisions.filter("value IS NOT NULL")])


def summarize_impact(series: DataFrame, valid_revisions: DataFrame) -> DataFrame:
    """Summarize the observations added, removed and changed by the latest revisions, per indicator.

    Change is measured relative to the original value, so changes from zero are excluded from the mean.
    """
    originals = series.select(
        *SERIES_KEY, F.map_from_entries(observed_points(series)).alias("by_year")
    )
    joined = join_dimension(winners(valid_revisions), originals, SERIES_KEY)
    revised = F.col("value")
    original = F.col("by_year")[F.col("year")]
    relative_change = F.when(
        revised != original, safe_ratio(F.abs(revised - original), F.abs(original))
    )
    return joined.groupBy("indicator_code").agg(
        F.count("*").alias("revised_cells"),
        F.count_if(revised.isNotNull() & original.isNull()).alias("added"),
        F.count_if(revised.isNull() & original.isNotNull()).alias("removed"),
        F.count_if(revised != original).alias("changed"),
        F.avg(relative_change).alias("mean_relative_change"),
    )


def initialize_observations(table: VersionedTable, series: DataFrame) -> None:
    """Initialize an observations table from `series`. Version columns are null, so any revision takes precedence."""
    null_version = {
        "published_at": F.lit(None).cast("timestamp"),
        "revision_id": F.lit(None).cast("bigint"),
    }
    table.replace(
        to_observations(series).withColumns(null_version).select(*OBSERVATION_COLUMNS),
        "year",
    )


def merge_into_observations(table: VersionedTable, valid_revisions: DataFrame) -> None:
    """Upsert valid revisions into an observations table, rewriting only the affected year partitions.

    A deleted observation is kept as a tombstone with a null value, so a late-arriving older revision cannot
    restore it. The result is therefore independent of how the feed is batched or ordered.
    """
    table.merge(valid_revisions.select(*OBSERVATION_COLUMNS), winners, "year")


def current_observations(table: VersionedTable) -> DataFrame:
    """Read an observations table without its tombstones. `revision_id` is set on revised rows."""
    return table.read().filter("value IS NOT NULL").drop("published_at")


def refresh_panel(
    table: VersionedTable,
    state_table: VersionedTable,
    valid_revisions: DataFrame,
    catalog: Catalog,
    geography: DataFrame,
) -> set[int]:
    """Apply valid revisions to a panel partitioned by year, and return the years that were rewritten.

    The panel has no version columns, so it is patched from `state_table`, which stores the latest revision of each
    observation. The result is therefore independent of how the feed is batched or ordered.
    """
    years = partition_values(valid_revisions, "year")
    if years:
        merge_into_observations(state_table, valid_revisions)
        # A patch has at most one entry per catalog indicator. NaN is the delete marker, as cleaned values are never NaN.
        entry = F.struct("indicator_code", F.coalesce("value", F.lit(float("nan"))))
        patches = (
            state_table.read(years)
            .groupBy(*PANEL_KEY)
            .agg(F.map_from_entries(F.collect_list(entry)).alias("patch"))
        )
        table.replace_partitions(
            _apply_patches(
                table.read(years), join_geography(patches, geography), catalog
            ),
            years,
        )
    return years


def _apply_patches(panel: DataFrame, patches: DataFrame, catalog: Catalog) -> DataFrame:
    merged = panel.alias("stored").join(patches.alias("new"), list(PANEL_KEY), "full")
    patched = merged.selectExpr(
        *PANEL_KEY,
        *(
            f"nvl2(stored.year, stored.{name}, new.{name}) AS {name}"
            for name in GEOGRAPHY_COLUMNS
        ),
        *(
            f"nanvl(coalesce(patch[{text_literal(code)}], {name}), NULL) AS {name}"
            for code, name in catalog.measure_by_code.items()
        ),
    )
    has_value = evaluate_once(any_not_null(catalog.measures))
    return (
        patched.withColumn("has_value", has_value).filter("has_value").drop("has_value")
    )


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of revised observations. A version is valid from its publication until the next."""
    columns = ("revision_id", *OBSERVATION_KEY, "value", "withdrawn", "published_at")
    versions = (
        revisions.filter(all_not_null(OBSERVATION_KEY)).select(*columns).distinct()
    )
    history = with_offset_columns(
        versions,
        OBSERVATION_KEY,
        VERSION_ORDER,
        1,
        {"published_at": "valid_to"},
        number="version_no",
    )
    return history.select(
        "revision_id",
        *OBSERVATION_KEY,
        F.col("version_no").cast("int"),
        "value",
        "withdrawn",
        F.col("published_at").alias("valid_from"),
        "valid_to",
    )
