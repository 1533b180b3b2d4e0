"""Transform the raw survey extract into the survey and decile entities and the wide survey table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.functions.values import all_not_null, any_not_null, first_number, truncate
from statlas.operators.columns import (
    blank_to_null,
    drop_columns,
    move_to_front,
    require_columns,
)
from statlas.operators.joins import join_dimension
from statlas.operators.ordering import with_global_row_number
from statlas.operators.reshape import pivot_mean, unpivot_columns
from statlas.operators.screening import ValidationResult
from statlas.operators.selection import asc_nulls_last
from statlas.plans.geography import FILE_ORDER, join_geography
from statlas.schema import DECILES, ESTIMATE_KEY, GEOGRAPHY_COLUMNS, SURVEY_KEY

# Columns with fractional source values, and the integer types they are truncated to.
INTEGER_COLUMN_TYPES = {"survey_year": "int", "reporting_pop": "bigint"}

# Extract columns that are not used downstream.
UNUSED_COLUMNS = (
    "watts",
    "mld",
    "polarization",
    "cpi",
    "ppp",
    "reporting_gdp",
    "is_interpolated",
    "estimation_type",
    "pg",
    "spr",
    "estimate_type",
    "reporting_year",
)

# The columns of the survey entity, in output order.
ENTITY_COLUMNS = (
    "country_code",
    "welfare_type",
    "survey_acronym",
    "survey_comparability",
    "comparable_spell",
    "poverty_line",
    "headcount",
    "poverty_gap",
    "poverty_severity",
    "gini",
    "reporting_pop",
    "reporting_pce",
    "distribution_type",
    "spl",
    "survey_year",
    "survey_coverage",
    "reporting_level",
)

# The first columns of the wide survey table.
LEADING_COLUMNS = ("country_code", "survey_year", *GEOGRAPHY_COLUMNS)

ESTIMATE_MEASURES = (
    "headcount",
    "poverty_gap",
    "poverty_severity",
    "gini",
    "reporting_pop",
)

# Spark pads part file numbers to five digits, so beyond this limit file names no longer sort in partition order.
MAX_ORDERED_FILES = 100_000


def clean(raw_surveys: DataFrame) -> DataFrame:
    """Truncate years and populations to integers, drop unused columns and convert blanks to null.

    No rows are dropped: a missing or out-of-range year or population becomes null.
    """
    pruned = drop_columns(
        require_columns(raw_surveys, INTEGER_COLUMN_TYPES, "raw_surveys"),
        UNUSED_COLUMNS,
        "raw_surveys",
    )
    truncated = {
        name: truncate(F.col(name), integer_type)
        for name, integer_type in INTEGER_COLUMN_TYPES.items()
    }
    return blank_to_null(pruned).withColumns(truncated)


def survey_entity(surveys: DataFrame) -> DataFrame:
    """Select the descriptive and poverty columns of every estimate, keeping duplicates."""
    return surveys.select(*ENTITY_COLUMNS)


def decile_entity(surveys: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Unpivot the welfare shares into ten rows per estimate, sorted by decile number.

    Sorting on ten distinct values would use only ten tasks, so the key is salted with a hash of the `order` columns.
    """
    salted = surveys.withColumn("_spread", F.hash(*order))
    shares = unpivot_columns(
        salted, [*SURVEY_KEY, "_spread"], dict(zip(DECILES, DECILES)), "name", "value"
    )
    exceeds_file_limit = (
        int(surveys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_FILES
    )
    repartition_args = (
        [MAX_ORDERED_FILES, "_number", "_spread"]
        if exceeds_file_limit
        else ["_number", "_spread"]
    )
    partitioned = shares.withColumn(
        "_number", first_number(F.col("name"))
    ).repartitionByRange(*repartition_args)
    return partitioned.sortWithinPartitions("_number").drop("_number", "_spread")


def pivot_deciles(deciles: DataFrame) -> DataFrame:
    """Pivot the decile entity to one row per complete survey key, averaging estimates that share a key."""
    return pivot_mean(
        deciles, SURVEY_KEY, F.col("name"), "value", dict(zip(DECILES, DECILES))
    )


def mean_deciles(surveys: DataFrame) -> DataFrame:
    """Compute the same rows as `pivot_deciles` directly from the cleaned surveys, avoiding the unpivot's 10x row count."""
    means = (
        surveys.filter(all_not_null(SURVEY_KEY))
        .groupBy(*SURVEY_KEY)
        .agg(
            F.bool_or(any_not_null(DECILES)).alias("has_value"),
            *(F.expr(f"avg({name}) AS {name}") for name in DECILES),
        )
    )
    return means.filter("has_value").drop("has_value")


def poverty_surveys(
    surveys: DataFrame, wide_deciles: DataFrame, geography: DataFrame
) -> DataFrame:
    """Enrich each estimate with its geography and the mean deciles for its survey key."""
    with_deciles = join_dimension(
        join_geography(survey_entity(surveys), geography), wide_deciles, SURVEY_KEY
    )
    return move_to_front(with_deciles, LEADING_COLUMNS)


def rank_by_inequality(surveys: DataFrame) -> DataFrame:
    """Assign each estimate a unique global rank by descending Gini coefficient."""
    columns = ("row_id", "country_code", "survey_year", "gini")
    order = [
        F.desc_nulls_last("gini"),
        *asc_nulls_last("country_code", "survey_year", "row_id"),
    ]
    return with_global_row_number(surveys.select(*columns).orderBy(*order)).select(
        "place", *columns
    )


def validate_estimates(surveys: DataFrame) -> ValidationResult:
    """Split estimates into accepted and rejected rows. A complete key is required to match reissued estimates."""
    reason = F.when(~all_not_null(ESTIMATE_KEY), "incomplete_identity")
    accepted, rejected = ValidationResult.by_reason(
        surveys.withColumn("reason", reason)
    )
    return ValidationResult(
        accepted.select(*ESTIMATE_KEY, "row_id", *ESTIMATE_MEASURES), rejected
    )
