"""Data quality checks for issues the table builds silently allow: invalid values, duplicate keys and conflicts."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.values import all_not_null, any_of, any_not_null, sum_columns
from statlas.operators.joins import join_dimension
from statlas.operators.profiling import QUANTILE_ACCURACY, SKETCH_LOG_REGISTERS
from statlas.plans import indicators
from statlas.schema import OBSERVATION_KEY, DECILES, SERIES_KEY, SURVEY_KEY

DECILE_SUM_TOLERANCE = 0.01

# Mappings the dimension tables assume are unique, as (mapping name, code column, target column).
MAPPINGS = (
    ("country_name", "country_code", "country_name"),
    ("country_region", "country_code", "region_code"),
    ("region_name", "region_code", "region_name"),
)


def _outside_unit_range(*names: str) -> Column:
    return any_of(~F.col(name).between(0, 1) for name in names)


def _survey_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""
    has_all_deciles = all_not_null(DECILES)
    return {
        "missing_year": F.isnull("survey_year"),
        "missing_population": F.isnull("reporting_pop"),
        "incomplete_key": ~all_not_null(
            name for name in SURVEY_KEY if name != "survey_year"
        ),
        "gini_range": _outside_unit_range("gini"),
        "poverty_range": _outside_unit_range(
            "headcount", "poverty_gap", "poverty_severity"
        ),
        "bottom_decile": F.col("decile1") <= 0,
        "partial_deciles": any_not_null(DECILES) & ~has_all_deciles,
        "decile_sum": F.abs(sum_columns(DECILES) - 1) > DECILE_SUM_TOLERANCE,
        "decile_order": has_all_deciles
        & any_of(F.col(upper) < F.col(lower) for lower, upper in pairwise(DECILES)),
    }


def find_rule_violations(extract: DataFrame) -> DataFrame:
    """Return one row per survey row and violated rule. Expects the untruncated extract, with blanks as null."""
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in _survey_rules().items())
    )
    return extract.select(
        "row_id", F.explode(violations).alias("rule"), "country_code"
    ).filter("rule IS NOT NULL")


def find_duplicate_keys(surveys: DataFrame) -> DataFrame:
    """Return duplicate survey keys, flagging those where differing decile values would be averaged."""
    by_key = surveys.filter(all_not_null(SURVEY_KEY)).groupBy(*SURVEY_KEY)
    deciles_differ = any_of(F.min(name) < F.max(name) for name in DECILES)
    duplicate_keys = by_key.agg(
        F.count("*").alias("row_count"), deciles_differ.alias("deciles_differ")
    ).filter("row_count > 1")
    # Spark expands every row once per distinct count, so aggregate these separately from the deciles.
    distinct_counts = by_key.agg(
        F.count_distinct("welfare_type").alias("welfare_types"),
        F.count_distinct("poverty_line").alias("poverty_lines"),
    )
    joined = duplicate_keys.join(distinct_counts, list(SURVEY_KEY))
    return joined.select(
        *SURVEY_KEY, "row_count", "welfare_types", "poverty_lines", "deciles_differ"
    )


def dimension_conflicts(surveys: DataFrame) -> DataFrame:
    """Return all variants of codes with conflicting names or regions, flagging the one the dimension tables keep."""
    keys = ["mapping", "code"]
    combinations = surveys.groupBy(
        "country_code", "country_name", "region_code", "region_name"
    ).agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
    mapping_structs = (
        F.struct(
            F.lit(mapping).alias("mapping"),
            F.col(code).alias("code"),
            F.col(target).alias("variant"),
        )
        for mapping, code, target in MAPPINGS
    )
    variants = (
        combinations.select(
            F.inline(F.array(*mapping_structs)), "row_count", "first_row_id"
        )
        .filter("code IS NOT NULL")
        .groupBy(*keys, "variant")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_row_id").alias("first_row_id"),
        )
    )
    code_stats = variants.groupBy(*keys).agg(
        F.count("*").alias("variants"), F.min("first_row_id").alias("kept_row_id")
    )
    conflicts = join_dimension(
        variants, code_stats.filter("variants > 1"), keys, "inner"
    )
    return conflicts.select(
        *variants.columns,
        (F.col("first_row_id") == F.col("kept_row_id")).alias("is_kept"),
    )


def conflicting_observations(extract: DataFrame) -> DataFrame:
    """Return observations reported with conflicting values, which the panel averages.

    Only duplicate series can conflict, so the rest are filtered out before unpivoting.
    """
    duplicate_keys = extract.groupBy(*SERIES_KEY).count().filter("count > 1")
    observations = indicators.to_observations(
        join_dimension(extract, duplicate_keys, SERIES_KEY, "left_semi")
    )
    frequency = F.col("count")
    value_stats = (
        observations.groupBy(*OBSERVATION_KEY, "value")
        .count()
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.sum(frequency).alias("value_count"),
            F.count("*").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.sum(F.col("value") * frequency) / F.sum(frequency)).alias("mean_value"),
        )
    )
    return value_stats.filter("distinct_count > 1")


def country_coverage(
    extract: DataFrame, surveys: DataFrame, codes: list[str]
) -> DataFrame:
    """Return coverage counts and panel eligibility for each country in either source.

    `extract` contains all series, so countries without any of the catalog's `codes` are also listed.
    """
    flagged = extract.withColumn("_catalogued", F.col("indicator_code").isin(codes))
    years = indicators.year_columns(extract)
    has_value = [
        f"int(bool_or(_catalogued IS TRUE AND {name} IS NOT NULL))" for name in years
    ]
    indicator_counts = flagged.groupBy("country_code").agg(
        F.count_if("_catalogued").alias("series_rows"),
        F.expr(" + ".join(["0L", *has_value])).alias("observed_years"),
    )
    survey_counts = surveys.groupBy("country_code").agg(
        F.count("*").alias("survey_rows")
    )
    status = F.when(F.col("survey_rows") == 0, "no_survey").when(
        F.col("observed_years") == 0, "no_indicators"
    )
    coverage = survey_counts.join(indicator_counts, "country_code", "full").filter(
        "country_code IS NOT NULL"
    )
    return coverage.fillna(0).withColumn("status", status.otherwise("in_panel"))


def value_distributions(extract: DataFrame) -> DataFrame:
    """Return the value count, approximate country count and approximate percentiles per indicator and year.

    This shows which indicators have enough coverage to include in the catalog. Sketches are built per
    year column, so only the sketches are unpivoted and shuffled, not the individual values.
    """

    def build_stats_sql(name: str, year: int) -> str:
        country_sketch = (
            f"hll_sketch_agg(nvl2({name}, _country_hash, NULL), {SKETCH_LOG_REGISTERS})"
        )
        return f"""struct(
            {year} AS year,
            count({name}) AS value_count,
            hll_sketch_estimate({country_sketch}) AS approx_countries,
            percentile_approx({name}, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY}) AS percentiles
        )"""

    stats_sql = ", ".join(
        build_stats_sql(name, year)
        for name, year in indicators.year_columns(extract).items()
    )
    stats_schema = "year: INT, value_count: BIGINT, approx_countries: BIGINT, percentiles: ARRAY<DOUBLE>"
    by_indicator = (
        extract.filter("indicator_code IS NOT NULL")
        .withColumn(
            "_country_hash", F.expr("nvl2(country_code, xxhash64(country_code), NULL)")
        )
        .groupBy("indicator_code")
        .agg(
            F.expr(f"CAST(array({stats_sql}) AS ARRAY<STRUCT<{stats_schema}>>)").alias(
                "years"
            )
        )
    )
    percentiles = {
        name: F.get("percentiles", index)
        for index, name in enumerate(("p10", "p50", "p90"))
    }
    by_year = by_indicator.select("indicator_code", F.inline_outer("years")).filter(
        "value_count > 0"
    )
    return by_year.withColumns(percentiles).drop("percentiles")
