"""Jobs that clean the survey extract and build its tables."""

from pyspark.sql import DataFrame, SparkSession

from statlas.jobs.support import Inputs, Outputs, run_concurrently
from statlas.operators.profiling import audit_tables
from statlas.plans import geography, surveys
from statlas.sources.csv_files import export_csv, write_csv
from statlas.sources.workspace import materialize

ENTITIES = {
    "regions": geography.regions,
    "countries": geography.countries,
    "surveys": surveys.survey_entity,
    "deciles": surveys.decile_entity,
}


def _publish(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    write_csv(df, Outputs(df.sparkSession, output_dir).path(name))
    return df


def _publish_entity(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    return _publish(ENTITIES[name](Inputs(spark, data_dir).surveys), output_dir, name)


def surveys_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the survey extract as CSV, with integer years and populations and unused columns dropped.

    No rows are dropped, so downstream stages and checks see the full extract. Blank values and out-of-range years
    or populations become null. Unrecognised columns are passed through.
    """
    return _publish(Inputs(spark, data_dir).surveys, output_dir, "surveys_clean")


def entity_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the region dimension as CSV: one row per code, with the name from its first survey row.

    The extract repeats the name on every row, sometimes inconsistently; `dimension_conflicts` reports these
    conflicts.
    """
    return _publish_entity(spark, data_dir, output_dir, "regions")


def entity_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the country dimension as CSV: one row per code, with the name and region from its first survey row.

    These countries define the scope of the indicator tables. Codes are compared exactly, and rows with a missing
    code are grouped as one country.
    """
    return _publish_entity(spark, data_dir, output_dir, "countries")


def entity_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the descriptive and poverty columns of every estimate as CSV.

    The output has one row per extract row, including duplicates. Geography and deciles are separate entities.
    """
    return _publish_entity(spark, data_dir, output_dir, "surveys")


def entity_deciles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every estimate's ten welfare shares as CSV rows, poorest decile first.

    Each row includes the survey key and the decile name. Rows with a null share are kept, and no values are
    averaged.
    """
    return _publish_entity(spark, data_dir, output_dir, "deciles")


def split_survey_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all four survey entities as CSV and return control totals computed by reading the files back.

    The totals have one row per table and column, with the row count, non-null count and sum, so downstream
    consumers can reconcile the export.
    """
    cleaned_df = materialize(Inputs(spark, data_dir).surveys)
    outputs = Outputs(spark, output_dir)
    exported = run_concurrently(
        spark,
        lambda name: export_csv(ENTITIES[name](cleaned_df), outputs.path(name)),
        ENTITIES,
    )
    return audit_tables(exported).drop("ordinal", "column_type")


def deciles_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten mean welfare shares for each survey key in wide format.

    Estimates that share a key, such as one survey under several poverty lines, are averaged. Keys with a null
    component or no shares are excluded.
    """
    return surveys.mean_deciles(Inputs(spark, data_dir).surveys)


def poverty_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide survey table as CSV: every estimate with its geography and its ten deciles.

    Deciles are averaged per survey key. Estimates with no matching country or deciles are kept, so analyses need
    no further join. The table's size is logged.
    """
    return export_csv(
        Inputs(spark, data_dir).poverty_surveys(),
        Outputs(spark, output_dir).path("poverty_surveys"),
    )


def sort_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all estimates as CSV, globally sorted and ranked by descending Gini.

    Ties are broken by country, year and `row_id`, with nulls last. Reading the files in filename order preserves
    the sort order.
    """
    return _publish(
        surveys.rank_by_inequality(Inputs(spark, data_dir).surveys),
        output_dir,
        "surveys_by_inequality",
    )
