"""Convert raw CSV deliveries into the Parquet input tables that the jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlas.catalog import CATALOG_SCHEMA, STANDARD_CATALOG
from statlas.errors import MissingColumnError
from statlas.operators.ordering import with_global_row_number
from statlas.operators.profiling import table_shapes
from statlas.operators.small_tables import create_local_df
from statlas.plans import ingest
from statlas.plans.ingest import LINE_ORDER
from statlas.schema import SERIES_LABELS, SURVEY_FIELDS
from statlas.sources.csv_lines import read_lines
from statlas.sources.tables import table_path, write_table


def _build_survey_extract(df: DataFrame) -> DataFrame:
    return with_global_row_number(df.orderBy(*LINE_ORDER), "row_id").select(
        "row_id", *SURVEY_FIELDS
    )


def _build_indicator_extract(long_df: DataFrame, years: list[int]) -> DataFrame:
    """Pivot back to wide format: one row per source line, with the year columns from all files."""
    year_cols = (
        F.max(F.when(F.col("year") == year, F.col("value"))).alias(f"y{year}")
        for year in years
    )
    return (
        long_df.groupBy(*LINE_ORDER, *SERIES_LABELS).agg(*year_cols).drop(*LINE_ORDER)
    )


def import_csv(
    spark: SparkSession,
    survey_csv: str,
    indicator_csv: str,
    data_dir: str,
    by_header: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Import two CSV deliveries and the standard catalog into a new input directory, and return the table sizes.

    Malformed lines are quarantined in the same directory. Existing tables are not overwritten.
    """
    survey_lines, indicator_lines = (
        read_lines(spark, path, multi_line) for path in (survey_csv, indicator_csv)
    )
    years = ingest.get_delivered_years(indicator_lines)
    if not years:
        raise MissingColumnError(f"{indicator_csv} has no column headed by a year")
    surveys = ingest.parse_surveys(survey_lines, by_header)
    indicators = ingest.parse_indicators(indicator_lines)
    tables = {
        "raw_surveys": _build_survey_extract(surveys.accepted),
        "raw_indicators": _build_indicator_extract(indicators.accepted, years),
        "indicator_catalog": create_local_df(spark, STANDARD_CATALOG, CATALOG_SCHEMA),
        "rejected_surveys": surveys.rejected,
        "rejected_indicators": indicators.rejected,
    }
    return table_shapes(
        {
            name: write_table(df, table_path(data_dir, name), replace=False)
            for name, df in tables.items()
        }
    )
