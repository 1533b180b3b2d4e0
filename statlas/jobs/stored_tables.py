"""Jobs that build the warehouse tables from the extracts and query them.

Results are materialized before they are returned, so reloading the same tables later cannot change them.
"""

from pyspark.sql import DataFrame, SparkSession

from statlas.jobs import handover
from statlas.jobs.support import Inputs, Outputs, run_concurrently
from statlas.operators.profiling import table_shapes
from statlas.plans import geography
from statlas.schema import PANEL_KEY, PANEL_TABLE, SURVEY_TABLE
from statlas.sources.csv_files import write_csv
from statlas.sources.workspace import checkpoint

COVERAGE_BY_REGION_SQL = """
WITH measured AS (SELECT country_code, region_code, count(*) AS years FROM country_indicators GROUP BY ALL),
surveyed AS (SELECT country_code, count(*) AS estimates FROM poverty_surveys GROUP BY ALL)
SELECT region_code, region_name, count(*) AS country_count, sum(years) AS panel_rows, sum(estimates) AS survey_rows
FROM measured
JOIN surveyed USING (country_code)
JOIN regions USING (region_code)
GROUP BY region_code, region_name
"""


def _build_wide_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {PANEL_TABLE: inputs.panel(), SURVEY_TABLE: inputs.poverty_surveys()}


def _store_all(spark: SparkSession, data_dir: str, output_dir: str | None) -> Outputs:
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    tables = {
        **_build_wide_tables(inputs),
        "regions": geography.regions(inputs.surveyed),
    }
    run_concurrently(spark, lambda name: outputs.store(name, tables[name]), tables)
    return outputs


def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the two wide tables as CSV, load them into the warehouse and return control totals.

    Existing versions are replaced only after a complete load. The totals are computed from the stored tables, one
    row per column, and a preview of each table is logged.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    tables = _build_wide_tables(inputs)
    run_concurrently(
        spark, lambda name: write_csv(tables[name], outputs.path(name)), tables
    )
    return handover.load(spark, outputs.root, catalog=inputs.catalog)


def preview_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int = handover.PREVIEW_ROWS,
) -> DataFrame:
    """Write the panel to the warehouse and read back its first rows, ordered by year and country."""
    outputs = Outputs(spark, output_dir)
    outputs.store(PANEL_TABLE, Inputs(spark, data_dir).panel())
    return checkpoint(
        outputs.warehouse.table(PANEL_TABLE).orderBy(*PANEL_KEY).limit(rows)
    )


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse tables, export the five standard analyses as CSV and return their key metrics.

    Full results are written under `analyses`. The returned summary has one row per result row, with its analysis,
    rank, label, year and key metric.
    """
    return handover.export_analyses(_store_all(spark, data_dir, output_dir))


def query_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = COVERAGE_BY_REGION_SQL,
) -> DataFrame:
    """Load the warehouse tables and run a Spark SQL query on them; the default reports data coverage by region."""
    return checkpoint(_store_all(spark, data_dir, output_dir).warehouse.sql(query))


def wide_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the two wide tables without writing them."""
    return table_shapes(_build_wide_tables(Inputs(spark, data_dir)))
