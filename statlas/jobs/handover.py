"""Pipeline steps that start from the tables in an output directory instead of the raw extracts.

Use these when the tables were corrected manually or supplied externally. Each table is a directory of CSV files,
or a single file with a `.csv` extension, under the name that the jobs give it. Columns are matched by header.
If no quoted field contains a line break, `single_line` lets Spark split a large file across tasks.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlas.catalog import STANDARD_CATALOG, Catalog
from statlas.errors import MissingInputError
from statlas.jobs.support import Outputs, run_concurrently
from statlas.operators.columns import move_to_front, require_columns
from statlas.operators.ordering import with_global_row_number
from statlas.operators.profiling import AUDIT_SCHEMA, audit_groups, audit_tables
from statlas.operators.small_tables import create_local_df
from statlas.plans import analyses, geography, ingest, layouts, panel, surveys
from statlas.plans.analyses import STANDARD_ANALYSES
from statlas.schema import GEOGRAPHY_COLUMNS, PANEL_TABLE, SURVEY_TABLE
from statlas.sources import filesystem
from statlas.sources.csv_files import export_csv, infer_schema, read_csv, write_csv
from statlas.sources.csv_lines import read_lines
from statlas.sources.tables import repartition_if_small, write_table
from statlas.sources.workspace import checkpoint

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def _locate(outputs: Outputs, name: str) -> str:
    for path in (outputs.path(name), outputs.path(f"{name}.csv")):
        if filesystem.exists(outputs.spark, path):
            return path
    raise MissingInputError(f"table {name} not found in {outputs.root}")


def _read_table(
    outputs: Outputs, catalog: Catalog, multi_line: bool, name: str
) -> DataFrame:
    """Read a CSV table with its expected columns first, followed by any extra columns with inferred types.

    Missing non-key columns are filled with null.
    """
    path = _locate(outputs, name)
    expected_types = layouts.column_types(layouts.table_columns(catalog)[name])
    schema = infer_schema(outputs.spark, path, expected_types, multi_line=multi_line)
    df = read_csv(outputs.spark, path, schema, multi_line=multi_line)
    require_columns(df, layouts.key_columns(name), name)
    if missing_cols := {
        col: F.lit(None).cast(dtype)
        for col, dtype in expected_types.items()
        if col not in df.columns
    }:
        logger.warning("%s has no column %s", name, ", ".join(missing_cols))
    return move_to_front(df.withColumns(missing_cols), list(expected_types))


def _write_table(outputs: Outputs, name: str, df: DataFrame) -> DataFrame:
    outputs.store(name, df)
    stored_df = outputs.warehouse.table(name)
    logger.info(
        "first rows of %s:\n%s", name, "\n".join(map(str, stored_df.take(PREVIEW_ROWS)))
    )
    return stored_df


def build_wide_tables(
    entities: Mapping[str, DataFrame], catalog: Catalog
) -> dict[str, DataFrame]:
    """Build the two wide tables from the eleven entity tables."""
    geography_df = geography.combine(entities["countries"], entities["regions"])
    return {
        PANEL_TABLE: panel.from_topics(entities, catalog, geography_df),
        SURVEY_TABLE: surveys.poverty_surveys(
            entities["surveys"],
            surveys.pivot_deciles(entities["deciles"]),
            geography_df,
        ),
    }


def assemble(
    spark: SparkSession,
    output_dir: str,
    single_line: bool = False,
    *,
    catalog: Catalog = STANDARD_CATALOG,
) -> DataFrame:
    """Build the two wide CSV tables from the eleven entity tables in a directory and return control totals by country.

    Each table's size is logged. The totals are computed by reading the files back, one row per numeric column.
    """
    outputs = Outputs(spark, output_dir)
    columns_by_table = layouts.table_columns(catalog)
    entity_dfs = run_concurrently(
        spark, partial(_read_table, outputs, catalog, not single_line), layouts.ENTITIES
    )
    wide_dfs = build_wide_tables(
        {name: df.select(*columns_by_table[name]) for name, df in entity_dfs.items()},
        catalog,
    )
    exported_dfs = run_concurrently(
        spark, lambda name: export_csv(wide_dfs[name], outputs.path(name)), wide_dfs
    )
    totals_df = audit_groups(exported_dfs, ["country_code", *GEOGRAPHY_COLUMNS])
    return move_to_front(totals_df, ["table_name", "country_code", "column_name"])


def load(
    spark: SparkSession,
    output_dir: str,
    single_line: bool = False,
    *,
    catalog: Catalog = STANDARD_CATALOG,
) -> DataFrame:
    """Load the two wide CSV tables in a directory into named tables, log a preview and return control totals.

    Extra columns are kept, with inferred types.
    """
    outputs = Outputs(spark, output_dir)
    tables = {
        name: _read_table(outputs, catalog, not single_line, name)
        for name in (PANEL_TABLE, SURVEY_TABLE)
    }
    return checkpoint(
        audit_tables(
            run_concurrently(
                spark, lambda name: _write_table(outputs, name, tables[name]), tables
            )
        )
    )


def load_csv(
    spark: SparkSession,
    path: str,
    table: str,
    output_dir: str,
    multi_line: bool = False,
) -> DataFrame:
    """Load a CSV file or directory into a named table with inferred types, log a preview and return control totals.

    The files may have different columns; see `ingest.parse_inferred`. Lines that do not match their header are
    quarantined in `rejected_<table>`. If no file has a header, the table is left unchanged and the result is empty.
    """
    outputs = Outputs(spark, output_dir)
    accepted_df, rejected_df = ingest.parse_inferred(
        repartition_if_small(read_lines(spark, path, multi_line))
    )
    write_table(rejected_df, outputs.path(f"rejected_{table}"))
    if not accepted_df.columns:
        logger.warning(
            "%s has no header, so the table %s is left as it was", path, table
        )
        return create_local_df(spark, [], AUDIT_SCHEMA)
    return audit_tables({table: _write_table(outputs, table, accepted_df)})


def deliver_analysis(outputs: Outputs, name: str) -> DataFrame:
    """Run a standard analysis on the stored tables, write it as CSV and return it with row numbers in `place`."""
    analysis = STANDARD_ANALYSES[name]
    input_dfs = (
        require_columns(outputs.warehouse.table(table), cols, table)
        for table, cols in analysis.reads.items()
    )
    result_df = with_global_row_number(analysis.run(*input_dfs))
    write_csv(result_df.drop("place"), outputs.path("analyses", name))
    return result_df


def export_analyses(outputs: Outputs) -> DataFrame:
    """Run and export all five standard analyses and return their key metrics."""
    return analyses.format_report_lines(
        run_concurrently(
            outputs.spark, partial(deliver_analysis, outputs), STANDARD_ANALYSES
        )
    )


def report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Run and export the five standard analyses from the named tables stored in a directory."""
    return export_analyses(Outputs(spark, output_dir))


def sql(spark: SparkSession, output_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query against the named tables stored in a directory."""
    return Outputs(spark, output_dir).warehouse.sql(query)
