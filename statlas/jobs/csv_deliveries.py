"""Jobs that read, inspect and export CSV.

Raw deliveries are read from the input directory, either as tables of lines (`survey_csv_lines.parquet`,
`indicator_csv_lines.parquet`) or as directories of CSV files (`survey_csv`, `indicator_csv`). Each line is one
record, unless `multi_line` is set to allow line breaks in quoted fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlas.jobs import handover
from statlas.jobs.support import Inputs, Outputs, run_concurrently
from statlas.operators.columns import union_all
from statlas.plans import ingest, reconciliation
from statlas.sources.csv_files import export_csv
from statlas.sources.csv_lines import resolve_delivery_path, read_lines
from statlas.sources.tables import read_table, repartition_if_small, write_table

# Maps each source to its delivery name and parser.
SOURCES = {
    "surveys": ("survey_csv", ingest.parse_surveys),
    "indicators": ("indicator_csv", ingest.parse_indicators),
}


def _lines(
    spark: SparkSession, data_dir: str, source: str, multi_line: bool = False
) -> DataFrame:
    return repartition_if_small(
        read_lines(
            spark,
            resolve_delivery_path(spark, data_dir, SOURCES[source][0]),
            multi_line,
        )
    )


def _union_with_label(label: str, tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    )


def _read_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    source: str,
    multi_line: bool,
) -> DataFrame:
    accepted_df, rejected_df = SOURCES[source][1](
        _lines(spark, data_dir, source, multi_line)
    )
    write_table(rejected_df, Outputs(spark, output_dir).path(f"rejected_{source}"))
    return accepted_df


def read_survey_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Parse the survey CSV files into typed rows and quarantine malformed lines.

    Each row keeps its file name and line number. The entire line is rejected if it has an unclosed quote, the wrong
    number of fields or a value that does not match its type.
    """
    return _read_source(spark, data_dir, output_dir, "surveys", multi_line)


def read_indicator_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Parse the indicator CSV files into typed, long-format rows and quarantine malformed lines.

    Files may have different year columns. Returns one row per line and year in that file's header, for all
    indicator codes, with the file name and line number.
    """
    return _read_source(spark, data_dir, output_dir, "indicators", multi_line)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines from both deliveries, each with its rejection reason.

    The reason is `bad_shape` or `bad_value`. The raw text is preserved so that it can be corrected and
    resubmitted.
    """
    rejected_dfs = {
        source: parse(_lines(spark, data_dir, source)).rejected
        for source, (_, parse) in SOURCES.items()
    }
    return write_table(
        _union_with_label("source", rejected_dfs),
        Outputs(spark, output_dir).path("quarantine"),
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all of its lines.

    Use this to inspect a new delivery before loading it: a numeric column inferred as `string` contains a value
    that would be rejected.
    """
    return _union_with_label(
        "source",
        {
            source: ingest.infer_types(_lines(spark, data_dir, source))
            for source in SOURCES
        },
    )


def load_inferred_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load both deliveries as-is into named tables with inferred types, and return control totals.

    This makes them queryable in SQL, as `survey_delivery` and `indicator_delivery`, before a schema has been
    defined. The totals are computed from the stored tables, one row per column.
    """
    output_root = Outputs(spark, output_dir).root

    def load_delivery(dataset: str) -> DataFrame:
        path = resolve_delivery_path(spark, data_dir, f"{dataset}_csv")
        return handover.load_csv(
            spark, path, f"{dataset}_delivery", output_root, multi_line
        )

    return union_all(
        run_concurrently(spark, load_delivery, ["survey", "indicator"]).values()
    )


def diff_indicator_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Return the values that the indicator CSV delivery would insert, update or delete in the current extract.

    Only cells present in the delivery are compared, so omitted series or years are not treated as deletes. Neither
    are malformed lines, which are quarantined.
    """
    delivery_df = _read_source(spark, data_dir, output_dir, "indicators", multi_line)
    return reconciliation.find_delivery_changes(
        Inputs(spark, data_dir).extract(), delivery_df
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the indicator extract with minimal and with full quoting, and read both copies back.

    Both copies must equal the extract, with blanks read as null. This shows that the CSV dialect used by all
    exports is lossless, including for line breaks and leading or trailing whitespace.
    """
    extract_df = repartition_if_small(read_table(spark, data_dir, "raw_indicators"))
    outputs = Outputs(spark, output_dir)

    def export_with_quoting(quoting: str) -> DataFrame:
        return export_csv(
            extract_df,
            outputs.path(f"indicators_quoting_{quoting}"),
            quote_all=quoting == "all",
        )

    return _union_with_label(
        "quoting", run_concurrently(spark, export_with_quoting, ["minimal", "all"])
    )
