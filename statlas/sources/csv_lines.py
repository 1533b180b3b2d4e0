"""Read raw CSV input as a table of numbered lines: file_name, line_no and line_text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlas.errors import MissingInputError
from statlas.functions.csv_text import ends_inside_quotes
from statlas.operators.columns import require_columns
from statlas.operators.joins import join_dimension
from statlas.sources import filesystem
from statlas.sources.tables import table_path
from statlas.sources.workspace import materialize

LINE_COLUMNS = ("file_name", "line_no", "line_text")


def resolve_delivery_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the table `<name>_lines.parquet` if it exists, otherwise of the directory `<name>`."""
    parquet_path = table_path(data_dir, f"{name}_lines")
    return (
        parquet_path
        if filesystem.exists(spark, parquet_path)
        else filesystem.join(data_dir, name)
    )


def read_lines(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read lines from a CSV file, a directory (recursively) or, if `path` ends in `.parquet`, a table of lines.

    File names are relative to the input directory. With `multi_line`, a record with line breaks in a quoted field
    becomes one row, numbered by its first line. This requires sorting each file's lines in a single task.
    """
    path = str(path).rstrip("/")
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"CSV input not found at {path}")
    if path.endswith(".parquet"):
        lines = require_columns(spark.read.parquet(path), LINE_COLUMNS, path).select(
            *LINE_COLUMNS
        )
        return _merge_multiline_records(lines) if multi_line else lines
    lines = _with_line_numbers(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True),
        _file_name(spark, path),
    )
    records = _merge_multiline_records(lines) if multi_line else lines
    return records.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def _file_name(spark: SparkSession, path: str) -> Column:
    """Return each row's source file path relative to `path`, or to its parent if `path` is a single file."""
    segments = [
        segment
        for segment in filesystem.qualify_path(spark, path).split("/")
        if segment
    ]
    depth = len(segments) if filesystem.is_folder(spark, path) else len(segments) - 1
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]+/+){{{depth}}}", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Append each line that starts inside a quoted field to the previous line.

    A line either resets the quote state to a fixed value, preserves it, or toggles it. The state after any line
    can therefore be derived from the last reset and the number of toggles since.
    """
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    opens_quote, stays_quoted = (
        ends_inside_quotes(F.concat(F.lit(prefix), "line_text")) for prefix in ("", '"')
    )
    toggle_count = F.count_if(opens_quote & ~stays_quoted).over(file_window)
    last_reset = F.last(
        F.when(opens_quote == stays_quoted, opens_quote.cast("int") + F.col("flips")),
        True,
    )
    first_line_no = F.max(
        F.when(F.lag("ends_inside", 1, 0).over(file_window) == 0, F.col("line_no"))
    ).over(file_window)
    tagged_lines = (
        lines.withColumn("flips", toggle_count)
        .withColumn(
            "ends_inside",
            (F.zeroifnull(last_reset.over(file_window)) + F.col("flips")) % 2,
        )
        .select(
            "file_name",
            first_line_no.alias("first_line_no"),
            F.struct("line_no", "line_text").alias("line"),
        )
    )
    record_text = F.array_join(F.sort_array(F.collect_list("line"))["line_text"], "\n")
    return (
        tagged_lines.groupBy("file_name", "first_line_no")
        .agg(record_text)
        .toDF(*LINE_COLUMNS)
    )


def _with_line_numbers(text_df: DataFrame, file_name: Column) -> DataFrame:
    """Add per-file line numbers, even when a large file is split into blocks that are read in parallel.

    A line's number is its position in its block plus the line count of the file's earlier blocks, so only one
    row per block needs to be sorted.
    """
    block_key = ["file_name", "block"]
    lines = materialize(
        text_df.select(
            file_name.alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy(*block_key).agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets = materialize(
        block_stats.select(
            *block_key, (last_line_no - F.col("last_serial")).alias("shift")
        )
    )
    line_no = (F.col("serial") + F.col("shift")).cast("int")
    return join_dimension(lines, block_offsets, block_key).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )
