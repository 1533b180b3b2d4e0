"""Parse the numbered lines of raw CSV files into typed rows.

Lines are validated independently and in parallel; a file is never collected into one task. Each data line is either
accepted in full or rejected as `bad_shape` (unclosed quote, wrong field count, missing header) or `bad_value`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlas.functions.csv_text import (
    is_missing,
    is_parseable,
    collect_value_types,
    narrowest_type,
    parse_field,
    split_fields,
    split_header,
)
from statlas.functions.values import any_of, evaluate_once
from statlas.operators.joins import join_dimension
from statlas.operators.screening import ValidationResult
from statlas.operators.selection import first_per_key
from statlas.operators.small_tables import collect_bounded
from statlas.schema import SERIES_LABELS, SURVEY_FIELDS
from statlas.sources.workspace import materialize

LINE_ORDER = ("file_name", "line_no")
REJECT_COLUMNS = (*LINE_ORDER, "reason", "line_text")
MAX_COLUMNS = 10_000


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the header fields of each file."""
    first_lines = first_per_key(
        lines.filter("line_no = 1").select("file_name", "line_text"), ["file_name"]
    )
    return first_lines.select(
        "file_name", split_header(F.col("line_text")).alias("header")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no != 1 AND line_text != ''").select(
        *LINE_ORDER, "line_text"
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", evaluate_once(split_fields(F.col("line_text"))))


def _with_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join the raw data lines to their file's header layout, then split them into fields."""
    return _with_fields(
        join_dimension(_filter_data_lines(lines), materialize(layouts), ["file_name"])
    )


def _validate_lines(
    split_lines: DataFrame, expected_field_count: Column, has_bad_value: Column
) -> ValidationResult:
    """Validate each line once, keeping `fields` only for accepted lines and `line_text` only for rejected lines."""
    has_valid_shape = F.coalesce(
        F.array_size("fields") == expected_field_count, F.lit(False)
    )
    reason = F.when(~has_valid_shape, "bad_shape").when(has_bad_value, "bad_value")
    is_valid = F.isnull("reason")
    masked = {
        "fields": F.when(is_valid, F.col("fields")),
        "line_text": F.when(~is_valid, F.col("line_text")),
    }
    accepted, rejected = ValidationResult.by_reason(
        materialize(split_lines.withColumn("reason", reason).withColumns(masked))
    )
    return ValidationResult(accepted, rejected.select(*REJECT_COLUMNS))


def _survey_fields_by_header(lines: DataFrame) -> DataFrame:
    """Reorder fields into schema order by header name; null if a column is missing or the field count is wrong."""
    positions = F.transform(
        F.lit(list(SURVEY_FIELDS)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    layouts = _parse_headers(lines).select(
        "file_name", F.array_size("header").alias("width"), positions.alias("positions")
    )
    has_valid_shape = (F.array_size("fields") == F.col("width")) & (
        F.array_min("positions") >= 0
    )
    ordered_fields = F.transform(
        "positions", lambda position: F.get("fields", position)
    )
    return _with_layout(lines, layouts).withColumn(
        "fields", evaluate_once(F.when(has_valid_shape, ordered_fields))
    )


def parse_surveys(lines: DataFrame, by_header: bool = False) -> ValidationResult:
    """Parse survey files into one typed row per accepted line, with its file name and line number.

    By default, each line must contain exactly the schema's fields, in order. With `by_header`, fields are resolved
    by name, so files may reorder columns or include extra ones.
    """
    field_types = list(SURVEY_FIELDS.values())

    # One loop per type, instead of one check per field, keeps the generated code small enough to compile.
    def has_unparseable_field(data_type: str) -> Column:
        positions = F.lit(
            [
                index
                for index, field_type in enumerate(field_types)
                if field_type == data_type
            ]
        )
        return F.exists(
            positions, lambda index: ~is_parseable(F.get("fields", index), data_type)
        )

    has_bad_value = any_of(
        has_unparseable_field(data_type)
        for data_type in sorted(set(field_types) - {"string"})
    )
    split_lines = (
        _survey_fields_by_header(lines)
        if by_header
        else _with_fields(_filter_data_lines(lines))
    )
    accepted, rejected = _validate_lines(
        split_lines, F.lit(len(field_types)), has_bad_value
    )
    values = (
        parse_field(F.get("fields", i), field_types[i]).alias(name)
        for i, name in enumerate(SURVEY_FIELDS)
    )
    return ValidationResult(accepted.select(*LINE_ORDER, *values), rejected)


def _year_layouts(lines: DataFrame) -> DataFrame:
    """Return each indicator file's field count (`width`) and the index and year of each year column (`slots`)."""

    def parse_year_header(name: Column, index: Column) -> Column:
        is_year = (index >= len(SERIES_LABELS)) & name.rlike(r"\A[0-9]{4}\z")
        return F.when(
            is_year, F.struct(index.alias("index"), name.cast("int").alias("year"))
        )

    year_fields = F.array_compact(F.transform("header", parse_year_header))
    return _parse_headers(lines).select(
        "file_name", F.array_size("header").alias("width"), year_fields.alias("slots")
    )


def get_delivered_years(lines: DataFrame) -> list[int]:
    """Return the distinct years in the indicator headers. Four-digit years limit the collect to 10,000 rows."""
    return sorted(
        year
        for (year,) in _year_layouts(lines)
        .select(F.explode("slots.year"))
        .distinct()
        .collect()
    )


def parse_indicators(lines: DataFrame) -> ValidationResult:
    """Parse indicator files into long format, with one row per accepted line and year, including empty values.

    Year columns are detected per file as those whose header is exactly four digits.
    """
    has_bad_value = F.exists(
        "slots",
        lambda year_field: ~is_parseable(
            F.get("fields", year_field["index"]), "double"
        ),
    )
    accepted, rejected = _validate_lines(
        _with_layout(lines, _year_layouts(lines)), F.col("width"), has_bad_value
    )
    long_rows = accepted.select(*LINE_ORDER, "fields", F.inline("slots")).select(
        *LINE_ORDER,
        *(
            parse_field(F.get("fields", index), "string").alias(name)
            for index, name in enumerate(SERIES_LABELS)
        ),
        "year",
        parse_field(F.get("fields", "index"), "double").alias("value"),
    )
    return ValidationResult(long_rows, rejected)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, boolean or string) that fits all values, per file and column.

    Fields are aggregated by file, field count and position before joining to the header. That join excludes
    lines with the wrong field count, and the lines themselves are never shuffled.
    """
    keys = ["file_name", "width", "index"]
    field = F.col("field")

    def explode_fields(df: DataFrame, column: str) -> DataFrame:
        return df.select(
            "file_name",
            F.array_size(column).alias("width"),
            F.posexplode(column).alias("index", "field"),
        )

    values = explode_fields(_with_fields(_filter_data_lines(lines)), "fields").filter(
        ~is_missing(field)
    )
    type_stats = values.groupBy(*keys).agg(
        collect_value_types(field).alias("kinds"), F.count("*").alias("value_count")
    )
    return join_dimension(
        explode_fields(_parse_headers(lines), "header"), type_stats, keys
    ).select(
        "file_name",
        (F.col("index") + 1).alias("ordinal"),
        parse_field(field, "string").alias("column_name"),
        narrowest_type(F.col("kinds")).alias("inferred_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
    )


def parse_inferred(lines: DataFrame) -> ValidationResult:
    """Parse lines that match their header's field count, using a merged schema inferred from all files.

    Column names are matched case-insensitively. The first occurrence, by file name and position, sets each column's
    casing and order. Duplicate names within a file use the first field, and unnamed fields become `column<index>`.
    """

    def name_or_default(name: Column, index: Column) -> Column:
        return F.when(name != "", name).otherwise(F.concat(F.lit("column"), index))

    headers = materialize(
        _parse_headers(lines).withColumn(
            "header", F.transform("header", name_or_default)
        )
    )
    names = headers.select("file_name", F.posexplode("header").alias("index", "name"))
    first_seen = names.groupBy(F.lower("name").alias("key")).agg(
        F.min(F.struct(*names.columns)).alias("first")
    )
    columns = collect_bounded(
        first_seen.orderBy("first").select("key", "first.name"),
        MAX_COLUMNS,
        "column names",
    )

    keys = F.lit([key for key, _ in columns]).cast("array<string>")
    positions = F.transform(
        keys, lambda key: F.array_position("header", key).cast("int") - 1
    )
    lowercase_headers = headers.withColumn(
        "header", F.transform("header", lambda name: F.lower(name))
    )
    layouts = lowercase_headers.select(
        "file_name", F.array_size("header").alias("width"), positions.alias("positions")
    )
    accepted, rejected = _validate_lines(
        _with_layout(lines, layouts), F.col("width"), F.lit(False)
    )

    aligned = accepted.select(
        F.transform("positions", lambda position: F.get("fields", position)).alias(
            "fields"
        )
    )
    exploded = aligned.select(F.posexplode_outer("fields").alias("index", "field"))
    inferred_types = dict(
        exploded.groupBy("index")
        .agg(narrowest_type(collect_value_types(F.col("field"))))
        .collect()
    )
    values = (
        parse_field(F.get("fields", index), inferred_types.get(index, "string")).alias(
            name
        )
        for index, (_, name) in enumerate(columns)
    )
    return ValidationResult(aligned.select(*values), rejected)
