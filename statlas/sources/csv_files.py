"""Read and write CSV directories in a common dialect: UTF-8, header row, doubled inner quotes, empty field for null."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from statlas.functions.csv_text import is_missing, collect_value_types, narrowest_type
from statlas.functions.names import column, quoted
from statlas.operators.columns import blank_to_null

logger = logging.getLogger(__name__)

_DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
# Repetitive text compresses well at gzip's fastest level, so higher levels are not worth the extra time.
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def write_csv(
    df: DataFrame, path: str, *, quote_all: bool = False, compression: str | None = None
) -> None:
    """Overwrite the directory `path` with one file per partition and log the row and column counts.

    Fields are quoted only where needed, unless `quote_all` is set. Reading the files in name order preserves
    the DataFrame's sort order. Rows are counted during the write to avoid a second pass.
    `compression` is a Spark codec, such as `gzip`, which readers detect from the file extension.
    """
    write_metrics = Observation()
    blank_to_null(df).observe(write_metrics, F.count("*").alias("rows")).write.options(
        **_FAST_GZIP
    ).csv(
        path,
        mode="overwrite",
        compression=compression,
        quoteAll=quote_all,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    )
    logger.info(
        "wrote %d rows and %d columns to %s",
        write_metrics.get.get("rows", 0),
        len(df.columns),
        path,
    )


def _scan(
    spark: SparkSession, path: str, schema: StructType | None, multi_line: bool
) -> DataFrame:
    return spark.read.csv(
        path,
        schema=schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=multi_line,
        recursiveFileLookup=True,
        nanValue="NA",
        # Defaults to the NUL character, which would then be dropped from quoted text.
        charToEscapeQuoteEscaping='"',
        **_DIALECT,
    )


def _parse_exact_number(field: StructField) -> Column:
    """Cast a string column to an integral or decimal type (no NaN). Missing values become null; invalid ones raise."""
    text = column(field.name)
    error_message = F.concat(
        F.lit(
            f"{field.name} must be of type {field.dataType.simpleString()}, but holds "
        ),
        text,
    )
    return F.when(
        ~is_missing(text),
        F.coalesce(text.try_cast(field.dataType), F.raise_error(error_message)),
    )


def infer_schema(
    spark: SparkSession,
    path: str,
    known_types: Mapping[str, str] | None = None,
    *,
    multi_line: bool = True,
) -> str:
    """Return a DDL schema for the header's columns. Columns not in `known_types` are inferred with a full scan."""
    raw_df = _scan(spark, path, None, multi_line)
    types = dict(known_types or {})
    if untyped_columns := [name for name in raw_df.columns if name not in types]:
        types.update(
            zip(
                untyped_columns,
                raw_df.agg(
                    *(
                        narrowest_type(collect_value_types(column(name)))
                        for name in untyped_columns
                    )
                ).first(),
            )
        )
    return ", ".join(f"{quoted(name)} {types[name]}" for name in raw_df.columns)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file, or a directory recursively. The schema is inferred if not provided.

    Empty fields are read as null, as are `NA` and `NaN` in numeric columns. The read fails if the header or a
    value does not match the schema. With `multi_line`, quoted fields may span lines, so each file is read by a
    single task; otherwise, large files are split across tasks.
    """
    schema = schema or infer_schema(spark, path, multi_line=multi_line)
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    exact_numeric_fields = [
        field
        for field in fields
        if isinstance(field.dataType, IntegralType | DecimalType)
    ]
    read_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field in exact_numeric_fields
                else field
            )
            for field in fields
        ]
    )
    df = blank_to_null(_scan(spark, path, read_schema, multi_line))
    return df.withColumns(
        {field.name: _parse_exact_number(field) for field in exact_numeric_fields}
    )


def export_csv(df: DataFrame, path: str, *, quote_all: bool = False) -> DataFrame:
    """Write `df` with `write_csv` and return a DataFrame read back from the written files."""
    write_csv(df, path, quote_all=quote_all)
    return read_csv(df.sparkSession, path, df.schema)
