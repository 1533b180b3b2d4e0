"""Move small tables, such as catalogs and model parameters, between Spark and the Python driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statlas.errors import TooManyRowsError

FEW_ROWS = 1000


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise `TooManyRowsError` above `max_rows` instead of truncating."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"more than {max_rows} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Uses Arrow so that the plan needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def local_copy_if_small(df: DataFrame) -> DataFrame | None:
    """Return a driver-local copy of `df` if it has at most `FEW_ROWS` rows, otherwise None."""
    rows = df.take(FEW_ROWS + 1)
    return (
        create_local_df(df.sparkSession, rows, df.schema.toNullable().toDDL())
        if len(rows) <= FEW_ROWS
        else None
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast `df` if its actual row count is small. Spark can only estimate sizes after a filter or aggregation."""
    local_df = local_copy_if_small(df)
    return df if local_df is None else F.broadcast(local_df)
