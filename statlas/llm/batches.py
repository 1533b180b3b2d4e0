"""Utilities for running NumPy and native libraries over size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statlas.llm.ragged import lengths_to_offsets, iter_segment_slices

SLICE_SIZE = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

Kernel = Callable[[pa.Array], Sequence]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def apply_kernel(
    df: DataFrame,
    input_col: Column,
    output_ddl: str,
    kernel_factory: Callable[[], Kernel],
) -> DataFrame:
    """Apply a kernel to `input_col` (non-null strings or arrays) and append the columns defined by `output_ddl`.

    Each task creates its kernel once and calls it on every slice; the kernel returns one sequence per output
    field. Only `input_col` is serialised to Python. The result is unpacked with a generator expression, because
    Spark would inline a plain projection into every filter on it and evaluate the kernel twice.

    Sets the session's Arrow batch size limit to `BATCH_BYTES` unless one is already configured; the setting
    persists after this call. Each task holds several copies of a batch in off-heap memory.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in iter_slices(batch):
                results = zip(kernel(batch[row_slice]), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            pa.default_memory_pool().release_unused()

    result_col = unique_column_name(df, "_result")
    result_df = df.withColumn(result_col, run_kernel(input_col)).drop(*schema.names)
    return result_df.select("*", F.inline(F.array(result_col))).drop(result_col)


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_size` bytes or list elements, not counting each one's last row."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return iter_segment_slices(lengths_to_offsets(lengths.to_numpy() + 1), max_size)
