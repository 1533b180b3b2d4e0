"""Write shuffled training shards using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that each fit in memory. The second shuffles each
bucket with Fisher-Yates and writes it. The concatenated buckets form a uniformly random permutation of all rows,
which is split into shards with equal row counts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from statlas.functions.names import column
from statlas.llm.batches import unique_column_name
from statlas.llm.ragged import lengths_to_offsets
from statlas.llm.selection import find_duplicate_ids
from statlas.sources.workspace import materialize

BUCKET_BYTES = 32 * 2**20
# Bucket row offsets are broadcast, at eight bytes each. This limit allows 256 TiB at the default bucket size.
MAX_BUCKETS = 2**23
FIXED_ROW_BYTES = 128
_VARIABLE_LENGTH_TYPES = (
    StringType,
    BinaryType,
    ArrayType,
    MapType,
    StructType,
    VariantType,
)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(count)`."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def bucket_count(df: DataFrame, bucket_bytes: int) -> int:
    """Estimate the number of buckets needed (at least one). Variable-length values are measured as strings."""
    variable_columns = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    sizes = [
        F.coalesce(F.octet_length(col.cast("string")), F.lit(0))
        for col in variable_columns
    ]
    total_bytes = df.agg(
        F.sum(sum(sizes, F.lit(FIXED_ROW_BYTES).cast("long")))
    ).first()[0]
    return math.ceil((total_bytes or 1) / bucket_bytes)


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
) -> DataFrame:
    """Write all rows in random order to `shard=N` partitions of a new Parquet `folder`, and read them back.

    Adds the columns `shard` and `slot`, a contiguous zero-based index within the shard. Shard row counts differ by
    at most one. If IDs are unique, the order depends only on the rows, `seed` and `bucket_bytes`, regardless of
    input partitioning. Rows with duplicate IDs, including nulls, are all kept and shuffled independently. Null,
    empty and long texts are written unchanged, and empty input produces an empty folder. All columns count towards
    the bucket size, so rows can also hold pages or token IDs.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    num_buckets = bucket_count(docs, bucket_bytes)
    if num_buckets > MAX_BUCKETS:
        raise ValueError(f"{num_buckets} buckets are too many; raise bucket_bytes")

    key_column = unique_column_name(docs, "_ticket")
    bucket_column = unique_column_name(docs, "_bucket")
    bucketed = _with_shuffle_keys(docs, id_column, seed, key_column).withColumn(
        bucket_column, F.pmod(key_column, F.lit(num_buckets))
    )
    bucket_ids, counts = bucketed.groupBy(bucket_column).count().toArrow().columns
    bucket_offsets = spark.sparkContext.broadcast(
        lengths_to_offsets(np.bincount(bucket_ids, counts, num_buckets))
    )

    def shuffle_bucket(rows: pa.Table) -> pa.Table:
        bucket_id = rows[bucket_column][0].as_py()
        total_rows = int(bucket_offsets.value[-1])
        # Input order is nondeterministic, so sort by shuffle key before permuting.
        order = np.argsort(rows[key_column].to_numpy())[
            fisher_yates(len(rows), np.random.default_rng([seed, bucket_id]))
        ]
        positions = bucket_offsets.value[bucket_id] + np.arange(len(rows))
        shard_starts = np.arange(num_shards) * (total_rows // num_shards) + np.minimum(
            np.arange(num_shards), total_rows % num_shards
        )
        shard_ids = np.searchsorted(shard_starts, positions, side="right") - 1
        sharded = (
            rows.drop_columns([key_column, bucket_column])
            .take(order)
            .append_column("shard", pa.array(shard_ids, pa.int32()))
        )
        return sharded.append_column(
            "slot", pa.array(positions - shard_starts[shard_ids])
        )

    schema = StructType(list(docs.schema)).add("shard", "integer").add("slot", "long")
    shuffled = bucketed.groupBy(bucket_column).applyInArrow(shuffle_bucket, schema)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return spark.read.schema(schema).parquet(folder).select(*map(column, schema.names))


def _with_shuffle_keys(
    docs: DataFrame, id_column: str, seed: int, key_column: str
) -> DataFrame:
    """Add a seeded per-row hash as `key_column`.

    Rows with duplicate IDs are distinguished by their input position. That can change on a task retry, so their
    keys are materialized before anything depends on them.
    """
    shuffle_key = F.xxhash64(F.lit(seed).cast("long"), column(id_column))
    duplicate_ids = find_duplicate_ids(docs, id_column)
    if not duplicate_ids:
        return docs.withColumn(key_column, shuffle_key)
    duplicate_rows = duplicate_ids.keep(docs, id_column).withColumn(
        key_column, F.xxhash64(shuffle_key, F.monotonically_increasing_id())
    )
    return (
        duplicate_ids.discard(docs, id_column)
        .withColumn(key_column, shuffle_key)
        .union(materialize(duplicate_rows))
    )
