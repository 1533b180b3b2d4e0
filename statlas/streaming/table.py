"""A table sink that applies each micro-batch of a streaming query exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statlas.operators.columns import union_all
from statlas.sources import filesystem
from statlas.sources.versioned import VersionedTable

COMPACTION_INTERVAL = 20


class StreamTable:
    """A merge-on-read table: compacted rows plus one increment for each batch since the last compaction.

    `combine` reduces rows to one per key, by keeping the latest or by summing, and must accept its own output.
    A batch's keys are spread across the table, so merging it in place would rewrite nearly the whole table.
    An increment writes only the batch's own data and is visible to readers immediately, while the rewrite is
    amortized over `compact_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.spark = spark
        self.root = root
        self.combine = combine
        self.partition_by = partition_by
        self.compact_every = compact_every
        self.compacted = VersionedTable(spark, root)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one batch into the table; for use with `foreachBatch`. Replaying the last batch is idempotent."""
        pending = self._pending_batches()
        if batch_id == pending.stop - 1:
            # A replayed batch must still be evaluated so that the query commits its state.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != pending.stop:
            raise ValueError(
                f"{self.root} expects batch {pending.stop}, not {batch_id}: is this its checkpoint?"
            )
        self.combine(batch_df).write.parquet(
            self._increment(batch_id), mode="overwrite"
        )
        filesystem.create_text_atomically(self.spark, self._marker(batch_id), "")
        if len(pending) + 1 >= self.compact_every:
            self.compact()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        version = self.compacted.version()
        pending = self._pending_batches(version)
        if not pending:
            return self.compacted.read()
        compacted_dfs = [self.compacted.read(version=version)] if version else []
        return self.combine(union_all([*compacted_dfs, self._read_increments(pending)]))

    def compact(self) -> None:
        """Merge pending increments into the affected partitions so that reads no longer have to merge them."""
        if pending := self._pending_batches():
            self.compacted.merge(
                self._read_increments(pending),
                self.combine,
                self.partition_by,
                pending[-1],
            )

    def _pending_batches(self, version: int | None = None) -> range:
        """Return the IDs of committed batches not yet compacted as of `version`, by default the current version."""
        version = self.compacted.version() if version is None else version
        first_batch_id = next_batch_id = (
            self.compacted.manifest(version).batch_id + 1 if version else 0
        )
        while filesystem.exists(self.spark, self._marker(next_batch_id)):
            next_batch_id += 1
        return range(first_batch_id, next_batch_id)

    def _read_increments(self, batch_ids: range) -> DataFrame:
        return self.spark.read.parquet(*map(self._increment, batch_ids))

    def _increment(self, batch_id: int) -> str:
        return filesystem.join(self.root, "increments", f"{batch_id:010d}")

    def _marker(self, batch_id: int) -> str:
        return filesystem.join(self._increment(batch_id), "_complete")
