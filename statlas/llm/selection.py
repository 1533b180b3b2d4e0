"""Join narrow ID tables to documents, avoiding a shuffle of the documents where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlas.functions.names import column
from statlas.llm.batches import unique_column_name
from statlas.sources.workspace import materialize

MAX_BROADCAST_IDS = 1_000_000


def _count_and_maybe_broadcast(ids: DataFrame) -> tuple[DataFrame, int]:
    staged = materialize(ids)
    count = staged.count()
    return F.broadcast(staged) if count <= MAX_BROADCAST_IDS else staged, count


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Materialize a table of one or two ID columns and broadcast it if it has at most `MAX_BROADCAST_IDS` rows.

    Larger tables fall back to a shuffle join, where Spark splits skewed partitions.
    """
    return _count_and_maybe_broadcast(ids)[0]


class IdSet:
    """IDs from a single-column table, broadcast as in `broadcast_ids_if_small`. Joins are null-safe."""

    def __init__(self, ids: DataFrame):
        self._ids, self._count = _count_and_maybe_broadcast(ids.toDF("id"))

    def __len__(self) -> int:
        return self._count

    def keep(self, docs: DataFrame, id_column: str) -> DataFrame:
        return self._join(docs, id_column, "left_semi")

    def discard(self, docs: DataFrame, id_column: str) -> DataFrame:
        return self._join(docs, id_column, "left_anti")

    def _join(self, docs: DataFrame, id_column: str, how: str) -> DataFrame:
        join_key = unique_column_name(docs, "_id")
        return docs.join(
            self._ids.toDF(join_key), column(id_column).eqNullSafe(F.col(join_key)), how
        )


def find_duplicate_ids(docs: DataFrame, id_column: str) -> IdSet:
    """Return the IDs that appear in more than one row."""
    return IdSet(
        docs.groupBy(column(id_column).alias("id"))
        .count()
        .filter("count > 1")
        .select("id")
    )
