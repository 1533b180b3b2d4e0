"""Versioned Parquet tables that can be replaced or updated while they are being read.

Overwriting a Parquet directory in place deletes the old rows before the new ones are committed. Instead, each
write goes to a new directory and is committed by creating a small manifest that lists the current directories:

    <root>/data/write=<id>/[year=2015/]part-*.parquet
    <root>/manifests/0000000003.json

An interrupted write leaves the table unchanged. A single writer is assumed. Files are never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statlas.errors import MissingInputError
from statlas.operators.small_tables import collect_bounded, create_local_df
from statlas.sources import filesystem

MAX_PARTITIONS = 10_000


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    `folders` maps each partition value ("" for an unpartitioned table) to its data directory. `batch_id` is the
    last micro-batch included in the version.
    """

    version: int
    schema: str
    partition_by: str | None
    folders: dict[str, str]
    batch_id: int | None


class VersionedTable:
    """A table stored under `root`, optionally partitioned by one non-null integer column, such as the year."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self._manifests = filesystem.join(self.root, "manifests")

    def data_path(self, *parts: str) -> str:
        return filesystem.join(self.root, "data", *parts)

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table does not exist yet."""
        names = filesystem.list_names(self.spark, self._manifests)
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def manifest(self, version: int | None = None) -> Manifest:
        version = version or self.version()
        if not version:
            raise MissingInputError(f"no table is stored at {self.root}")
        return Manifest(
            **json.loads(filesystem.read_text(self.spark, self._manifest_path(version)))
        )

    def read(
        self, partitions: Collection[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the current or given version, optionally only `partitions`. Later writes do not affect the result."""
        manifest = self.manifest(version)
        paths = [
            self.data_path(folder)
            for value, folder in manifest.folders.items()
            if partitions is None or int(value) in partitions
        ]
        if not paths:
            return create_local_df(self.spark, [], manifest.schema)
        schema = StructType.fromDDL(manifest.schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.data_path())
            .parquet(*paths)
            .to(schema)
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the table with `df`, creating the table if needed."""
        version = self.version() + 1
        schema = df.schema.toNullable().toDDL()
        self._commit(
            Manifest(
                version, schema, partition_by, self._write(df, partition_by), batch_id
            )
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], batch_id: int | None = None
    ) -> None:
        """Overwrite only the given partitions with `df`, dropping any of them for which `df` has no rows."""
        current = self.manifest()
        retained = {
            value: folder
            for value, folder in current.folders.items()
            if int(value) not in partitions
        }
        written = self._write(
            df.to(StructType.fromDDL(current.schema)), current.partition_by
        )
        if unexpected_partitions := [
            value for value in written if int(value) not in partitions
        ]:
            raise ValueError(
                f"rows lie outside the partitions to replace: {', '.join(unexpected_partitions)}"
            )
        self._commit(
            Manifest(
                current.version + 1,
                current.schema,
                current.partition_by,
                retained | written,
                batch_id,
            )
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Merge `df` into the table by applying `combine` to the union of the existing and incoming rows.

        With `partition_by`, only the partitions present in `df` are read and rewritten, and `df` is evaluated
        twice. `batch_id` is recorded in the manifest.
        """
        if not self.version():
            self.replace(combine(df), partition_by, batch_id)
        elif partition_by is None:
            self.replace(combine(self.read().unionByName(df)), batch_id=batch_id)
        else:
            partitions = partition_values(df, partition_by)
            self.replace_partitions(
                combine(self.read(partitions).unionByName(df)), partitions, batch_id
            )

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for cleanup by a retention policy."""
        referenced_dirs = {
            folder.split("/")[0] for folder in self.manifest().folders.values()
        }
        names = filesystem.list_names(self.spark, self.data_path())
        return [self.data_path(name) for name in names if name not in referenced_dirs]

    def _write(self, df: DataFrame, partition_by: str | None) -> dict[str, str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        path = self.data_path(write_dir)
        if partition_by is None:
            df.write.parquet(path)
            return {"": write_dir}
        # Rebalance so that small partitions are written as one file and large ones are split across tasks.
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
        prefix = f"{partition_by}="
        partition_dirs = [
            name
            for name in filesystem.list_names(self.spark, path)
            if name.startswith(prefix)
        ]
        return {
            str(int(name.removeprefix(prefix))): f"{write_dir}/{name}"
            for name in partition_dirs
        }

    def _manifest_path(self, version: int) -> str:
        return filesystem.join(self._manifests, f"{version:010d}.json")

    def _commit(self, manifest: Manifest) -> None:
        filesystem.create_text_atomically(
            self.spark,
            self._manifest_path(manifest.version),
            json.dumps(asdict(manifest)),
        )


def partition_values(df: DataFrame, partition_by: str) -> set[int]:
    """Return the distinct values of the partition column in `df`."""
    rows = collect_bounded(
        df.select(partition_by).distinct(), MAX_PARTITIONS, f"values of {partition_by}"
    )
    return {value for (value,) in rows}
