"""Versioned tables registered in the session catalog so that SQL can query them by name."""

import hashlib
import logging
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statlas.functions.names import quoted, text_literal
from statlas.sources import filesystem
from statlas.sources.versioned import Manifest, VersionedTable

logger = logging.getLogger(__name__)


class Warehouse:
    """A directory of versioned Parquet tables, each registered by name in the session catalog.

    Each version is a separate external table, and the name is a view over the current one. The view is switched
    in a single statement once a new version is complete, so the name always resolves and a failed load leaves
    the previous version available. Tables and views are created in `database`, by default the current database.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root
        self.database = database
        self._registered: dict[str, Manifest] = {}
        self._registering = threading.Lock()

    def storage(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, filesystem.join(self.root, name))

    def names(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, self.root)
            if self.storage(name).version()
        ]

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or replace a named table."""
        self.storage(name).replace(df, partition_by)
        logger.info("stored version %d of table %s", self.register(name).version, name)

    def table(self, name: str) -> DataFrame:
        """Read the current version of a table through its catalog view."""
        self.register(name)
        return self.spark.table(self._identifier(name))

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run SQL against the current table versions, binding `:name` markers from `parameters`."""
        for name in self.names():
            self.register(name)
        return self.spark.sql(query, args=parameters)

    def register(self, name: str) -> Manifest:
        """Ensure that the view `name` points to the current version. Thread-safe."""
        storage = self.storage(name)
        with self._registering:
            manifest = storage.manifest()
            if self._registered.get(name) != manifest:
                self._point_name(
                    name, self._declare_version(name, storage, manifest), manifest
                )
                self._registered[name] = manifest
        return manifest

    def _identifier(self, name: str) -> str:
        return f"{quoted(self.database or self.spark.catalog.currentDatabase())}.{quoted(name)}"

    def _declare_version(
        self, name: str, storage: VersionedTable, manifest: Manifest
    ) -> str:
        """Create a version's external table if needed, add any missing partitions and return its identifier."""
        digest = hashlib.sha256(repr((storage.root, manifest)).encode()).hexdigest()[
            :12
        ]
        table = self._identifier(f"{name}_v{manifest.version}_{digest}")
        locations = {
            value: text_literal(storage.data_path(folder))
            for value, folder in manifest.folders.items()
        }
        create_sql = (
            f"CREATE TABLE IF NOT EXISTS {table} ({manifest.schema}) USING parquet"
        )
        if manifest.partition_by is None:
            self.spark.sql(f"{create_sql} LOCATION {locations['']}")
        else:
            key = quoted(manifest.partition_by)
            self.spark.sql(
                f"{create_sql} PARTITIONED BY ({key}) LOCATION {text_literal(storage.data_path())}"
            )
            if partitions := [
                f"PARTITION ({key} = {value}) LOCATION {path}"
                for value, path in locations.items()
            ]:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}"
                )
        return table

    def _point_name(self, name: str, table: str, manifest: Manifest) -> None:
        """Point the view `name` at `table`, listing columns explicitly because Spark puts partition columns last."""
        view = self._identifier(name)
        catalog = self.spark.catalog
        if catalog.tableExists(view) and catalog.getTable(view).tableType != "VIEW":
            backup_table = self._identifier(f"{name}_former_{uuid.uuid4().hex[:12]}")
            self.spark.sql(f"ALTER TABLE {view} RENAME TO {backup_table}")
            logger.warning(
                "a table that had the name %s is kept as %s", view, backup_table
            )
        columns = ", ".join(map(quoted, StructType.fromDDL(manifest.schema).names))
        # CREATE OR REPLACE would drop the view before it creates the new one.
        command = "ALTER" if catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS SELECT {columns} FROM {table}")
