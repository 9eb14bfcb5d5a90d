"""Layered table storage: Parquet folders under one root, named in the session catalog.

Each layer (``bronze``, ``silver``, ``gold_core`` ...) is a catalog namespace whose
tables live at ``<root>/<layer>/<table>/<version>``. A replace writes a complete new
version folder first and only then points the catalog at it, so a failed write never
touches the table readers see, and a reader sees either the old or the new rows.
Earlier versions are left in place for readers still holding them. Never let the storage
delete these folders by age: the current version may be as old as the table.

The catalog entries are rebuilt from the folders when a table is first used in a new
session, so progress survives a restart of the job (or of the whole application).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION_PREFIX = "v"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    """Column names and types; stored Parquet columns always read back as nullable."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class TableMissingError(LookupError):
    """The named table has never been stored."""


class Warehouse:
    """Tables of one deployment; ``prefix`` keeps namespaces of separate deployments apart.

    Reads go straight to the current version folder; the catalog entry is kept in step
    on every switch so that SQL users can query ``<layer>.<table>``. One writer per
    table is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._current: dict[tuple[str, str], str] = {}
        self._namespaces: set[str] = set()

    # -- names and paths -------------------------------------------------------------------

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.namespace(layer)}`.`{table}`"

    def folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # -- file system -----------------------------------------------------------------------

    def _path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def path_exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def _versions(self, layer: str, table: str) -> list[str]:
        folder = self.folder(layer, table)
        fs = self._fs(folder)
        if not fs.exists(self._path(folder)):
            return []
        done = []
        for st in fs.listStatus(self._path(folder)):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(_VERSION_PREFIX):
                if fs.exists(self._path(f"{folder}/{name}/_SUCCESS")):
                    done.append(name)
        return sorted(done)

    def _new_version(self, layer: str, table: str) -> str:
        stamp = f"{time.time_ns():020d}"
        return f"{self.folder(layer, table)}/{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"

    # -- catalog ---------------------------------------------------------------------------

    def ensure_namespace(self, layer: str) -> None:
        ns = self.namespace(layer)
        if ns not in self._namespaces:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{self.root}/{layer}'")
            self._namespaces.add(ns)

    def _register(self, layer: str, table: str, location: str, schema: T.StructType | None = None) -> None:
        """Point the catalog entry at ``location`` (a metadata-only switch when the schema holds)."""
        self.ensure_namespace(layer)
        name = self.name(layer, table)
        if self.spark.catalog.tableExists(f"{self.namespace(layer)}.{table}"):
            if schema is not None and _shape(self.spark.table(name).schema) != _shape(schema):
                # A new schema cannot be swapped in under the old definition.
                self.spark.sql(f"DROP TABLE {name}")
            else:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                return
        self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")

    def location(self, layer: str, table: str) -> str | None:
        """The folder of the table's current version, or None when it was never stored."""
        key = (layer, table)
        if key not in self._current:
            versions = self._versions(layer, table)
            if not versions:
                return None
            self._current[key] = f"{self.folder(layer, table)}/{versions[-1]}"
            self._register(layer, table, self._current[key])
        return self._current[key]

    def exists(self, layer: str, table: str) -> bool:
        return self.location(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        loc = self.location(layer, table)
        if loc is None:
            raise TableMissingError(self.name(layer, table))
        return self.spark.read.parquet(loc)

    def drop(self, layer: str, table: str) -> None:
        """Forget the catalog entry; the stored folders stay as they are."""
        self._current.pop((layer, table), None)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")

    # -- writes ----------------------------------------------------------------------------

    def replace(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace rows and schema as a whole; readers see the old table until the switch."""
        version = self._new_version(layer, table)
        df.write.mode("errorifexists").parquet(version)
        self._current[(layer, table)] = version
        self._register(layer, table, version, df.schema)

    def create_if_absent(self, df: DataFrame, layer: str, table: str) -> bool:
        """Store ``df`` unless the table exists; returns whether it was stored."""
        if self.exists(layer, table):
            return False
        self.replace(df, layer, table)
        return True

    def ensure_table(self, layer: str, table: str, schema: T.StructType) -> None:
        """Create an empty table of ``schema`` unless it exists."""
        if not self.exists(layer, table):
            self.replace(self.spark.createDataFrame([], schema), layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Add rows to the current version without any conflict check."""
        loc = self.location(layer, table)
        if loc is None:
            self.replace(df, layer, table)
            return
        columns = self.spark.read.parquet(loc).columns
        df.select(*columns).write.mode("append").parquet(loc)
        self.spark.catalog.refreshTable(self.name(layer, table))
