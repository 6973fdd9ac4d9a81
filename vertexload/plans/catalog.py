"""Graphs as catalog namespaces, vertex types as views in them.

A graph is a Spark catalog database. Each vertex type is a view in it, so
loaded vertices can be queried with plain Spark SQL. The view reads one
*version* of the vertex table: a Parquet table with a name and a folder of its
own that never changes once it is written. A load writes the next version in
full and then publishes it with one ``CREATE OR REPLACE VIEW``. A load that stops
at any point, even with the whole Spark driver, leaves the view as it was or
pointing at the complete new version. There is nothing to repair; the load is
simply run again.

Readers that still use the version before the current one are not disturbed.
Older versions are removed if this catalog object made them. Versions of earlier
runs are never deleted here: :meth:`GraphCatalog.superseded` lists them for a
separate clean-up. All versions are external tables, so that dropping a
definition never deletes data.

A catalog made with ``shards=N`` keeps each version partitioned by a hash of its
key into N shards (partition column ``_shard``, which the view hides). A load
into such a table writes only the shards that its batch touches. The next
version is a new definition: new folders for those shards, the present folders
for all others. It is published like any other, so readers never see a mix.
"""

from __future__ import annotations

import re
import uuid

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.operators.upsert import upsert_vertices
from vertexload.tables import list_partition_values, remove_folder_made_by_this_run

VERSION_PROPERTY = "vertexload.version"
JOBS_TABLE = "_loading_jobs"
SHARD = "_shard"
_VERSION_NAME = re.compile(r"(.+)__v[0-9a-f]{12}")


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"invalid name {name!r}")
    return name.lower()


def _columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class GraphCatalog:
    """Graphs of one warehouse folder.

    ``prefix`` is prepended to every namespace, so several catalogs (for
    example, concurrent test runs) can share one session. ``buckets`` keeps
    tables bucketed by key (the next upsert joins without shuffling the
    stored side); ``shards`` keeps them hash-partitioned by key so a load
    rewrites only the shards it touches. The two exclude each other.
    """

    def __init__(self, spark: SparkSession, warehouse: str, prefix: str = "",
                 buckets: int | None = None, shards: int | None = None) -> None:
        if buckets and shards:
            raise ValueError("a catalog keeps tables either bucketed or sharded, not both")
        self.spark = spark
        self.warehouse = warehouse.rstrip("/")
        self.prefix = _ident(prefix) if prefix else ""
        self.buckets = buckets
        self.shards = shards
        # Versions written by this object, by vertex table, oldest first.
        self._made: dict[str, list[str]] = {}

    # names -----------------------------------------------------------------
    def namespace(self, graph: str) -> str:
        return f"{self.prefix}{_ident(graph)}"

    def table(self, graph: str, vertex_type: str) -> str:
        return f"`{self.namespace(graph)}`.`{_ident(vertex_type)}`"

    def _folder(self, graph: str, version: str) -> str:
        return f"{self.warehouse}/{self.namespace(graph)}.db/{version}"

    # graphs ----------------------------------------------------------------
    def ensure_graph(self, graph: str) -> str:
        ns = self.namespace(graph)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{self.warehouse}/{ns}.db'")
        return ns

    def graph_exists(self, graph: str) -> bool:
        return self.spark.catalog.databaseExists(self.namespace(graph))

    def _tables(self, graph: str) -> dict[str, str]:
        """The kind of every table and view of a graph, by name."""
        return {t.name: t.tableType for t in self.spark.catalog.listTables(self.namespace(graph)) if not t.isTemporary}

    def clear_graph(self, graph: str) -> None:
        """Remove every vertex type of a graph from the catalog. Files stay,
        except those that this catalog object wrote. A table that no catalog
        of this library made is an error, before anything is removed."""
        if not self.graph_exists(graph):
            return
        ns, tables = self.namespace(graph), self._tables(graph)
        foreign = [t for t, kind in tables.items() if kind != "VIEW" and not _VERSION_NAME.fullmatch(t)]
        if foreign:
            raise RuntimeError(f"{ns} holds tables that are not vertex tables: {sorted(foreign)}")
        for t in sorted(tables, key=lambda t: tables[t] != "VIEW"):  # views first
            self.spark.sql(f"DROP {'VIEW' if tables[t] == 'VIEW' else 'TABLE'} IF EXISTS `{ns}`.`{t}`")
        for name in [n for n in self._made if n.startswith(f"`{ns}`.")]:
            for version in self._made.pop(name):
                self._remove_files(graph, version)

    def superseded(self, graph: str) -> list[str]:
        """Versions that no vertex type reads any more, as full table names."""
        tables, ns = self._tables(graph), self.namespace(graph)
        used = {self.version(graph, t) for t, kind in tables.items() if kind == "VIEW"}
        return sorted(f"`{ns}`.`{t}`" for t in tables if _VERSION_NAME.fullmatch(t) and t not in used)

    # tables ----------------------------------------------------------------
    def exists(self, graph: str, vertex_type: str) -> bool:
        return self.graph_exists(graph) and self.spark.catalog.tableExists(self.table(graph, vertex_type))

    def read(self, graph: str, vertex_type: str) -> DataFrame:
        return self.spark.table(self.table(graph, vertex_type))

    def version(self, graph: str, vertex_type: str) -> str | None:
        """The version that a vertex type reads now; None without one."""
        if not self.exists(graph, vertex_type):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.table(graph, vertex_type)}").collect()
        found = {r["key"]: r["value"] for r in rows}.get(VERSION_PROPERTY)
        if found is None:
            raise RuntimeError(f"{self.table(graph, vertex_type)} was not published by this library; refusing to use it")
        return found

    def _read_version(self, graph: str, vertex_type: str) -> DataFrame:
        return self.spark.table(f"`{self.namespace(graph)}`.`{self.version(graph, vertex_type)}`")

    def is_sharded(self, graph: str, vertex_type: str) -> bool:
        return SHARD in self._read_version(graph, vertex_type).columns

    def shard_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key)), F.lit(self.shards)).cast("int").alias(SHARD)

    def _new_version(self, graph: str, vertex_type: str) -> str:
        """Prepare the next version: its name, unused so far."""
        self.ensure_graph(graph)
        self.version(graph, vertex_type)  # an error for a table of someone else
        return f"{_ident(vertex_type)}__v{uuid.uuid4().hex[:12]}"

    def _publish(self, graph: str, vertex_type: str, version: str) -> DataFrame:
        """Let a vertex type read ``version``, in one catalog operation."""
        ns, name = self.namespace(graph), self.table(graph, vertex_type)
        columns = ", ".join(f"`{c}`" for c in self.spark.table(f"`{ns}`.`{version}`").columns if c != SHARD)
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{VERSION_PROPERTY}' = '{version}') AS SELECT {columns} FROM `{ns}`.`{version}`")
        made = self._made.setdefault(name, [])
        made.append(version)
        while len(made) > 2:  # the current one, and the one that readers may still use
            old = made.pop(0)
            self.spark.sql(f"DROP TABLE IF EXISTS `{ns}`.`{old}`")
            self._remove_files(graph, old)
        return self.read(graph, vertex_type)

    def _remove_files(self, graph: str, version: str) -> None:
        """Delete a version that this object wrote. Shards stay: versions share them."""
        if not self.shards:
            remove_folder_made_by_this_run(self.spark, self._folder(graph, version))

    def register_external(self, graph: str, vertex_type: str, path: str) -> str:
        """Let a vertex type read existing Parquet data, unless it exists."""
        name = self.table(graph, vertex_type)
        if not self.exists(graph, vertex_type):
            version = self._new_version(graph, vertex_type)
            self.spark.sql(f"CREATE TABLE `{self.namespace(graph)}`.`{version}` USING parquet LOCATION '{path}'")
            self._publish(graph, vertex_type, version)
            self._made.pop(name)  # its files are not ours
        return name

    def _write_version(self, graph: str, vertex_type: str, df: DataFrame, key: str | None) -> str:
        version = self._new_version(graph, vertex_type)
        folder = self._folder(graph, version)
        if self.shards and key:
            self._define_shards(graph, version, df.schema, self._write_shards(df, key, f"{folder}/shards"))
            return version
        w = df.write.format("parquet").option("path", folder)
        if key:
            # A scan for a few keys skips the row groups that don't hold them.
            w = w.option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
        if self.buckets and key:
            # Bucketing by key lets the next upsert join without shuffling
            # the stored side.
            w = w.bucketBy(self.buckets, key).sortBy(key)
        w.saveAsTable(f"`{self.namespace(graph)}`.`{version}`")
        return version

    def replace(self, graph: str, vertex_type: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Replace (or create) a vertex table with ``df`` once it is complete.

        Until then, readers and later loads find the stored table as it was.
        ``df`` may read the table that it replaces.
        """
        return self._publish(graph, vertex_type, self._write_version(graph, vertex_type, df, key))

    def replace_all(self, graph: str, tables: dict[str, tuple[DataFrame, str | None]]) -> None:
        """Write every new table of a graph first, then publish them all."""
        written = {vt: self._write_version(graph, vt, df, key) for vt, (df, key) in tables.items()}
        for vt, version in written.items():
            self._publish(graph, vt, version)

    def create_empty(self, graph: str, vertex_type: str, schema: T.StructType) -> str:
        """Replace (or create) a vertex table by an empty one."""
        version = self._new_version(graph, vertex_type)
        self.spark.sql(f"CREATE TABLE `{self.namespace(graph)}`.`{version}` ({_columns(schema)}) USING parquet LOCATION '{self._folder(graph, version)}'")
        self._publish(graph, vertex_type, version)
        return self.table(graph, vertex_type)

    # shards ----------------------------------------------------------------
    def _write_shards(self, df: DataFrame, key: str, path: str) -> dict[int, str]:
        """Write rows split by shard; return the folder of each shard that has any."""
        # One task writes a shard, so it has one file and not one from every task.
        df.select(*df.columns, self.shard_of(key)).repartition(SHARD).write.partitionBy(SHARD).parquet(path)
        return {int(k): f"{path}/{SHARD}={k}" for k in list_partition_values(self.spark, path, SHARD)}

    def _define_shards(self, graph: str, version: str, schema: T.StructType, folders: Mapping[int, str]) -> None:
        name = f"`{self.namespace(graph)}`.`{version}`"
        self.spark.sql(f"CREATE TABLE {name} ({_columns(schema)}, {SHARD} int) USING parquet PARTITIONED BY ({SHARD}) LOCATION '{self._folder(graph, version)}'")
        if folders:
            partitions = " ".join(f"PARTITION ({SHARD}={k}) LOCATION '{folder}'" for k, folder in sorted(folders.items()))
            self.spark.sql(f"ALTER TABLE {name} ADD {partitions}")

    def upsert_shards(
        self, graph: str, vertex_type: str, batch: DataFrame, key: str,
        stamps: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Apply ``batch`` (unique by ``key``) to a sharded table, rewriting
        only the shards that hold one of its keys.

        The batch is first written once, split by shard. The stored rows of
        the shards it touches (the scan is pruned to them) are upserted
        (:func:`upsert_vertices`) and written to new folders, which the next
        version puts in the place of the present ones.
        """
        current = self._read_version(graph, vertex_type)
        version = self._new_version(graph, vertex_type)
        folder = self._folder(graph, version)
        touched = sorted(self._write_shards(batch, key, f"{folder}/batch"))
        if not touched:
            return self.read(graph, vertex_type)
        staged = self.spark.read.schema(batch.schema).parquet(*[f"{folder}/batch/{SHARD}={k}" for k in touched])
        new = upsert_vertices(current.filter(F.col(SHARD).isin(touched)).drop(SHARD), staged, key, stamps)
        # A shard's folder is in the path of each of its files.
        present = {int(m[2]): unquote(m[1]) for m in (re.match(rf"(.*/{SHARD}=(\d+))/", file) for file in current.inputFiles())}
        self._define_shards(graph, version, new.schema, present | self._write_shards(new, key, f"{folder}/shards"))
        # The staged batch served only this load.
        remove_folder_made_by_this_run(self.spark, f"{folder}/batch")
        return self._publish(graph, vertex_type, version)
