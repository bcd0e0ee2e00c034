"""Curated tables on plain Parquet, registered in the session catalog at their own paths.

Parquet tables cannot be merged in place, and overwriting a path that the same job is reading
destroys it. Every write therefore goes to a new folder:

* unpartitioned tables are written whole as a new version, then the catalog entry is pointed
  at it (``ALTER TABLE ... SET LOCATION``);
* of partitioned tables (the large ones), only the partitions that a change touches are written,
  once each, and the catalog then points every one of them at its new files. An incremental run
  rewrites a few weeks rather than the whole history, and a run that stops part-way leaves each
  partition as it was or as it should be, never in between.

Each commit is also recorded next to the table, so a later session (with a catalog that does not
persist) finds and registers the table again. Partition columns hold whole numbers. Files are compressed with
Zstandard, which halves hash keys; Snappy leaves them as they are.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators.merge import anti_join
from shelfstar.sources.present import read_if_present


#: How Spark names the folder of a partition without value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
COMPRESSION = "zstd"
COMMIT = ("seq string, path string, columns string, partition_by array<string>, "
          "moved map<string,string>")


def declared(df: DataFrame) -> str:
    """The columns of ``df`` as a table definition lists them."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def partition_name(columns: Sequence[str], values: Sequence) -> str:
    return "/".join(f"{c}={'null' if v is None else v}" for c, v in zip(columns, values))


def in_partitions(table: DataFrame, touched: Sequence[Sequence],
                  partition_by: Sequence[str]) -> DataFrame:
    """The rows of the ``touched`` partitions, by literals, so that the scan skips all other folders."""
    wanted = F.lit(False)
    for values in touched:
        wanted = wanted | reduce(and_, (F.col(c).eqNullSafe(F.lit(v))
                                        for c, v in zip(partition_by, values)))
    if len(partition_by) == 1:  # the same, in a form that catalogs can filter by
        column, values = F.col(partition_by[0]), [v for v, in touched]
        wanted = column.isin([v for v in values if v is not None])
        wanted = wanted | column.isNull() if None in values else wanted
    return table.where(wanted)


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows brought together by partition, splitting large ones by size: few files each, and no task that
    writes a whole large partition."""
    return df.hint("rebalance", *map(F.col, partition_by))


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it names it."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    return named.getFileSystem(spark._jsc.hadoopConfiguration()), named


class TableStore:
    """Tables under ``root``, grouped in layers (catalog schemas) such as silver and gold."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._made: set[str] = set()  # names of the folders that this store has written

    # ------------------------------------------------------------------ names and layout
    def schema(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def create_layers(self, layers: Sequence[str] = ("silver", "gold")) -> None:
        """Create the layer schemas if absent."""
        for layer in layers:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} "
                           f"LOCATION '{self.root}/{layer}'")

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table exists; a table committed by an earlier session but unknown to
        this session's catalog is registered again from the record of its commits."""
        if self.spark.catalog.tableExists(self.qualified(layer, name)):
            return True
        committed = self._committed(layer, name)
        if committed is None:
            return False
        version, moved = committed
        self.create_layers([layer])
        self._register(layer, name, version["path"], version["columns"], version["partition_by"])
        self._point(self.qualified(layer, name), moved)
        return True

    # ------------------------------------------------------------------ record of commits
    def _commits_dir(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/_versions"

    def _record(self, layer: str, name: str, path: str, columns: str, partition_by: Sequence[str],
                moved: Mapping[str, str] | None = None) -> None:
        """Append one small record: a whole version, or the partitions that ``moved`` (an empty
        folder: dropped)."""
        row = (f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", path, columns, list(partition_by),
               moved)
        (self.spark.createDataFrame([row], COMMIT).coalesce(1)
         .write.mode("append").json(self._commits_dir(layer, name)))

    def _committed(self, layer: str, name: str) -> tuple[Row, dict[str, str]] | None:
        """The record of the latest whole version, and what has moved since."""
        records = read_if_present(lambda: self.spark.read.schema(COMMIT).json(
            self._commits_dir(layer, name)))
        # One record for each write of the table.
        rows = records.orderBy("seq").collect() if records is not None else []
        whole = [i for i, r in enumerate(rows) if r["moved"] is None]
        if not whole:
            return None
        moved: dict[str, str] = {}
        for r in rows[whole[-1] + 1:]:
            moved |= r["moved"]
        return rows[whole[-1]], moved

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def read_or_empty(self, layer: str, name: str, like: DataFrame) -> DataFrame:
        """The table, or a zero-row table with the columns of ``like`` when it is absent."""
        if self.exists(layer, name):
            return self.read(layer, name)
        return like.limit(0)

    def read_path(self, path: str, fmt: str = "parquet") -> DataFrame:
        """A curated table read by path instead of catalog name."""
        return self.spark.read.format(fmt).load(path)

    # ------------------------------------------------------------------------- writes
    def _register(self, layer: str, name: str, path: str, columns: str,
                  partition_by: Sequence[str]) -> None:
        q = self.qualified(layer, name)
        if not self.spark.catalog.tableExists(q):
            parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            self.spark.sql(f"CREATE TABLE {q} ({columns}) USING parquet {parts} LOCATION '{path}'")
            if partition_by:
                self.spark.catalog.recoverPartitions(q)
        else:
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
            if partition_by:
                written = self._written(path, self.read(layer, name), partition_by)
                self._point(q, dict.fromkeys(self._partitions(q), "") | written)
        self.spark.catalog.refreshTable(q)

    def _partitions(self, table: str) -> list[str]:
        """The partitions that the catalog knows, as ``week=5``; few, such as one a week."""
        return [r[0].replace(NO_VALUE, "null")
                for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]

    def _written(self, path: str, like: DataFrame, partition_by: Sequence[str]) -> dict[str, str]:
        """The partitions that a folder of new files holds, with their own folders."""
        values = (self.spark.read.schema(like.schema).parquet(path).select(*partition_by)
                  .distinct().collect())
        return {partition_name(partition_by, row): path + "/" + partition_name(
            partition_by, row).replace("=null", f"={NO_VALUE}") for row in values}

    def _point(self, table: str, folders: Mapping[str, str]) -> None:
        """Let the catalog read partitions from other folders; without a folder, drop them."""
        known = set(self._partitions(table)) if folders else set()
        for partition, folder in folders.items():
            spec = f"PARTITION ({partition.replace('/', ', ')})"
            if folder and partition in known:
                self.spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{folder}'")
            elif folder:
                self.spark.sql(f"ALTER TABLE {table} ADD {spec} LOCATION '{folder}'")
            elif partition in known:
                self.spark.sql(f"ALTER TABLE {table} DROP {spec}")

    def _new_folder(self, layer: str, name: str, kind: str) -> str:
        folder = f"{kind}-{uuid.uuid4().hex[:12]}"
        self._made.add(folder)
        return f"{self.table_dir(layer, name)}/{folder}"

    def save(self, layer: str, name: str, df: DataFrame,
             partition_by: Sequence[str] = (), is_clustered: bool = False) -> None:
        """Write ``df`` as the whole table (a new version folder) and register it.

        ``is_clustered`` tells that ``df`` has been ``clustered`` by partition already, for rows that get
        long columns only after they have moved.
        """
        path = self._new_folder(layer, name, "v")
        rows = clustered(df, partition_by) if partition_by and not is_clustered else df
        writer = rows.write.mode("errorifexists").option("compression", COMPRESSION)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        self._register(layer, name, path, declared(df), partition_by)
        self._record(layer, name, path, declared(df), partition_by)

    def upsert(self, layer: str, name: str, source: DataFrame, keys: Sequence[str],
               partition_by: Sequence[str] = ()) -> None:
        """Create the table from ``source`` if absent; otherwise replace all rows of the keys in
        ``source`` by its rows and keep the rest. NULL keys match NULL keys.

        For a table partitioned on columns that are functions of the key (a line's week), only
        the partitions present in ``source`` are rewritten.
        """
        if not self.exists(layer, name):
            self.save(layer, name, source, partition_by)
            return
        current = self.read(layer, name)
        if not partition_by:
            merged = anti_join(current, source, keys).unionByName(source.select(*current.columns))
            self.save(layer, name, merged)
            return
        touched = source.select(*partition_by).distinct().collect()  # few, such as one a week
        merged = anti_join(in_partitions(current, touched, partition_by), source,
                           keys).unionByName(source.select(*current.columns))
        self.replace_partitions(layer, name, merged, partition_by, touched)

    def replace_partitions(self, layer: str, name: str, rows: DataFrame,
                           partition_by: Sequence[str], touched: Sequence[Sequence],
                           is_clustered: bool = False) -> None:
        """Make ``rows`` the whole content of the ``touched`` partitions (one value for each partition
        column); those without rows disappear. ``is_clustered`` is as in ``save``."""
        table = self.read(layer, name)
        path = self._new_folder(layer, name, "p")
        rows = rows.select(*table.columns)
        ((rows if is_clustered else clustered(rows, partition_by)).write.mode("errorifexists")
         .option("compression", COMPRESSION).partitionBy(*partition_by).parquet(path))
        moved = {partition_name(partition_by, values): "" for values in touched}
        moved |= self._written(path, table, partition_by)
        q = self.qualified(layer, name)
        self._point(q, moved)
        self.spark.catalog.refreshTable(q)
        self._record(layer, name, path, declared(table), partition_by, moved)

    def drop_older_copies(self, layer: str, name: str, partition_by: Sequence[str]) -> list[str]:
        """Delete the partition files that the table no longer reads, also those of writes that stopped.

        Only files that this store wrote are deleted. The folders that earlier sessions left are
        returned, for the owner of the storage to delete. Queries still reading an older copy fail.
        """
        version, moved = self._committed(layer, name)
        current = self._written(version["path"], self.read(layer, name), partition_by) | moved
        depth = len(partition_by) + 1

        def place(folder: str) -> str:
            return "/".join(folder.split("/")[-depth:])

        used, left = {place(folder) for folder in current.values()}, []
        files, pattern = file_system(
            self.spark, f"{self.table_dir(layer, name)}/[vp]-*" + "/*=*" * len(partition_by))
        stopped = file_system(self.spark, f"{self.table_dir(layer, name)}/[vp]-*/_temporary")[1]
        for found in [*files.globStatus(pattern), *files.globStatus(stopped)]:
            folder = found.getPath().toString()
            if place(folder) in used:
                continue
            if self._made & set(folder.split("/")):
                files.delete(found.getPath(), True)
            else:
                left.append(folder)
        return sorted(left)

    def load_or_merge(self, layer: str, name: str, df: DataFrame, keys: Sequence[str],
                      partition_by: Sequence[str] = (), skip_empty: bool = True) -> bool:
        """Create the table if absent, otherwise upsert; skip the write for empty input.
        Returns whether anything was written."""
        if skip_empty and self.exists(layer, name) and df.isEmpty():
            return False
        self.upsert(layer, name, df, keys, partition_by)
        return True
