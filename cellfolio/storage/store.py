"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new directory. A small manifest per version then lists each table's
directories, so a job's tables and its ingestion state are committed atomically. A job that stops
before committing leaves only unreferenced directories::

    <root>/_versions/7.json
    <root>/<table>/write=v<version>-<id>[-<merge count>]/<partition column>=<value>/*.parquet

A store supports one writer at a time and any number of readers.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellfolio.storage.files import Location
from cellfolio.storage.parquet_files import write_table
from cellfolio.storage.workspace import cached

_FOLDERS_PER_MERGE = 8


@dataclass(frozen=True)
class Table:
    """A table in a store. Partition values must be dates or plain words, never null.

    Attributes:
        cluster_by: column to cluster rows by during compaction, so that filters can skip files.
    """

    name: str
    partition_by: str | None = None
    cluster_by: str | None = None

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows to reduce the number of files per partition and cluster."""
        columns = [name for name in (self.partition_by, self.cluster_by) if name]
        rows = rows.hint("rebalance", *columns)
        return rows.sortWithinPartitions(columns) if self.cluster_by else rows

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect distinct partition values as strings: at most one per calendar day or bucket."""
        values = rows.select(self.partition_by).distinct()
        return [row[0] for row in values.select(values[0].cast("string")).collect()]


class Store:
    """A snapshot of a store's latest version, plus the changes made through this instance.

    Changes are visible to this instance immediately, and to other readers after :meth:`commit`.

    Attributes:
        version: the number of commits so far.
        notes: small metadata values committed with the tables, such as the last batch applied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Location(spark, root)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._version_file(self.version).read_text())
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def read(
        self,
        table: Table,
        partitions: Iterable[Any] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions; other partitions are pruned before file listing.

        If the table does not exist, return an empty DataFrame with the schema of ``like``, or
        raise an error if ``like`` is not given.
        """
        if table.name in self._tables:
            schema = StructType.fromJson(self._tables[table.name]["schema"])
        elif like is not None:
            schema = like.schema
        else:
            raise FileNotFoundError(f"{self._root.path} has no table {table.name}")
        return self._read(table, self._folders(table, partitions), schema)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append to a table and return the written rows."""
        return self.replace(table, rows, partitions=())

    def replace(
        self, table: Table, rows: DataFrame, partitions: Iterable[Any] | None = None
    ) -> DataFrame:
        """Overwrite the whole table or the given partitions and return the written rows."""
        folders, written_df = self._write(table, rows)
        self._exchange(table, partitions, folders, rows.schema)
        return written_df

    def replace_partitions(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return the written rows."""
        folders, written_df = self._write(table, rows)
        self._exchange(
            table, map(_parse_partition_value, folders), folders, rows.schema
        )
        return written_df

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite only the partitions present in ``rows`` with ``merge_fn(existing, rows)``."""
        if not table.partition_by:
            self.replace(table, merge_fn(self.read(table, like=rows), rows))
            return
        with cached(rows):
            affected_partitions = table.partitions_of(rows)
            merged_df = merge_fn(self.read(table, affected_partitions, like=rows), rows)
            self.replace(
                table,
                merged_df.hint("rebalance", table.partition_by),
                affected_partitions,
            )

    def compact(self) -> None:
        """Compact each partition that spans multiple writes into a few large files."""
        self._gather(lambda folder: 0, 2)

    def tidy(self) -> None:
        """Run tiered compaction, for jobs that append frequently.

        A partition's directories with the same merge count are merged once there are eight of
        them. After ``n`` appends, a partition has O(log n) directories and each row has been
        rewritten O(log n) times.
        """
        self._gather(_parse_merge_count, _FOLDERS_PER_MERGE)

    def superseded_folders(self) -> list[str]:
        """List directories written up to this version that it does not reference.

        Deletion is left to a retention policy, because a reader may still be on an earlier version.
        """
        superseded = []
        for name, entry in self._tables.items():
            table_dir, active_folders = self._root / name, set(entry["folders"])
            active_writes = {folder.partition("/")[0] for folder in active_folders}
            for write_dir in table_dir.children("write=v*"):
                if _parse_version(write_dir) > self.version:
                    continue
                partition_dirs = [
                    f"{write_dir}/{part}"
                    for part in (table_dir / write_dir).children("*=*")
                ]
                unreferenced = (
                    set(partition_dirs) - active_folders
                    if write_dir in active_writes
                    else {write_dir}
                )
                superseded += sorted(
                    (table_dir / folder).path for folder in unreferenced
                )
        return superseded

    def commit(self, **notes: Any) -> None:
        """Commit all changes atomically. Fails if another writer committed in the meantime."""
        self.notes.update(notes)
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        self._version_file(self.version + 1).publish_text(manifest)
        self.version += 1

    def _read(self, table: Table, folders: list[str], schema: StructType) -> DataFrame:
        base_path = (self._root / table.name).path
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def _gather(self, get_tier: Callable[[str], int], min_folders: int) -> None:
        """Compact each (partition, tier) group that has at least ``min_folders`` directories."""
        for name, entry in self._tables.items():
            table = Table(name, entry["partition_by"], entry.get("cluster_by"))
            tiers = defaultdict(lambda: defaultdict(list))
            for folder in entry["folders"]:
                tiers[get_tier(folder)][folder.partition("/")[2]].append(folder)
            for groups in tiers.values():
                to_compact = [
                    path
                    for group in groups.values()
                    if len(group) >= min_folders
                    for path in group
                ]
                if to_compact:
                    rows = self._read(
                        table, to_compact, StructType.fromJson(entry["schema"])
                    )
                    suffix = f"-{max(map(_parse_merge_count, to_compact)) + 1}"
                    compacted, _ = self._write(table, table.arranged(rows), suffix)
                    entry["folders"] = (
                        sorted(set(entry["folders"]) - set(to_compact)) + compacted
                    )

    def _write(
        self, table: Table, rows: DataFrame, suffix: str = ""
    ) -> tuple[list[str], DataFrame]:
        write_dir = f"write=v{self.version + 1}-{uuid4().hex}{suffix}"
        target = self._root / f"{table.name}/{write_dir}"
        written_df = write_table(rows, target.path, table.partition_by)
        if not table.partition_by:
            return [write_dir], written_df
        return [
            f"{write_dir}/{name}" for name in target.children(f"{table.partition_by}=*")
        ], written_df

    def _exchange(
        self,
        table: Table,
        partitions: Iterable[Any] | None,
        folders: list[str],
        schema: StructType,
    ) -> None:
        retained_folders = set(self._folders(table)) - set(
            self._folders(table, partitions)
        )
        self._tables[table.name] = {
            "schema": schema.jsonValue(),
            "partition_by": table.partition_by,
            "cluster_by": table.cluster_by,
            "folders": sorted(retained_folders) + folders,
        }

    def _folders(
        self, table: Table, partitions: Iterable[Any] | None = None
    ) -> list[str]:
        folders = self._tables.get(table.name, {}).get("folders", [])
        if partitions is None:
            return folders
        partition_values = {str(value) for value in partitions}
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _version_file(self, version: int) -> Location:
        return self._root / f"_versions/{version}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are consecutive, so no directory listing is needed.
        """
        version, step = 0, 1
        while step:
            if self._version_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_version(write_dir: str) -> int:
    return int(write_dir.removeprefix("write=v").partition("-")[0])


def _parse_merge_count(folder: str) -> int:
    return sum(map(int, folder.partition("/")[0].split("-")[2:]))
