"""Incrementally updated Parquet tables with atomic multi-table commits and exactly-once semantics.

Overwriting partitions in place cannot be rolled back if a job fails midway, and cannot record which inputs have been
applied. Instead, new partitions are written alongside the old ones, and one small manifest lists both the live folders
and the applied inputs. A failure before that commit leaves the previous state intact. Only one writer may run at a time.

    <folder>/_manifests/<version>.json
    <folder>/<table>/<write>/part=<partition>/*.parquet
"""

import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from footfall.sources.files import Folder

# Maximum number of folders per partition. An append that exceeds it triggers compaction.
MAX_FOLDERS = 12


def _single_partition() -> Column:
    return lit("all")


class Table(NamedTuple):
    """A table definition: name, DDL schema and partition expression.

    A table with ``counters`` is updated by appending signed deltas, so the write cost depends only on the delta size.
    """

    name: str
    schema: str
    partition: Callable[[], Column] = _single_partition
    counters: Sequence[str] = ()

    def net(self, df: DataFrame) -> DataFrame:
        """Sum any counters, grouping by all other columns, and drop groups whose counters are all zero."""
        if not self.counters:
            return df
        keys = [name for name in df.columns if name not in self.counters]
        totals = df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in self.counters)
        )
        return totals.filter(sum(F.abs(name) for name in self.counters) > 0).select(
            *df.columns
        )

    def negated(self, df: DataFrame) -> DataFrame:
        """Negate the counters to produce deltas that retract the rows from the table."""
        return df.withColumns({name: -col(name) for name in self.counters})


def partition_names(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct values of a partition expression, such as the days present in the DataFrame."""
    names = (
        df.select(partition_expr.alias("part"))
        .distinct()
        .select(col("part").cast("string"))
    )
    return {row.part for row in names.collect()}


class Store:
    """Manages the tables in one folder. Write inside :meth:`transaction`, where reads see the uncommitted changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._made_here: set[str] = set()
        self._state = {
            "version": self._latest_version(),
            "applied": {},
            "notes": {},
            "tables": {},
        }
        if self._state["version"]:
            self._state = json.loads(
                self._folder.read_text(_manifest_name(self._state))
            )

    @property
    def notes(self) -> dict[str, str]:
        """Small key-value metadata stored in the manifest."""
        return self._state["notes"]

    def require_setting(self, name: str, value: object) -> None:
        """Record a setting, raising ``ValueError`` if the tables were built with a different value."""
        stored_value = self.notes.setdefault(name, str(value))
        if stored_value != str(value):
            raise ValueError(
                f"{self._folder.path} was built with {name}={stored_value}, not {value}"
            )

    def sources(self) -> set[str]:
        """Return the names of the inputs applied so far."""
        return set(self._state["applied"])

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether a named input, or the given micro-batch of a stream, has already been applied."""
        return self._state["applied"].get(source, -1) >= batch_id

    @contextmanager
    def transaction(self, source: str, batch_id: int = 0) -> Iterator[None]:
        """Atomically commit the changes made in the block and mark the input as applied, or roll back on failure."""
        previous_state = copy.deepcopy(self._state)
        try:
            yield
            if self._latest_version() != previous_state["version"]:
                raise FileExistsError(f"{self._folder.path} was changed by another job")
            self._state["applied"][source] = batch_id
            self._state["version"] += 1
            self._folder.publish_text(
                _manifest_name(self._state), json.dumps(self._state)
            )
        except BaseException:
            self._state = previous_state
            raise
        # Retain the previous version for in-flight readers. Files written by earlier runs are never deleted.
        self._made_here.add(_manifest_name(self._state))
        self._remove_own_except(
            _referenced_paths(previous_state) | _referenced_paths(self._state)
        )

    def partitions(self, table: Table) -> set[str]:
        """Return the names of the table's partitions that contain files."""
        return set(self._folders(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current state of the table, optionally limited to the given partitions."""
        return table.net(self.scan(table, partitions))

    def scan(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the stored rows without summing deltas, so callers can filter them before :meth:`Table.net`."""
        live_folders = self._folders(table)
        selected = live_folders if partitions is None else partitions
        return self._load(
            table,
            [
                folder
                for name in sorted(selected)
                for folder in live_folders.get(name, [])
            ],
        )

    def append(self, table: Table, df: DataFrame) -> set[str]:
        """Append the rows, dropping columns that are not in the table schema, and return the partitions written.

        If a partition then exceeds ``MAX_FOLDERS``, its smallest folders are compacted.
        """
        written = self.replace(table, df, partitions=())
        live_folders = self._folders(table)
        if to_compact := {
            name: self._smallest(live_folders[name])
            for name in written
            if len(live_folders[name]) > MAX_FOLDERS
        }:
            for name, folders in to_compact.items():
                if remaining := [
                    folder for folder in live_folders.pop(name) if folder not in folders
                ]:
                    live_folders[name] = remaining
            self.replace(
                table,
                self._load(table, chain.from_iterable(to_compact.values())),
                partitions=(),
            )
        return written

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> set[str]:
        """Replace the given partitions (all by default) with ``df`` and return the partitions written."""
        write_folder = (
            f"{table.name}/{self._state['version'] + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        output = table.net(df.to(StructType.fromDDL(table.schema)))
        output = output.withColumn("part", table.partition().cast("string"))
        if table.partition is not _single_partition:
            # Rebalancing writes a small partition as one file and spreads a large one across many tasks.
            output = output.hint("rebalance", "part")
        output.write.partitionBy("part").parquet(f"{self._folder.path}/{write_folder}")

        written = {
            entry.removeprefix("part="): f"{write_folder}/{entry}"
            for entry in self._folder.entries(write_folder)
            if entry.startswith("part=")
        }
        self._made_here.update([write_folder, *written.values()])
        live_folders = self._folders(table)
        for name in list(live_folders) if partitions is None else partitions:
            live_folders.pop(name, None)
        for name, folder in written.items():
            live_folders.setdefault(name, []).append(folder)
        return set(written)

    def drop_old_versions(self) -> list[str]:
        """Immediately delete all superseded files written by this run, and return :meth:`unused_folders`."""
        self._remove_own_except(_referenced_paths(self._state))
        return self.unused_folders()

    def unused_folders(self) -> list[str]:
        """List orphaned paths left by earlier runs or failed writes.

        A retention job may delete them while no writer is running.
        """
        in_use, orphaned = _referenced_paths(self._state) | self._made_here, []
        for write_folder in (
            f"{table}/{name}"
            for table in self._state["tables"]
            for name in self._folder.entries(table)
        ):
            partition_folders = [
                f"{write_folder}/{entry}"
                for entry in self._folder.entries(write_folder)
                if entry.startswith("part=")
            ]
            orphaned += (
                [name for name in partition_folders if name not in in_use]
                if write_folder in in_use
                else [write_folder]
            )
        return [f"{self._folder.path}/{name}" for name in orphaned]

    def _remove_own_except(self, in_use: set[str]) -> None:
        for name in self._made_here - in_use:
            self._folder.remove(name)
            self._made_here.remove(name)

    def _load(self, table: Table, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self._folder.path}/{folder}" for folder in folders)
        )

    def _smallest(self, folders: Sequence[str]) -> list[str]:
        """Select at least two folders to compact, excluding the largest while it is bigger than the rest combined."""
        sizes = {folder: self._folder.size(folder) for folder in folders}
        candidates = sorted(folders, key=sizes.get)
        while len(candidates) > 2 and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates

    def _latest_version(self) -> int:
        manifests = [
            name
            for name in self._folder.entries("_manifests")
            if name.endswith(".json")
        ]
        return int(manifests[-1].removesuffix(".json")) if manifests else 0

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._state["tables"].setdefault(table.name, {})


def _manifest_name(state: dict) -> str:
    return f"_manifests/{state['version']:012d}.json"


def _referenced_paths(state: dict) -> set[str]:
    folders = {
        folder
        for table in state["tables"].values()
        for partition in table.values()
        for folder in partition
    }
    return (
        folders
        | {folder.rpartition("/")[0] for folder in folders}
        | {_manifest_name(state)}
    )
