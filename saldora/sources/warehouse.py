"""File-based tables whose writes are staged first and then published in an atomic commit.

Spark cannot overwrite files that it is reading, and an overwrite that fails midway loses data.
Every write therefore goes to a new directory that is not yet visible to readers::

    <root>/<table>/write=<id>/<partition>=<value>/part-*.parquet
    <root>/_published/0000000042.json

Publishing adds one small commit file that lists each table's current directories, so a job updates
several tables, its log and its progress marker atomically. Nothing is deleted or modified in place.
A table must have one writer at a time, unless all its writers only append. If renames can
overwrite, as on most object stores, the whole warehouse is limited to a single application.
"""

from __future__ import annotations

import copy
import hashlib
import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from saldora.operators.merge import upsert
from saldora.schema import Table
from saldora.sources import formats
from saldora.sources.folders import Folder

COMMIT_LOG_DIR = "_published"

ProgressMarker = int | str | list


@dataclass(frozen=True)
class StagedChange:
    """An unpublished change to a table: its staged ``folders`` and the data they replace.

    ``replaces`` lists the partitions to overwrite, or is None for all of them. ``absorbs`` lists
    the individual directories superseded by compaction.
    """

    table: Table
    folders: tuple[str, ...] = ()
    replaces: frozenset[str] | None = None
    absorbs: frozenset[str] = frozenset()
    adopted: str | None = None


class Warehouse:
    """Manages the tables under ``root``. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._lock = RLock()
        self._state = {"tables": {}, "progress": {}}
        self._next_version = max(self._last_version(), 1)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return Folder(spark, root).exists(COMMIT_LOG_DIR)

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot of the table or ``partitions``, isolated from later commits."""
        table_state = self._content(table)
        selected = _stringify_partitions(partitions)
        folders = [
            f
            for f in table_state["folders"]
            if selected is None or _parse_partition_value(f) in selected
        ]
        managed_df = self._scan(table, folders)
        if table_state["adopted"] is None:
            return managed_df
        external_df = formats.create_reader(self.spark, table).load(
            table_state["adopted"]
        )
        external_df = external_df.selectExpr(*table.columns)
        if table_state["replaced"]:
            external_df = external_df.filter(
                ~_partition_filter(table, table_state["replaced"])
            )
        if selected is not None:
            external_df = external_df.filter(_partition_filter(table, selected))
        return external_df.union(managed_df)

    def read_staged(self, change: StagedChange) -> DataFrame:
        """Read the rows of a staged change, so they can be validated before it is published."""
        return self._scan(change.table, change.folders)

    def folders(self, table: Table) -> list[str]:
        """Return the URLs of the table's published directories, for external readers."""
        return self._urls(table, self._content(table)["folders"])

    def unused_folders(self, table: Table) -> list[str]:
        """Return the URLs of directories that were replaced or never published.

        A retention job may expire them once no running job can still be reading or writing them.
        """
        all_folders = self.root.names(table.name)
        if table.partitioning:
            all_folders = [
                f"{w}/{p}"
                for w in all_folders
                for p in self.root.names(f"{table.name}/{w}")
            ]
        return self._urls(
            table, sorted(set(all_folders) - set(self._content(table)["folders"]))
        )

    def partitions(self, table: Table) -> Counter[str]:
        """Count the published directories in each partition that the warehouse has written."""
        return Counter(map(_parse_partition_value, self._content(table)["folders"]))

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash that changes whenever a change to any of ``tables`` is published."""
        return hashlib.sha256(
            json.dumps([self._content(t) for t in tables]).encode()
        ).hexdigest()

    def progress(self, job: str) -> ProgressMarker | None:
        """Return the progress marker that ``job`` last published."""
        return self._latest()["progress"].get(job)

    def stage_append(
        self, table: Table, df: DataFrame, *, arranged: bool = False
    ) -> StagedChange:
        """Stage an append, without deduplicating against existing rows.

        Set ``arranged`` to skip the shuffle if ``df`` is already evenly distributed, with only a
        few table partitions per task.
        """
        return StagedChange(
            table, self._write(table, df, arranged), replaces=frozenset()
        )

    def stage_replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable | None = None,
        *,
        arranged: bool = False,
    ) -> StagedChange:
        """Stage an overwrite of the whole table or of ``partitions``, even those with no new rows.

        See ``stage_append`` for ``arranged``.
        """
        replaced = _stringify_partitions(partitions)
        folders = self._write(table, df, arranged)
        if replaced is not None and (
            unexpected := set(map(_parse_partition_value, folders)) - replaced
        ):
            raise ValueError(
                f"rows for {table.name} lie in other partitions: {sorted(unexpected)}"
            )
        return StagedChange(table, folders, replaced)

    def stage_upsert(self, table: Table, updates_df: DataFrame) -> StagedChange:
        """Stage an upsert of one row per key, rewriting only the affected partitions.

        ``updates_df`` is evaluated more than once, so checkpoint it if it is expensive to compute.
        """
        affected_partitions = collect_partitions(updates_df, table)
        merged_df = upsert(self.read(table, affected_partitions), updates_df, table.key)
        return self.stage_replace(table, merged_df, affected_partitions)

    def stage_compact(self, table: Table) -> StagedChange:
        """Stage a compaction of partitions fragmented by appends. Concurrent appends are safe."""
        folders = self._content(table)["folders"]
        folder_counts = self.partitions(table)
        to_compact = [
            folder
            for folder in folders
            if folder_counts[_parse_partition_value(folder)] > 1
        ]
        compacted = (
            self._write(table, self._scan(table, to_compact)) if to_compact else ()
        )
        return StagedChange(
            table, compacted, replaces=frozenset(), absorbs=frozenset(to_compact)
        )

    def stage_truncate(self, table: Table) -> StagedChange:
        return StagedChange(table)

    def stage_adopt(self, table: Table, path: str) -> StagedChange:
        """Stage external files as the table's contents. They are never copied or modified."""
        return StagedChange(table, adopted=Folder(self.spark, path).location)

    def publish(
        self,
        *changes: StagedChange,
        progress: Mapping[str, ProgressMarker | None] | None = None,
    ) -> None:
        """Atomically commit staged changes and progress markers; a None value removes a marker."""
        with self._lock:
            while True:
                state = copy.deepcopy(self._latest())
                for change in changes:
                    table_state = state["tables"].get(
                        change.table.name, _new_table_state()
                    )
                    state["tables"][change.table.name] = _apply_change(
                        table_state, change
                    )
                markers = {**state["progress"], **(progress or {})}
                state["progress"] = {
                    job: marker for job, marker in markers.items() if marker is not None
                }
                if self.root.create(
                    self._next_file, json.dumps(state, indent=1).encode()
                ):
                    return
                if not self.root.exists(self._next_file):
                    raise OSError(f"cannot create {self.root.url(self._next_file)}")

    @property
    def _next_file(self) -> str:
        return _version_file_path(self._next_version)

    def _last_version(self) -> int:
        """Find the latest version. Versions have no gaps, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self.root.exists(_version_file_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _latest(self) -> dict:
        with self._lock:
            while self.root.exists(self._next_file):
                self._state = json.loads(self.root.read_text(self._next_file))
                self._next_version += 1
            return self._state

    def _content(self, table: Table) -> dict:
        return self._latest()["tables"].get(table.name, _new_table_state())

    def _urls(self, table: Table, folders: Iterable[str]) -> list[str]:
        return [self.root.url(f"{table.name}/{folder}") for folder in folders]

    def _scan(self, table: Table, folders: Iterable[str]) -> DataFrame:
        urls = self._urls(table, folders)
        if not urls:
            return table.empty(self.spark)
        reader = formats.create_reader(self.spark, table).option(
            "basePath", self.root.url(table.name)
        )
        return reader.load(urls).selectExpr(*table.columns)

    def _write(
        self, table: Table, df: DataFrame, arranged: bool = False
    ) -> tuple[str, ...]:
        folder = f"write={uuid4().hex}"
        formats.create_writer(df, table, arranged).save(
            self.root.url(f"{table.name}/{folder}")
        )
        if table.partitioning is None:
            return (folder,)
        return tuple(
            f"{folder}/{name}" for name in self.root.names(f"{table.name}/{folder}")
        )


def collect_partitions(df: DataFrame, table: Table) -> list | None:
    """Return the distinct partition values in ``df``, or None if ``table`` is unpartitioned."""
    if table.partitioning is None:
        return None
    return sorted(
        df.selectExpr(f"collect_set({table.partitioning.expression})").first()[0]
    )


def _version_file_path(version: int) -> str:
    return f"{COMMIT_LOG_DIR}/{version:010d}.json"


def _new_table_state(
    folders: Iterable[str] = (), external_path: str | None = None
) -> dict:
    """Build a table state: managed directories, external path and replaced external partitions."""
    return {"folders": list(folders), "adopted": external_path, "replaced": []}


def _apply_change(table_state: dict, change: StagedChange) -> dict:
    if change.replaces is None:
        return _new_table_state(change.folders, change.adopted)
    if not change.absorbs.issubset(table_state["folders"]):
        raise RuntimeError(
            f"{change.table.name} was rewritten while it was being compacted"
        )
    retained_folders = [
        folder
        for folder in table_state["folders"]
        if _parse_partition_value(folder) not in change.replaces
        and folder not in change.absorbs
    ]
    new_state = _new_table_state(
        [*retained_folders, *change.folders], table_state["adopted"]
    )
    if new_state["adopted"]:
        new_state["replaced"] = sorted(change.replaces.union(table_state["replaced"]))
    return new_state


def _parse_partition_value(folder: str) -> str:
    """Extract the value from ``write=<id>/<partition>=<value>``; empty if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _stringify_partitions(partitions: Iterable | None) -> frozenset[str] | None:
    return None if partitions is None else frozenset(map(str, partitions))


def _partition_filter(table: Table, partitions: Iterable[str]) -> Column:
    partitioning = table.partitioning
    values = ", ".join(
        f"cast('{value}' as {partitioning.type})" for value in sorted(partitions)
    )
    return expr(f"{partitioning.expression} in ({values})" if values else "false")
