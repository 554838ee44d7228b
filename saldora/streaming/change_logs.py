"""Merge-on-read upserts: changed rows are appended, and reads select the latest row per key.

Intended for tables with ``latest_by``. Upsert cost scales with batch size. A partition is compacted
to one row per key at a folder count threshold, which also bounds the warehouse's folder list.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from saldora.operators.merge import get_max_row_per_key
from saldora.schema import Table
from saldora.sources.warehouse import StagedChange, Warehouse

FOLD_AFTER_FOLDERS = 32


def read_current(
    warehouse: Warehouse, table: Table, partitions: Iterable | None = None
) -> DataFrame:
    """Read a table, keeping only the latest row per key if it defines ``latest_by``."""
    df = warehouse.read(table, partitions)
    return get_latest_rows(df, table) if table.latest_by else df


def get_latest_rows(df: DataFrame, table: Table) -> DataFrame:
    return get_max_row_per_key(df, table.key, table.latest_by).select(*table.columns)


def stage_upserts(
    warehouse: Warehouse, table: Table, updates: DataFrame
) -> list[StagedChange]:
    """Stage an upsert of ``updates`` by key. The returned changes must be published in order."""
    partitions_to_compact = [
        p
        for p, folder_count in warehouse.partitions(table).items()
        if folder_count >= FOLD_AFTER_FOLDERS
    ]
    appended = warehouse.stage_append(table, updates)
    if not partitions_to_compact:
        return [appended]
    compacted = warehouse.stage_replace(
        table,
        read_current(warehouse, table, partitions_to_compact),
        partitions_to_compact,
    )
    return [compacted, appended]
