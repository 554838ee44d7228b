"""Test staging and publishing changes to warehouse tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr
from saldora.plans.rebuilding import rebuild_table
from saldora.session import run_concurrently
from saldora.sources.datasets import register_source_tables
from saldora.sources.folders import Folder
from saldora.sources.warehouse import Warehouse
from saldora.tables import ACCOUNTS, CURRENCIES, POSTINGS, RAW_ACCOUNTS, SNAPSHOTS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    read_dataset_rows,
    create_dataframe,
    jan,
    store,
    write_dataset,
)
from tests.support.worked_month import SOURCES

TWO_DAY_ROWS = [(jan(1), 1, 34, 10), (jan(2), 1, 34, 20), (jan(2), 2, 34, 30)]


def test_staged_rows_are_visible_only_after_publish(spark, warehouse):
    change = warehouse.stage_append(
        SNAPSHOTS, create_dataframe(spark, SNAPSHOTS, TWO_DAY_ROWS)
    )
    before_publish_df = warehouse.read(SNAPSHOTS)
    warehouse.publish(change)
    assert before_publish_df.isEmpty()
    assert_same_rows(
        Warehouse(spark, warehouse.root.location).read(SNAPSHOTS), TWO_DAY_ROWS
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    store(warehouse, {SNAPSHOTS: TWO_DAY_ROWS})
    first_day_dir, second_day_dir = warehouse.folders(SNAPSHOTS)
    batch = [(jan(2), 2, None, None), (jan(2), 3, 34, 5)]
    warehouse.publish(
        warehouse.stage_upsert(SNAPSHOTS, create_dataframe(spark, SNAPSHOTS, batch))
    )
    assert_same_rows(warehouse.read(SNAPSHOTS), TWO_DAY_ROWS[:2] + batch)
    assert first_day_dir in warehouse.folders(SNAPSHOTS)
    assert warehouse.unused_folders(SNAPSHOTS) == [second_day_dir]


def test_replace_and_truncate_leave_registered_source_files_unchanged(
    spark, warehouse, tmp_path
):
    data_dir = write_dataset(tmp_path / "given data", {SNAPSHOTS: TWO_DAY_ROWS})
    register_source_tables(warehouse, data_dir, SNAPSHOTS)
    warehouse.publish(
        warehouse.stage_replace(SNAPSHOTS, SNAPSHOTS.empty(spark), [jan(2)])
    )
    assert_same_rows(warehouse.read(SNAPSHOTS), TWO_DAY_ROWS[:1])
    warehouse.publish(warehouse.stage_truncate(SNAPSHOTS))
    assert warehouse.read(SNAPSHOTS).isEmpty()
    assert_same_rows(read_dataset_rows(data_dir, SNAPSHOTS), TWO_DAY_ROWS)


def test_replace_rejects_rows_outside_target_partitions(spark, warehouse):
    with pytest.raises(ValueError, match="2018-01-02"):
        warehouse.stage_replace(
            SNAPSHOTS, create_dataframe(spark, SNAPSHOTS, TWO_DAY_ROWS), [jan(1)]
        )


def test_failed_rebuild_preserves_data_and_next_rebuild_reads_current_rows(warehouse):
    def rebuild_accounts(department_expr):
        updates = {"department_rk": expr(department_expr)}
        rebuild_table(
            warehouse, RAW_ACCOUNTS, lambda df: df.withColumns(updates), RAW_ACCOUNTS
        )

    store(warehouse, {RAW_ACCOUNTS: [(0, 10, "a"), (1, 20, "b")]})
    with pytest.raises(PySparkException):
        rebuild_accounts("department_rk / account_rk")
    for _ in range(2):
        rebuild_accounts("department_rk + 1")
    assert_same_rows(warehouse.read(RAW_ACCOUNTS), [(0, 12, "a"), (1, 22, "b")])


def test_concurrent_appends_are_both_preserved(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root.location)
    staged_append = warehouse.stage_append(
        SNAPSHOTS, create_dataframe(spark, SNAPSHOTS, TWO_DAY_ROWS[:2])
    )
    other_writer.publish(
        other_writer.stage_append(
            SNAPSHOTS, create_dataframe(spark, SNAPSHOTS, TWO_DAY_ROWS[2:])
        )
    )
    warehouse.publish(staged_append)
    assert_same_rows(other_writer.read(SNAPSHOTS), TWO_DAY_ROWS)


def test_compaction_merges_folders_and_preserves_concurrent_appends(spark, warehouse):
    def append(rows):
        warehouse.publish(
            warehouse.stage_append(SNAPSHOTS, create_dataframe(spark, SNAPSHOTS, rows))
        )

    append(TWO_DAY_ROWS[:2])
    append(TWO_DAY_ROWS[2:])
    compaction = warehouse.stage_compact(SNAPSHOTS)
    append([(jan(2), 3, 34, 40)])
    warehouse.publish(compaction)
    assert_same_rows(warehouse.read(SNAPSHOTS), [*TWO_DAY_ROWS, (jan(2), 3, 34, 40)])
    assert len(warehouse.folders(SNAPSHOTS)) == 3
    with pytest.raises(RuntimeError, match="compacted"):
        warehouse.publish(compaction)


def test_opening_warehouse_does_not_scan_full_commit_history(
    spark, warehouse, monkeypatch
):
    for offset in range(70):
        warehouse.publish(progress={"job": offset})
        assert Warehouse(spark, warehouse.root.location).progress("job") == offset
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.setattr(Folder, "names", None)
    assert (
        Warehouse(spark, warehouse.root.location).progress("job") == 69
        and len(exists_calls) < 20
    )


def test_failed_task_does_not_cancel_concurrent_tasks(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
