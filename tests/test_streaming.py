"""Test that streaming results match batch results regardless of arrival order or crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from saldora import tables
from saldora.defaults import MONTH
from saldora.sources import feeds
from saldora.sources.datasets import register_source_tables, stream_table
from saldora.sources.warehouse import Warehouse
from saldora.streaming import files, postings
from saldora.streaming import tables as kept
from saldora.streaming.balances import maintain_corrected_openings
from saldora.streaming.change_logs import read_current
from tests.support.compare import assert_same_rows
from tests.support.csv_by_hand import read_files
from tests.support.rows import to_arrow_table, read_dataset_rows, jan
from tests.support.worked_month import posting

NUM_BATCHES = 3


class CrashAfterPublishWarehouse(Warehouse):
    """Warehouse that simulates a crash after publishing, before Spark commits the micro-batch."""

    def publish(self, *changes, progress=None) -> None:
        super().publish(*changes, progress=progress)
        if any(job.startswith("stream ") for job in progress):
            raise RuntimeError("made-up crash")


def write_input_batch(input_dir, table, rows, batch_id):
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), table_dir / f"{batch_id}.parquet")


@pytest.fixture
def trickle(spark, warehouse, awkward_dir, tmp_path):
    """Return a runner that streams randomly ordered input rows to a job in three batches.

    The job restarts for each batch, with a simulated crash on the second.
    """

    def run_in_batches(job, *streamed_tables, static=(), job_args=()):
        register_source_tables(warehouse, awkward_dir, *static)
        for batch_id in range(NUM_BATCHES):
            for table in streamed_tables:
                rows = read_dataset_rows(awkward_dir, table)
                random.Random(0).shuffle(rows)
                write_input_batch(
                    tmp_path, table, rows[batch_id::NUM_BATCHES], batch_id
                )
            stream_dfs = [
                stream_table(spark, str(tmp_path), table) for table in streamed_tables
            ]
            if batch_id == 1:
                crashing_warehouse = CrashAfterPublishWarehouse(
                    spark, warehouse.root.location
                )
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    job(crashing_warehouse, *stream_dfs, *job_args).awaitTermination()
            else:
                job(warehouse, *stream_dfs, *job_args).awaitTermination()
        return warehouse

    return run_in_batches


def read_postings_from_distinct_files(data_dir):
    files_by_content = {
        file.row["file_bytes"]: file for file in read_files(data_dir, feeds.POSTINGS)
    }
    return [
        record
        for file in files_by_content.values()
        if file.sound
        for record in file.records
    ]


def read_deduplicated_accounts(data_dir):
    rows = [
        {**row, "source_file_id": None}
        for row in read_dataset_rows(data_dir, tables.ACCOUNTS)
    ]
    for file in read_files(data_dir, feeds.ACCOUNTS):
        rows += [
            {**record, "source_file_id": file.file_id}
            for record in file.records
            if file.sound
        ]
    return list(
        {(row["data_actual_date"], row["account_rk"]): row for row in rows}.values()
    )


@pytest.mark.query("stream_posting_files")
def test_loads_posting_files_in_single_run(result, data_dir):
    assert_same_rows(result, read_postings_from_distinct_files(data_dir))


@pytest.mark.query("stream_account_upsert")
def test_upserts_account_files_in_single_run(result, data_dir):
    assert_same_rows(result, read_deduplicated_accounts(data_dir))


def test_loads_posting_files_incrementally(trickle, awkward_dir):
    warehouse = trickle(files.load_posting_files, tables.EXTRACT_FILES)
    stored_df = warehouse.read(tables.POSTINGS).drop("loaded_at")
    assert_same_rows(stored_df, read_postings_from_distinct_files(awkward_dir))

    input_files = read_files(awkward_dir, feeds.POSTINGS)
    invalid_file_rows = [file.row for file in input_files if not file.sound]
    valid_contents = [file.row["file_bytes"] for file in input_files if file.sound]
    assert_same_rows(
        warehouse.read(kept.QUARANTINED_FILES).drop("path"), invalid_file_rows
    )
    assert dict(
        warehouse.read(tables.LOAD_LOG).groupBy("status").count().collect()
    ) == {
        "SUCCESS": len(set(valid_contents)),
        "SENT_AGAIN": len(valid_contents) - len(set(valid_contents)),
        "FAILED": len(invalid_file_rows),
    }


def test_upserts_account_files_incrementally(trickle, awkward_dir):
    warehouse = trickle(
        files.upsert_account_files, tables.EXTRACT_FILES, static=[tables.ACCOUNTS]
    )
    stored_df = warehouse.read(tables.ACCOUNTS_WITH_LINEAGE).drop(
        "source_arrived_at", "source_line_no"
    )
    assert_same_rows(stored_df, read_deduplicated_accounts(awkward_dir))


def test_late_row_uses_previous_closing_and_updates_next_opening(
    spark, warehouse, tmp_path
):
    batches = [
        [(1, jan(1), 0, 10)],
        [(1, jan(5), 30, 50), (1, jan(6), 50, 60)],
        [(1, jan(3), 9, 30)],
    ]
    openings_by_batch = []
    for batch_id, rows in enumerate(batches):
        write_input_batch(tmp_path, tables.RAW_BALANCES, rows, batch_id)
        stream_df = stream_table(spark, str(tmp_path), tables.RAW_BALANCES)
        maintain_corrected_openings(warehouse, stream_df).awaitTermination()
        stored_rows = (
            warehouse.read(kept.CORRECTED_BALANCES).sort("effective_date").collect()
        )
        openings_by_batch.append(
            [(row.account_in_sum, row.corrected) for row in stored_rows]
        )

    assert openings_by_batch[1] == [(0, False), (10, True), (50, False)]
    assert openings_by_batch[2] == [(0, False), (10, True), (30, False), (50, False)]
    assert [
        path[-10:] for path in warehouse.unused_folders(kept.CORRECTED_BALANCES)
    ] == ["2018-01-05"]


def test_very_late_row_reads_partitions_only_until_next_row_is_found(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_batch(batch_id, rows):
        write_input_batch(tmp_path, tables.RAW_BALANCES, rows, batch_id)
        stream_df = stream_table(spark, str(tmp_path), tables.RAW_BALANCES)
        maintain_corrected_openings(warehouse, stream_df).awaitTermination()

    def spy_on_read(table, partitions=None):
        partitions_read.update(partitions if table is kept.CORRECTED_BALANCES else [])
        return original_read(table, partitions)

    run_batch(0, [(1, jan(day), day - 1, day) for day in range(1, 32) if day != 2])
    partitions_read = set()
    original_read = warehouse.read
    monkeypatch.setattr(warehouse, "read", spy_on_read)
    run_batch(1, [(1, jan(2), 1, 2)])
    assert max(partitions_read) < jan(10)
    assert original_read(kept.CORRECTED_BALANCES).filter("corrected").isEmpty()


def test_small_batch_writes_only_changed_accounts_until_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_batch(batch_id, account_keys) -> int:
        write_input_batch(
            tmp_path,
            tables.POSTINGS,
            [posting(jan(1), n, n, 1, 1) for n in account_keys],
            batch_id,
        )
        stream_df = stream_table(spark, str(tmp_path), tables.POSTINGS)
        postings.maintain_positions(warehouse, stream_df, MONTH.eve).awaitTermination()
        return warehouse.read(kept.POSITIONS).count()

    monkeypatch.setattr("saldora.streaming.change_logs.FOLD_AFTER_FOLDERS", 2)
    assert (run_batch(0, range(200)), run_batch(1, [7])) == (200, 201)
    assert warehouse.unused_folders(kept.POSITIONS) == []
    assert run_batch(2, [7]) == 201
    leg_counts = dict(
        read_current(warehouse, kept.POSITIONS).select("account_rk", "legs").collect()
    )
    assert leg_counts == dict.fromkeys(range(200), 2) | {7: 6}
