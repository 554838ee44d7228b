"""Test that archiving and restoring postings is lossless, with bounded shuffle and write volume."""

from datetime import datetime

import pytest

from saldora import tables
from saldora.plans.exporting import archive_postings, restore_postings
from tests.support.compare import assert_same_rows
from tests.support.event_log import recorded
from tests.support.rows import create_dataframe, jan, store
from tests.support.running import settings


def generate_postings(count: int, days: int) -> list[tuple]:
    """Generate distinct postings plus duplicates, some exact and some with a new ``loaded_at``."""
    rows = [
        (
            jan(1 + n % days),
            n,
            7,
            n % 5 or None,
            n % 3 or None,
            datetime(2018, 2, 1 + n % 9),
        )
        for n in range(count)
    ]
    return [
        *rows,
        *rows[:20],
        *((*row[:5], datetime(2018, 3, 1)) for row in rows[10:30]),
    ]


def run_round_trip(warehouse, postings: list[tuple], log_dir):
    store(warehouse, {tables.POSTINGS: postings})
    with recorded(warehouse.spark, log_dir) as event_log:
        archive_postings(warehouse)
        warehouse.publish(warehouse.stage_truncate(tables.POSTINGS))
        restore_postings(warehouse, warehouse.folders(tables.POSTING_ARCHIVE))
    expected_df = create_dataframe(warehouse.spark, tables.POSTINGS, postings)
    assert_same_rows(warehouse.read(tables.POSTINGS), expected_df)
    return event_log


def test_archive_and_restore_each_shuffle_records_and_timestamps_once(
    warehouse, tmp_path
):
    postings = generate_postings(3000, days=3)
    event_log = run_round_trip(warehouse, postings, tmp_path)
    assert event_log.rows_shuffled < 4.1 * len(postings)
    assert event_log.rows_written < 3.1 * len(postings)
    assert len(warehouse.read(tables.POSTINGS).inputFiles()) == 3


def test_large_date_partition_is_split_without_extra_shuffle(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("saldora.plans.stamps.POSTINGS_PER_LANE", 250)
    postings = generate_postings(3000, days=1)
    assert run_round_trip(warehouse, postings, tmp_path).rows_shuffled < 4.1 * len(
        postings
    )
    assert 6 < len(warehouse.read(tables.POSTINGS).inputFiles()) <= 13


def test_restore_avoids_shuffle_skew_from_duplicates(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("saldora.plans.stamps.POSTINGS_PER_LANE", 100)
    postings = generate_postings(2000, days=2)
    postings += postings[:1] * 4000
    store(warehouse, {tables.POSTINGS: postings})
    archive_postings(warehouse)
    warehouse.publish(warehouse.stage_truncate(tables.POSTINGS))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), recorded(spark, tmp_path) as event_log:
        restore_postings(warehouse, warehouse.folders(tables.POSTING_ARCHIVE))
    assert event_log.largest_shuffle_share(least_rows=1000) < 0.3
    assert_same_rows(
        warehouse.read(tables.POSTINGS),
        create_dataframe(spark, tables.POSTINGS, postings),
    )
