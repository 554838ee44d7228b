"""Tests for warehouse state after loads, exports and restatements, including interrupted runs."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from saldora import tables
from saldora.defaults import MONTH
from saldora.plans import closing, exporting, loading, rebuilding
from saldora.plans.end_to_end import build_report_from_files
from saldora.sources import feeds
from saldora.sources.datasets import create_sandbox_warehouse, read_pending_lines
from saldora.sources.deliveries import split_files_into_lines
from tests.support import worked_month
from tests.support.compare import assert_same_rows, run_sql
from tests.support.csv_by_hand import build_expected_table, read_files
from tests.support.rows import create_dataframe, jan, store
from tests.support.running import SimulatedCrash, CrashBeforePublishWarehouse
from tests.support.worked_month import EXPECTED_REPORT, posting


@pytest.fixture
def bank(spark, awkward_dir):
    return create_sandbox_warehouse(spark, awkward_dir, *tables.SOURCE_TABLES)


def create_delivery_lines(spark, feed, *contents):
    files = [
        (n, feed.name, f"{n}.csv", jan(n + 1), content)
        for n, content in enumerate(contents)
    ]
    return split_files_into_lines(create_dataframe(spark, tables.EXTRACT_FILES, files))


def read_csv_text(dir_uri: str) -> str:
    return "".join(
        path.read_text() for path in Path(urlparse(dir_uri).path).glob("*.csv")
    )


def test_interrupted_load_resumes_without_reloading_files(spark, bank, awkward_dir):
    lines_df = read_pending_lines(spark, awkward_dir)
    selected_feeds = [feeds.POSTINGS, feeds.DEALS]
    with pytest.raises(SimulatedCrash):
        loading.load_feeds(
            CrashBeforePublishWarehouse(bank, publications=1), lines_df, selected_feeds
        )
    loading.load_feeds(bank, lines_df, selected_feeds)

    for feed in selected_feeds:
        assert_same_rows(bank.read(feed.table), build_expected_table(awkward_dir, feed))
    log = bank.read(tables.LOAD_LOG).collect()
    input_files = read_files(awkward_dir, *selected_feeds)
    assert sorted(row.file_id for row in log) == sorted(
        file.file_id for file in input_files
    )
    assert len({row.id for row in log}) == len(log)
    assert all(row.start_time < row.end_time for row in log)


def test_failed_load_is_logged_and_can_be_retried(spark, warehouse, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    lines_df = create_delivery_lines(
        spark, feeds.CURRENCIES, b"header\n1;2018-01-01;;007;RUB"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "stage_replace", raise_disk_full)
        loading.load_feed(warehouse, lines_df, feeds.CURRENCIES)
    loading.load_feed(warehouse, lines_df, feeds.CURRENCIES)

    assert_same_rows(
        warehouse.read(tables.CURRENCIES), [(1, jan(1), None, "007", "RUB")]
    )
    assert_same_rows(
        warehouse.read(tables.LOAD_LOG).select(
            "status", "record_count", "error_message"
        ),
        [("FAILED", 0, "OSError: disk full"), ("SUCCESS", 1, None)],
    )


def test_full_refresh_skips_invalid_files_and_truncates_on_header_only_file(
    spark, warehouse
):
    products = [(1, "car", jan(1), None)]
    store(warehouse, {tables.PRODUCTS: products})
    # Synthetic invalid files: one has a record with too few fields, the other has no header.
    invalid_files = (b"header\n2,house", b"")
    loading.load_feed(
        warehouse,
        create_delivery_lines(spark, feeds.PRODUCTS, *invalid_files),
        feeds.PRODUCTS,
    )
    assert_same_rows(warehouse.read(tables.PRODUCTS), products)
    loading.load_feed(
        warehouse,
        create_delivery_lines(spark, feeds.PRODUCTS, *invalid_files, b"head"),
        feeds.PRODUCTS,
    )
    assert warehouse.read(tables.PRODUCTS).isEmpty()


def test_quarantine_preserves_raw_bytes_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    for _ in range(2):
        loading.quarantine_bad_records(
            warehouse, read_pending_lines(spark, awkward_dir)
        )
    files = read_files(awkward_dir, *feeds.REGULAR_FEEDS)
    assert_same_rows(
        warehouse.read(tables.QUARANTINED_RECORDS).drop("feed"),
        [(file.file_id, *error) for file in files for error in file.faults],
    )


def test_end_to_end_run_resumes_without_duplicating_postings(spark, warehouse):
    existing_postings = worked_month.SOURCES[tables.POSTINGS][1:]
    store(warehouse, {**worked_month.SOURCES, tables.POSTINGS: existing_postings})
    lines_df = create_delivery_lines(
        spark, feeds.POSTINGS, b"header\n9-1-2018;3;1;100;100\n"
    )
    with pytest.raises(SimulatedCrash):
        build_report_from_files(
            CrashBeforePublishWarehouse(warehouse, publications=2), lines_df, jan(1)
        )
    build_report_from_files(warehouse, lines_df, jan(1))

    assert_same_rows(warehouse.read(tables.FORM101_COPY), EXPECTED_REPORT)
    assert_same_rows(
        warehouse.read(tables.LOAD_LOG).select("feed", "record_count"),
        [("ft_posting_f", 1), ("export_f101", 4), ("dm_f101_round_f_v2", 4)],
    )


def test_export_overwrites_previous_export_and_round_trips(warehouse):
    store(warehouse, {tables.FORM101: EXPECTED_REPORT})
    exporting.export_form101(warehouse)
    amounts = [
        "0",
        "1000",
        "-1200.5",
        "0.00000001",
        "999999999999999.99999999",
        *[None] * 7,
    ]
    edge_case_rows = [
        (jan(1), jan(31), ";", ' 0"7 ', "\n", *amounts),
        (jan(2), jan(31), "\r", "a\r\nb", "\\"),
    ]
    store(warehouse, {tables.FORM101: edge_case_rows})
    export_dir = exporting.export_form101(warehouse, single_file=True)

    assert warehouse.folders(tables.FORM101_EXPORT) == [export_dir]
    assert_same_rows(
        exporting.read_exported_lines(warehouse),
        [
            (True, ";".join(tables.FORM101.columns)),
            (
                False,
                '2018-01-01;2018-01-31;";";" 0""7 ";"\n";'
                + ";".join(a or "" for a in amounts),
            ),
            (False, '2018-01-02;2018-01-31;"\r";"a\r\nb";\\' + ";" * 12),
        ],
    )
    for _ in range(2):
        exporting.import_form101(warehouse, export_dir)
    assert_same_rows(
        warehouse.read(tables.FORM101_COPY), warehouse.read(tables.FORM101)
    )


# Synthetic report files, each with one deliberate error.
INVALID_REPORTS = {
    "too long": "header\n2018-01-01;2018-01-31;А;123456;А" + ";0" * 12,
    "no such day": "header\n2018-01-01;2018-02-31;А;12345;А" + ";0" * 12,
    "field missing": "header\n2018-01-01;2018-01-31;А;12345;А" + ";0" * 11,
    "decimal comma": "header\n2018-01-01;2018-01-31;А;12345;А;12,50" + ";0" * 11,
    "exponent": "header\n2018-01-01;2018-01-31;А;12345;А;1e3" + ";0" * 11,
    "open quote": 'header\n2018-01-01;2018-01-31;А;"12345;А' + ";0" * 12,
    "no bytes": "",
    "no header": "\r\n",
}


def test_archive_rerun_overwrites_date_partitions(warehouse):
    store(warehouse, {tables.POSTINGS: [posting(jan(2), 1, 2, "0.5", None)]})
    for period in (None, MONTH):
        exporting.archive_postings(warehouse, period)
    (partition_dir,) = warehouse.folders(tables.POSTING_ARCHIVE)
    assert partition_dir.endswith("day=2018-01-02")
    assert (
        read_csv_text(partition_dir)
        == ";".join(tables.POSTING_VALUE_COLUMNS) + "\n02-01-2018;1;2;0.5;\n"
    )


def test_incomplete_archive_is_not_published(warehouse, monkeypatch):
    store(warehouse, {tables.POSTINGS: [posting(jan(2), 1, 2, 5, 5)] * 2})
    read_staged = warehouse.read_staged
    monkeypatch.setattr(
        warehouse, "read_staged", lambda change: read_staged(change).limit(1)
    )
    with pytest.raises(exporting.IncompleteExportError):
        exporting.archive_postings(warehouse)
    assert warehouse.folders(tables.POSTING_ARCHIVE) == []


def test_restore_rejects_corrupt_archive_and_is_idempotent(warehouse):
    postings = [
        (jan(2), 1, 2, 5, None, "2018-01-02"),
        (jan(2), 1, 2, None, 5, "2018-03-04"),
    ] * 2
    store(warehouse, {tables.POSTINGS: [*postings, posting(jan(3), 1, 2, 7, 7)]})
    exporting.archive_postings(warehouse)
    valid_dir, corrupt_dir = warehouse.folders(tables.POSTING_ARCHIVE)
    # Corrupt the partition by adding a synthetic record that was never archived.
    Path(urlparse(corrupt_dir).path, "more.csv").write_text(
        "head\n03-01-2018;1;2;8;8\n"
    )
    warehouse.publish(warehouse.stage_truncate(tables.POSTINGS))
    with pytest.raises(exporting.IncompleteExportError):
        exporting.restore_postings(warehouse, [valid_dir, corrupt_dir])
    for _ in range(2):
        exporting.restore_postings(warehouse, [valid_dir])
    assert_same_rows(
        warehouse.read(tables.POSTINGS),
        create_dataframe(warehouse.spark, tables.POSTINGS, postings),
    )


def test_deduplicate_deals_persists_distinct_rows(bank, awkward_dir):
    rebuilding.deduplicate_deals(bank)
    distinct_deals = run_sql(awkward_dir, "SELECT DISTINCT * FROM rd_deal_info")
    assert_same_rows(bank.read(tables.DEALS), distinct_deals)
