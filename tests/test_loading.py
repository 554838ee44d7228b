"""Tests that compare loads and file validation with a row-by-row reference implementation."""

import re

import pytest

from saldora import tables
from saldora.schema import MONEY
from saldora.sources import feeds
from saldora.sources.undeclared import VALUE_TYPES
from tests.support import csv_by_hand
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.csv_by_hand import build_expected_table, read_files
from tests.support.rows import read_dataset_rows, write_dataset

LOAD_QUERY_BY_FEED = {
    feeds.SNAPSHOTS: "load_balances",
    feeds.POSTINGS: "load_postings",
    feeds.ACCOUNTS: "load_accounts",
    feeds.CURRENCIES: "load_currencies",
    feeds.RATES: "load_exchange_rates",
    feeds.LEDGERS: "load_ledger_accounts",
    feeds.DEALS: "load_deals",
    feeds.PRODUCTS: "load_products",
}


def write_loaded_dataset(data_dir, output_dir, *loaded_feeds) -> str:
    """Write a copy of the dataset with the given feeds loaded by the reference implementation."""
    table_rows = {
        table: read_dataset_rows(data_dir, table) for table in tables.SOURCE_TABLES
    }
    table_rows |= {
        feed.table: build_expected_table(data_dir, feed) for feed in loaded_feeds
    }
    return write_dataset(output_dir, table_rows)


@pytest.mark.parametrize(
    "feed",
    [
        pytest.param(f, id=name, marks=pytest.mark.query(name))
        for f, name in LOAD_QUERY_BY_FEED.items()
    ],
)
def test_loaded_table(result, data_dir, feed):
    assert_same_rows(result, build_expected_table(data_dir, feed))


@pytest.mark.query("load_detail_layer")
def test_detail_layer_logs_every_file(result, data_dir):
    row_counts = {
        feed.name: len(build_expected_table(data_dir, feed))
        for feed in feeds.DETAIL_LAYER_FEEDS
    }
    expected = [
        (file.file_id, file.row["feed"], file.row["file_name"])
        + (("SUCCESS", len(file.records), False) if file.sound else ("FAILED", 0, True))
        + (row_counts[file.row["feed"]],)
        for file in read_files(data_dir, *feeds.DETAIL_LAYER_FEEDS)
    ]
    log = [
        {**row, "error_message": bool(row["error_message"])}
        for row in result.to_pylist()
    ]
    assert_same_rows(log, expected)


@pytest.mark.query("reload_balances")
def test_reload_counts_inserts_and_updates(result, data_dir):
    files = read_files(data_dir, feeds.SNAPSHOTS)
    stored_rows = read_dataset_rows(data_dir, tables.SNAPSHOTS)
    expected = []
    for run_no in (1, 2):
        stored_rows, insert_counts = csv_by_hand.load(
            stored_rows, files, feeds.SNAPSHOTS
        )
        for file in files:
            insert_count = insert_counts[file.file_id]
            outcome = ("SUCCESS", insert_count, len(file.records) - insert_count)
            expected.append(
                (run_no, file.file_id, *(outcome if file.sound else ("FAILED", 0, 0)))
            )
    assert_same_rows(result, expected)


@pytest.mark.query("extract_validation")
def test_validation(result, data_dir):
    expected, seen = [], set()
    for file in read_files(data_dir, *feeds.REGULAR_FEEDS):
        feed = file.row["feed"]
        content = file.row["file_bytes"]
        bad_record_count = len(file.faults)
        counts = (len(file.records) + bad_record_count, bad_record_count)
        expected.append(
            (
                file.file_id,
                feed,
                file.encoding,
                *counts,
                file.sound,
                (feed, content) in seen,
            )
        )
        seen.add((feed, content))
    assert_same_rows(result, expected)


@pytest.mark.query("extract_bad_records")
def test_bad_records(result, data_dir):
    expected = [
        (file.file_id, line_no, file.row["feed"], reason, column)
        for file in read_files(data_dir, *feeds.REGULAR_FEEDS)
        for line_no, reason, column, _ in file.faults
    ]
    assert_same_rows(result, expected)


def infer_type(values) -> str:
    for name, value_type in (("integer", "bigint"), ("decimal", MONEY)):
        if all(
            csv_by_hand.parse_value(value, value_type) is not None for value in values
        ):
            return name if values else "empty"
    return "text"


@pytest.mark.query("extract_type_inference")
def test_type_inference(result, data_dir):
    expected = []
    for file in read_files(data_dir, *feeds.REGULAR_FEEDS):
        header, *records = file.split_lines or [None]
        for index, name in enumerate(header or []):
            values = [
                record[index]
                for record in records
                if record and len(record) == len(header)
            ]
            non_nulls = [value for value in values if value is not None]
            has_leading_zeros = any(
                re.fullmatch("0[0-9]+", value) for value in non_nulls
            )
            expected.append(
                (
                    file.file_id,
                    index + 1,
                    name,
                    infer_type(non_nulls),
                    values.count(None),
                    has_leading_zeros,
                )
            )
    assert_same_rows(result, expected)


@pytest.mark.query("load_undeclared_csv")
def test_undeclared_csv_values_are_cast_to_inferred_types(result, data_dir):
    expected = []
    for file in read_files(data_dir, *feeds.REGULAR_FEEDS):
        header, *records = file.split_lines or [None]
        numbered_records = zip(file.line_numbers[1:], records)
        valid_records = {
            n: record
            for n, record in numbered_records
            if header and record and len(record) == len(header)
        }
        for index, name in enumerate(header or []):
            inferred_type = infer_type(
                [
                    record[index]
                    for record in valid_records.values()
                    if record[index] is not None
                ]
            )
            for line_no, record in valid_records.items():
                values = [
                    (
                        csv_by_hand.parse_value(record[index], value_type)
                        if record[index] and inferred_type == type_name
                        else None
                    )
                    for type_name, value_type in VALUE_TYPES.items()
                ]
                expected.append(
                    (
                        file.row["feed"],
                        file.file_id,
                        line_no,
                        index + 1,
                        name,
                        inferred_type,
                        *values,
                    )
                )
    assert_same_rows(result, expected)
