"""Tests for ingesting landing zone files and files too large for a single Spark task."""

import gzip
import os
from decimal import Decimal

import pytest

from saldora import tables
from saldora.plans.loading import load_feed, load_feeds, load_landing_zone
from saldora.sources import feeds
from saldora.sources.deliveries import LINES_PER_CHUNK, split_files_into_lines
from saldora.sources.extracts import bad_records, check_files, read_records
from saldora.sources.landing import read_landed_lines, read_landing_zone
from saldora.sources.undeclared import infer_column_types, read_undeclared
from tests.support.compare import assert_same_rows
from tests.support.csv_by_hand import read_files, parse_value
from tests.support.event_log import recorded
from tests.support.rows import create_dataframe, jan, store
from tests.support.running import settings

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def test_landing_zone_files_are_validated_like_stored_files(
    spark, awkward_dir, tmp_path
):
    selected_feeds = [feeds.SNAPSHOTS, feeds.PRODUCTS]
    files = {
        f"file {file.file_id}+.csv": file
        for file in read_files(awkward_dir, *selected_feeds)
    }
    for name, file in files.items():
        (tmp_path / file.row["feed"]).mkdir(exist_ok=True)
        (tmp_path / file.row["feed"] / name).write_bytes(file.row["file_bytes"])

    with settings(spark, SMALL_SPLITS_CONF):
        lines_df = read_landing_zone(spark, str(tmp_path))
        validation_results = check_files(lines_df, selected_feeds).collect()
        errors = bad_records(lines_df, selected_feeds).drop("feed").collect()

    assert_same_rows(
        [
            (v.file_name, v.encoding, v.record_count, v.sound)
            for v in validation_results
        ],
        [
            (n, f.encoding, len(f.records) + len(f.faults), f.sound)
            for n, f in files.items()
        ],
    )
    file_ids = {row.file_name: row.file_id for row in validation_results}
    assert_same_rows(
        errors, [(file_ids[n], *error) for n, f in files.items() for error in f.faults]
    )


def test_empty_landing_zone_returns_no_lines_and_missing_path_raises(spark, tmp_path):
    assert read_landing_zone(spark, str(tmp_path)).isEmpty()
    assert read_landing_zone(spark, str(tmp_path), [feeds.RATES]).isEmpty()
    (tmp_path / feeds.RATES.name).mkdir()
    assert read_landing_zone(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_landing_zone(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("source", ["table", "folder"])
def test_chunked_read_preserves_line_numbers_and_detects_encoding_from_whole_file(
    spark, tmp_path, source
):
    count = 2 * LINES_PER_CHUNK + 5
    # Synthetic products; every name except the last is valid UTF-8.
    names = ["я".encode()] * (count - 2) + [b'"' + b'a"",' * 20_000 + b'"', b"\xff"]
    content = b"\r\nheader\r\n" + b"\r\n".join(
        b"%d,%s,," % pair for pair in enumerate(names, 3)
    )
    (tmp_path / "long.csv").write_bytes(content)
    with settings(
        spark, {**SMALL_SPLITS_CONF, "spark.sql.files.maxPartitionBytes": "20000"}
    ):
        if source == "table":
            row = (1, feeds.PRODUCTS.name, "long.csv", jan(1), content)
            lines_df = split_files_into_lines(
                create_dataframe(spark, tables.EXTRACT_FILES, [row])
            )
        else:
            lines_df = read_landed_lines(spark, feeds.PRODUCTS, str(tmp_path))
        records = read_records(lines_df, feeds.PRODUCTS).sort("line_no").collect()

    assert [(r.product_rk, r.line_no) for r in records] == [
        (n, n) for n in range(3, count + 3)
    ]
    assert [r.product_name for r in records[-3:]] == ["СЏ", 'a",' * 20_000, "я"]


@pytest.mark.parametrize(
    "feed", [feeds.SNAPSHOTS, feeds.POSTINGS, feeds.RATES], ids=lambda f: f.name
)
def test_date_validation_rejects_exactly_the_invalid_dates(spark, feed):
    date_format = feed.dialect.date_format
    date_strings = [
        date_format.replace("yyyy", year)
        .replace("MM", f"{month:0{w}}")
        .replace("dd", f"{day:0{w}}")
        for year in ("0000", "1900", "2016", "2018")
        for month in range(14)
        for day in range(33)
        for w in (1, 2)
    ]
    suffix = "".join(
        ";1" if field.required else ";" for field in feed.table.delivered_fields[1:]
    )
    content = "\n".join(["header", *(text + suffix for text in date_strings)]).encode()
    lines_df = split_files_into_lines(
        create_dataframe(
            spark, tables.EXTRACT_FILES, [(1, feed.name, "d.csv", jan(1), content)]
        )
    )
    expected = [
        (n,)
        for n, text in enumerate(date_strings, 2)
        if parse_value(text, "date", date_format) is None
    ]
    assert_same_rows(bad_records(lines_df, [feed]).select("line_no"), expected)


def test_infers_text_for_decimals_mixed_with_oversized_integer(spark):
    content = b"mixed;whole;money\n1234567890123456;1234567890123456;1\n1.5;1;1.5"
    files_df = create_dataframe(
        spark, tables.EXTRACT_FILES, [(1, feeds.RATES.name, "r.csv", jan(1), content)]
    )
    assert_same_rows(
        infer_column_types(split_files_into_lines(files_df)).select(
            "column_name", "inferred_type"
        ),
        [("mixed", "text"), ("whole", "integer"), ("money", "decimal")],
    )


def test_non_hidden_files_are_loaded_or_logged_once_in_order(warehouse, tmp_path):
    # Synthetic input files; the last two do not match any feed.
    content = b"head\n09-01-2018;1;2;5;7\n"
    names = [
        "ft_posting_f/B.CSV",
        "ft_posting_f/x/a b.txt",
        "ft_posting_f/c.csv.gz",
        "odd/d.csv",
        "e",
    ]
    for mtime, name in enumerate([*names, "ft_posting_f/.partial"]):
        (path := tmp_path / "the zone" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        os.utime(path, (mtime, mtime))
    for _ in range(2):
        load_landing_zone(warehouse, str(tmp_path / "the zone"))

    assert warehouse.read(tables.POSTINGS).count() == 3
    assert_same_rows(
        warehouse.read(tables.LOAD_LOG).select("id", "feed", "file_name", "status"),
        [
            (1, "", "e", "FAILED"),
            (2, "ft_posting_f", "B.CSV", "SUCCESS"),
            (3, "ft_posting_f", "a b.txt", "SUCCESS"),
            (4, "ft_posting_f", "c.csv.gz", "SUCCESS"),
            (5, "odd", "d.csv", "FAILED"),
        ],
    )


def test_large_gzip_file_load_is_distributed_across_tasks(spark, warehouse, tmp_path):
    # Synthetic balances in one non-splittable gzip file. The last record updates the first.
    count = 400_000
    records = (b"9.01.2018;%d;643;1\n" % account for account in range(count))
    (feed_dir := tmp_path / "zone" / feeds.SNAPSHOTS.name).mkdir(parents=True)
    content = b"".join([b"head\n", *records, b"09.1.2018;0;643;5\n"])
    (feed_dir / "large.csv.gz").write_bytes(gzip.compress(content))
    lines_df = read_landing_zone(spark, str(feed_dir.parent))
    with recorded(spark, tmp_path) as metrics:
        load_feed(warehouse, lines_df, feeds.SNAPSHOTS)

    assert metrics.largest_scan("line") < 0.6 * count
    assert metrics.rows_shuffled < 2.1 * count
    daily_totals_df = (
        warehouse.read(tables.SNAPSHOTS).groupBy("on_date").sum("balance_out")
    )
    assert_same_rows(daily_totals_df, [(jan(9), count + 4)])


def test_lines_are_scanned_once_for_validation_and_once_for_loading(
    spark, warehouse, tmp_path
):
    # Synthetic balances, plus a file that does not match any feed.
    count = 1000
    (feed_dir := tmp_path / "zone" / feeds.SNAPSHOTS.name).mkdir(parents=True)
    records = (f"{1 + n % 3}.01.2018;{n};643;1\n" for n in range(count))
    (feed_dir / "balances.csv").write_text("".join(["head\n", *records]))
    (feed_dir.parent / "notes.txt").write_text("one\ntwo\n")
    with recorded(spark, tmp_path) as metrics:
        load_landing_zone(warehouse, str(feed_dir.parent))

    scan_counts = {
        column: metrics.values_scanned(column) // count
        for column in ("content", "line")
    }
    assert scan_counts == {"content": 2, "line": 2}
    assert warehouse.read(tables.SNAPSHOTS).count() == count


def test_load_rewrites_only_affected_date_partitions(spark, warehouse):
    store(warehouse, {tables.SNAPSHOTS: [(jan(day), 1, 643, 1) for day in range(1, 7)]})
    original_partitions = set(warehouse.folders(tables.SNAPSHOTS))
    # Synthetic balances: a header that looks like data, a quoted date, and deliberately bad files.
    valid_csv = (
        b'04.01.2018;1;643;9\n1.1.2018;1;643;2\n01.01.2018;2;;\n"02.01.2018";1;643;3\n'
    )
    contents = [
        *[(1, valid_csv)] * 2,
        (2, b"head\n05.01.2018;1;643;9\nno day;1;643;9\n;;;\n\xff\n"),
        (3, b""),
        (4, b"head"),
        (None, b"head\n03.01.2018;2;643;no sum\n"),
    ]
    files = [
        (n, feeds.SNAPSHOTS.name, "b.csv", jan(9), content) for n, content in contents
    ]
    load_feed(
        warehouse,
        split_files_into_lines(create_dataframe(spark, tables.EXTRACT_FILES, files)),
        feeds.SNAPSHOTS,
    )

    unchanged_partitions = original_partitions.intersection(
        warehouse.folders(tables.SNAPSHOTS)
    )
    assert sorted(path[-10:] for path in unchanged_partitions) == [
        str(jan(day)) for day in (4, 5, 6)
    ]
    upserted_rows = [
        (jan(1), 1, 2),
        (jan(1), 2, None),
        (jan(2), 1, 3),
        (jan(3), 2, None),
    ]
    assert_same_rows(
        warehouse.read(tables.SNAPSHOTS).drop("currency_rk"),
        [*upserted_rows, *((jan(day), 1, 1) for day in range(3, 7))],
    )


def test_unknown_feed_files_are_logged_under_original_feed_name(spark, warehouse):
    # Synthetic files with feed names that are unsafe to use as directory names.
    contents = {
        "": b"a\nb",
        "a/b=c": b"",
        "я" * 300: b"\n\n",
        "007": b"\n\xff\nb",
        None: b"a",
    }
    files = [
        (n, feed, "f", jan(1), content)
        for n, (feed, content) in enumerate(contents.items())
    ]
    lines_df = split_files_into_lines(
        create_dataframe(spark, tables.EXTRACT_FILES, files * 2)
    )
    load_feeds(warehouse, lines_df, reject_others=True)
    assert_same_rows(
        warehouse.read(tables.LOAD_LOG).select("file_id", "feed", "status"),
        [(n, feed, "FAILED") for n, feed in enumerate(contents) if feed is not None],
    )


def test_small_files_share_partitions_and_session_conf_is_preserved(spark, tmp_path):
    for number in range(200):
        (tmp_path / f"{number}.csv").write_text("head\n")
    conf = {
        "spark.sql.files.maxPartitionBytes": "64m",
        "spark.sql.files.openCostInBytes": "32m",
    }
    with settings(spark, conf):
        lines_df = read_landed_lines(spark, feeds.POSTINGS, str(tmp_path))
        assert {key: spark.conf.get(key) for key in conf} == conf
    assert lines_df.count() == 200
    assert lines_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 8


def test_many_small_files_do_not_trigger_shuffle_of_large_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("saldora.operators.skew.BROADCAST_ROWS", 30)
    (feed_dir := tmp_path / "zone").mkdir()
    # Synthetic postings.
    line_counts = {"large": 60_000, **{f"small {number}": 2 for number in range(40)}}
    for name, count in line_counts.items():
        (feed_dir / name).write_text("09-01-2018;1;2;5;7\n" * count)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with recorded(spark, tmp_path) as metrics:
            lines_df = read_landed_lines(spark, feeds.POSTINGS, str(feed_dir))
            line_no_sums = lines_df.groupBy("file_name").sum("line_no").collect()
    assert dict(line_no_sums) == {
        name: count * (count + 1) // 2 for name, count in line_counts.items()
    }
    assert metrics.rows_shuffled < 1000


def test_infers_column_names_and_types_for_undeclared_file(spark, tmp_path):
    # A synthetic file with two deliberately malformed records.
    text = 'code,"sum, net",,имя\n007,1.5,,Ёж\n8,-2,,"a,b"\ntoo,short\n9,1,,"open\n'
    (tmp_path / "any.csv").write_bytes(text.encode("windows-1251"))
    df = read_undeclared(spark, str(tmp_path / "any.csv"))
    assert df.dtypes == [
        ("code", "bigint"),
        ("sum, net", "decimal(23,8)"),
        ("column_3", "string"),
        ("имя", "string"),
    ]
    assert_same_rows(df, [(7, Decimal("1.5"), None, "Ёж"), (8, -2, None, "a,b")])
