"""Tests for the command-line interface."""

import inspect
import os

import pytest

from saldora import cli, tables
from tests.support.compare import assert_same_rows
from tests.support.rows import jan, store
from tests.support.running import settings
from tests.support.worked_month import account, posting


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_arguments_match_job_signature(command):
    job, arguments = cli.COMMANDS[command]
    param_names = [name.lstrip("-").replace("-", "_") for name in arguments]
    inspect.signature(job).bind("warehouse", **dict.fromkeys(param_names))


def test_end_to_end_from_landing_zone_to_turnover(warehouse, tmp_path, capsys):
    # Synthetic input files; the last one is deliberately invalid.
    input_files = {
        "md_account_d/accounts.csv": "head\n2018-01-01;2018-01-31;1;40101810;А;34;643\n",
        "ft_posting_f/good.csv": "head\n09-01-2018;1;1;5;7\n",
        "ft_posting_f/bad.csv": "head\n09-01-2018;1;1;5;7\n31-02-2018;1;1;5;7\n",
    }
    for name, text in input_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    root = warehouse.root.location
    load_args = ["load", root, str(tmp_path), "--feeds", "ft_posting_f", "md_account_d"]

    with pytest.raises(SystemExit, match="1 file"):
        cli.main(load_args)
    assert "line 3: type oper_date" in capsys.readouterr().out
    cli.main(load_args)
    cli.main(["turnover", root, "2018-01-09"])
    assert_same_rows(warehouse.read(tables.TURNOVER), [(jan(9), 1, 5, 5, 7, 7)])
    cli.main(["show", root, "proc_log"])
    assert "ds.fill_account_turnover_f" in capsys.readouterr().out
    cli.main(["truncate", root, tables.TURNOVER.name])
    cli.main(["folders", root, tables.TURNOVER.name, "--unused"])
    assert capsys.readouterr().out.strip().endswith("on_date=2018-01-09")


def test_query_runs_report_on_warehouse_for_given_day(warehouse, capsys):
    store(warehouse, {tables.ACCOUNTS: [account(4711, 40101, "А")]})
    cli.main(
        ["query", "dormant_accounts", warehouse.root.location, "--day", "2018-01-20"]
    )
    assert "4711" in capsys.readouterr().out


def test_stream_deduplicates_redelivered_files(warehouse, tmp_path):
    feed_dir = tmp_path / tables.POSTINGS.name
    feed_dir.mkdir()
    for name in ("first.csv", "again.csv"):
        (feed_dir / name).write_text("head\n09-01-2018;1;2;5;7\n")
        cli.main(
            ["stream", warehouse.root.location, str(tmp_path), tables.POSTINGS.name]
        )
    assert_same_rows(
        warehouse.read(tables.POSTINGS).drop("loaded_at"), [(jan(9), 1, 2, 5, 7)]
    )


def test_load_overwrites_currency_lookup_table(warehouse, tmp_path):
    table = tables.CURRENCY_NAMES
    store(warehouse, {table: [("100", "OLD")]})
    (tmp_path / table.name).mkdir()
    (tmp_path / table.name / "names.csv").write_text(
        "head\n015,NEW,1900-01-01,2999-12-31\n"
    )
    cli.main(["load", warehouse.root.location, str(tmp_path), "--feeds", table.name])
    assert_same_rows(
        warehouse.read(table).select("currency_cd", "currency_name"), [("015", "NEW")]
    )


def test_turnover_can_keep_one_sided_days(warehouse):
    postings = [posting(jan(9), 1, 2, 5, 5)]
    store(
        warehouse,
        {tables.ACCOUNTS: [account(1, 40101, "А")], tables.POSTINGS: postings},
    )
    cli.main(
        ["turnover", warehouse.root.location, "2018-01-09", "--no-require-both-sides"]
    )
    assert_same_rows(warehouse.read(tables.TURNOVER), [(jan(9), 1, 5, 5, 0, 0)])


def run_on_landing(command: str, warehouse, landing_dir, feed: str) -> None:
    cli.main(
        [
            command,
            warehouse.root.location,
            str(landing_dir),
            *["--feeds"] * (command == "load"),
            feed,
        ]
    )


@pytest.mark.parametrize(
    "commands", [("load", "stream"), ("stream", "load")], ids=" then ".join
)
def test_batch_and_stream_on_same_directory_ingest_each_file_once(
    warehouse, tmp_path, commands
):
    (feed_dir := tmp_path / tables.POSTINGS.name).mkdir()
    (feed_dir / "day [9] 100%+.CSV").write_text("head\n09-01-2018;1;2;5;7\n")
    for command in commands:
        run_on_landing(command, warehouse, tmp_path, feed_dir.name)
    assert warehouse.read(tables.POSTINGS).count() == 1
    assert_same_rows(
        warehouse.read(tables.LOAD_LOG).select("file_name"), [("day [9] 100%+.CSV",)]
    )


def test_older_streamed_file_does_not_overwrite_account_after_batch_load(
    warehouse, tmp_path
):
    (feed_dir := tmp_path / tables.ACCOUNTS.name).mkdir()
    for command, key, number, mtime in [
        ("stream", 1, "new", 20),
        ("load", 2, "other", 30),
        ("stream", 1, "old", 10),
    ]:
        (feed_dir / number).write_text(
            f"head\n2018-01-01;2018-01-31;{key};{number};А;34;643\n"
        )
        os.utime(feed_dir / number, (mtime, mtime))
        run_on_landing(command, warehouse, tmp_path, feed_dir.name)
    accounts_df = warehouse.read(tables.ACCOUNTS).select("account_rk", "account_number")
    assert_same_rows(accounts_df, [(1, "new"), (2, "other")])
    assert warehouse.read(tables.LOAD_LOG).count() == 3


def test_stream_does_not_read_file_as_single_binary_value(spark, warehouse, tmp_path):
    (feed_dir := tmp_path / tables.POSTINGS.name).mkdir()
    (feed_dir / "large.csv").write_text("head\n" + "09-01-2018;1;2;5;7\n" * 500)
    size_limits = {
        "spark.sql.sources.binaryFile.maxLength": "100",
        "spark.sql.files.maxPartitionBytes": "3000",
    }
    with settings(spark, size_limits):
        run_on_landing("stream", warehouse, tmp_path, feed_dir.name)
    assert warehouse.read(tables.POSTINGS).count() == 500


def test_dedup_changes_beyond_display_limit_can_be_exported_again(
    spark, warehouse, tmp_path
):
    store(
        warehouse, {tables.DEALS: [(n,) for n in range(3 * cli.MAX_DISPLAY_ROWS)] * 2}
    )
    dedup_path = str(tmp_path / "now")
    show_path = str(tmp_path / "later")
    cli.main(["dedup-deals", warehouse.root.location, "--output", dedup_path])
    cli.main(["dedup-deals", warehouse.root.location])
    cli.main(
        [
            "show",
            warehouse.root.location,
            tables.MERGED_DEALS.name,
            "--output",
            show_path,
        ]
    )
    assert [spark.read.parquet(path).count() for path in (dedup_path, show_path)] == [
        3 * cli.MAX_DISPLAY_ROWS
    ] * 2
