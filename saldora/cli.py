"""Command-line interface with one subcommand per job, for manual and scheduled runs."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from saldora import tables
from saldora.catalog import all_queries, all_tables
from saldora.functions.periods import Period
from saldora.plans import closing, exporting, loading, offloading, rebuilding, restating
from saldora.plans.audit import FAILED
from saldora.plans.end_to_end import build_report_from_files
from saldora.session import build_session
from saldora.sources.database import Database
from saldora.sources.datasets import register_source_tables
from saldora.sources.feeds import ALL_FEEDS, CURRENCY_NAMES, DETAIL_LAYER_FEEDS
from saldora.sources.landing import read_landing_zone, stream_landed_files
from saldora.sources.warehouse import Warehouse
from saldora.streaming.change_logs import read_current
from saldora.streaming.files import load_posting_files, upsert_account_files

MAX_DISPLAY_ROWS = 50
FEEDS = {feed.name: feed for feed in ALL_FEEDS}
FILE_STREAMS = {
    tables.POSTINGS.name: load_posting_files,
    tables.ACCOUNTS.name: upsert_account_files,
}
PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: Period.parse,
}

DATE_ARG = {"type": date.fromisoformat}
CUTOFF_ARG = {"type": datetime.fromisoformat}
PERIOD_ARG = {"type": Period.parse, "metavar": "FIRST..LAST"}
DATABASE_ARG = {
    "type": Path,
    "help": "a TOML file with url, and optionally properties and names",
}
SOURCE_TABLE_ARG = {
    "choices": [table.name for table in offloading.SLICINGS],
    "metavar": "table",
}
OUTPUT_ARG = {"help": "a new folder for the whole result, as Parquet"}
FLAG_ARG = {"action": "store_true"}
TABLE_ARG = {"choices": sorted(all_tables()), "metavar": "table"}


def adopt(warehouse: Warehouse, data_dir: str) -> None:
    """Register a directory of Parquet files as the source tables, without copying the data."""
    register_source_tables(warehouse, data_dir, *tables.SOURCE_TABLES)


def load(
    warehouse: Warehouse, landing: str, feeds: Sequence[str] | None, reload: bool
) -> None:
    """Load new files from the landing zone (one subdirectory per feed); fail if any is rejected."""
    if feeds:
        selected_feeds = [FEEDS[name] for name in feeds]
        lines = read_landing_zone(warehouse.spark, landing, selected_feeds)
        run_id = loading.load_feeds(warehouse, lines, selected_feeds, reload=reload)
    else:
        run_id = loading.load_landing_zone(warehouse, landing, reload=reload)
    load_log = warehouse.read(tables.LOAD_LOG)
    rejected = load_log.filter(
        (load_log.run_id == run_id) & (load_log.status == FAILED)
    )
    if count := rejected.count():
        rejected.select("feed", "file_name", "error_message").show(
            MAX_DISPLAY_ROWS, truncate=False
        )
        raise SystemExit(
            f"{count} file(s) were rejected, as the load log lists; all others are in"
        )


def run_all(warehouse: Warehouse, landing: str, month: date) -> None:
    """Load the detail layer, close a month, then export and re-import Form 101."""
    build_report_from_files(
        warehouse,
        read_landing_zone(warehouse.spark, landing, DETAIL_LAYER_FEEDS),
        month,
    )


def load_undeclared(warehouse: Warehouse, landing: str) -> None:
    """Load landing zone files using the column names and types inferred from each file."""
    loading.load_undeclared(
        warehouse, read_landing_zone(warehouse.spark, landing), ALL_FEEDS
    )


def reload_currencies(warehouse: Warehouse, landing: str) -> None:
    """Refresh the currency dictionary, then rebuild and repair the daily balance mart."""
    lines = read_landing_zone(warehouse.spark, landing, [CURRENCY_NAMES])
    rebuilding.reload_currency_dictionary(warehouse, lines)


def quarantine(warehouse: Warehouse, landing: str) -> None:
    """Quarantine bad records from landing zone CSV files without loading the files."""
    loading.quarantine_bad_records(
        warehouse, read_landing_zone(warehouse.spark, landing)
    )


def offload(warehouse: Warehouse, database: Path, table: str) -> None:
    """Overwrite a source table with a full copy from a relational database."""
    offloading.offload_table(
        warehouse, _database_from_config(warehouse, database), all_tables()[table]
    )


def publish(warehouse: Warehouse, database: Path, table: str, day: date | None) -> None:
    """Overwrite a relational database table, or one day or month of it, with warehouse data."""
    target = _database_from_config(warehouse, database), all_tables()[table]
    if day:
        offloading.publish_slice(warehouse, *target, day)
    else:
        offloading.publish_table(warehouse, *target)


def _database_from_config(warehouse: Warehouse, config_path: Path) -> Database:
    return Database(
        warehouse.spark, **tomllib.loads(config_path.read_text(encoding="utf-8"))
    )


def show(warehouse: Warehouse, table: str) -> DataFrame:
    """Show the first rows of a table; log tables are sorted newest first."""
    df = read_current(warehouse, all_tables()[table])
    log_sort_columns = {tables.PROCEDURE_LOG.name: "log_id", tables.LOAD_LOG.name: "id"}
    return (
        df.orderBy(log_sort_columns[table], ascending=False)
        if table in log_sort_columns
        else df
    )


def truncate(warehouse: Warehouse, table: str) -> None:
    """Remove all rows from a table."""
    warehouse.publish(warehouse.stage_truncate(all_tables()[table]))


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact the small files created by repeated appends to a table."""
    warehouse.publish(warehouse.stage_compact(all_tables()[table]))


def stream(warehouse: Warehouse, landing: str, feed: str, every: str | None) -> None:
    """Ingest a feed's incoming files once, or continuously with e.g. --every "1 minute"."""
    files = stream_landed_files(warehouse.spark, f"{landing}/{feed}")
    FILE_STREAMS[feed](warehouse, files, every).awaitTermination()


def folders(warehouse: Warehouse, table: str, unused: bool) -> str:
    """List the current data directories of a table or export, or those it no longer uses."""
    list_folders = warehouse.unused_folders if unused else warehouse.folders
    return "\n".join(list_folders(all_tables()[table]))


# Maps each command to its job function and the arguments that follow the warehouse.
COMMANDS: dict[str, tuple[Callable, dict[str, dict]]] = {
    "adopt": (adopt, {"data_dir": {}}),
    "load": (
        load,
        {
            "landing": {},
            "--feeds": {"nargs": "+", "choices": FEEDS, "metavar": "FEED"},
            "--reload": FLAG_ARG,
        },
    ),
    "load-undeclared": (load_undeclared, {"landing": {}}),
    "reload-currencies": (reload_currencies, {"landing": {}}),
    "quarantine": (quarantine, {"landing": {}}),
    "stream": (
        stream,
        {"landing": {}, "feed": {"choices": FILE_STREAMS}, "--every": {}},
    ),
    "turnover": (
        closing.fill_turnover,
        {
            "first": DATE_ARG,
            "last": {**DATE_ARG, "nargs": "?"},
            "--require-both-sides": {
                "action": argparse.BooleanOptionalAction,
                "default": True,
            },
            "--end-inclusive": FLAG_ARG,
        },
    ),
    "seed": (closing.seed_balances, {"day": DATE_ARG}),
    "balance-day": (closing.fill_balance_day, {"day": DATE_ARG}),
    "balances": (
        closing.fill_balances,
        {"first": DATE_ARG, "last": DATE_ARG, "--from-snapshot": FLAG_ARG},
    ),
    "form101": (
        closing.fill_form101,
        {"report_date": DATE_ARG, "--merge-keys": FLAG_ARG},
    ),
    "close-month": (closing.close_month, {"month": DATE_ARG}),
    "continue-month": (closing.continue_month, {"month": DATE_ARG}),
    "backfill": (
        closing.backfill,
        {"first_month": DATE_ARG, "last_month": DATE_ARG, "--from-snapshot": FLAG_ARG},
    ),
    "export": (exporting.export_form101, {"--single-file": FLAG_ARG}),
    "import": (exporting.import_form101, {"path": {}}),
    "run-all": (run_all, {"landing": {}, "month": DATE_ARG}),
    "archive": (exporting.archive_postings, {"--period": PERIOD_ARG}),
    "restore": (exporting.restore_postings, {"day_folders": {"nargs": "+"}}),
    "rerun-late-days": (restating.rerun_late_days, {"cut_off": CUTOFF_ARG}),
    "restate": (
        restating.restate_balances,
        {"period": PERIOD_ARG, "cut_off": CUTOFF_ARG, "--merge-keys": FLAG_ARG},
    ),
    "movements": (restating.fill_movements, {"--period": PERIOD_ARG}),
    "restate-rates": (restating.restate_movements, {}),
    "loan-mart": (rebuilding.build_loan_holiday_mart, {}),
    "balance-mart": (rebuilding.build_daily_balance_mart, {}),
    "repair": (rebuilding.repair_daily_balance_mart, {}),
    "account-history": (rebuilding.build_account_history, {}),
    "dedup-deals": (rebuilding.deduplicate_deals, {}),
    "offload": (offload, {"database": DATABASE_ARG, "table": SOURCE_TABLE_ARG}),
    "publish": (
        publish,
        {"database": DATABASE_ARG, "table": TABLE_ARG, "--day": DATE_ARG},
    ),
    "show": (show, {"table": TABLE_ARG}),
    "truncate": (truncate, {"table": TABLE_ARG}),
    "compact": (compact, {"table": TABLE_ARG}),
    "folders": (folders, {"table": TABLE_ARG, "--unused": FLAG_ARG}),
}


def build_parser() -> argparse.ArgumentParser:
    def add_command(
        subparsers, name: str, function: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        return subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )

    parser = argparse.ArgumentParser(prog="saldora", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job, arguments) in COMMANDS.items():
        command = add_command(commands, name, job)
        command.add_argument("warehouse", help="the warehouse's root folder")
        for argument, options in arguments.items():
            command.add_argument(argument, **options)
        if inspect.signature(job).return_annotation is DataFrame:
            command.add_argument("--output", **OUTPUT_ARG)

    queries = add_command(commands, "query", run_query)
    queries = queries.add_subparsers(dest="name", required=True, metavar="name")
    for name, query in all_queries().items():
        command = add_command(queries, name, query)
        command.add_argument(
            "data_dir", help="a dataset, or for a report also a warehouse"
        )
        command.add_argument("--output", **OUTPUT_ARG)
        for param in list(inspect.signature(query).parameters.values())[2:]:
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=PARSERS[param.annotation],
                default=param.default,
                help="default: %(default)s",
            )
    return parser


def run_query(spark: SparkSession, name: str, data_dir: str, **dates) -> DataFrame:
    """Run a named query and show its first rows or write the full result."""
    return all_queries()[name](spark, data_dir, **dates)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output", None)
    spark = build_session()
    if command == "query":
        result = run_query(spark, **arguments)
    else:
        job, _ = COMMANDS[command]
        result = job(Warehouse(spark, arguments.pop("warehouse")), **arguments)
    if output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result:
        print(result)
