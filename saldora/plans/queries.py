"""Query entry points that run the batch jobs against a dataset directory.

Each function creates a sandbox warehouse from the dataset, runs a job and its upstream
dependencies, and returns the job's output. The source dataset is never modified.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from saldora import tables
from saldora.defaults import MONTH, QUARTER
from saldora.functions.periods import Period
from saldora.operators.merge import count_changes, union_all
from saldora.plans import closing, exporting, loading, rebuilding
from saldora.plans.audit import read_procedure_log
from saldora.plans.end_to_end import build_report_from_files
from saldora.sources import feeds
from saldora.sources.datasets import (
    read_table,
    create_sandbox_warehouse,
    read_pending_lines,
)
from saldora.sources.deliveries import split_files_into_lines, reassemble_files
from saldora.sources.warehouse import Warehouse


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending snapshot files and return the balance snapshots."""
    return _load_and_read_feed(spark, data_dir, feeds.SNAPSHOTS)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending posting files and return the postings."""
    return _load_and_read_feed(spark, data_dir, feeds.POSTINGS)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending account files and return the account versions."""
    return _load_and_read_feed(spark, data_dir, feeds.ACCOUNTS)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the currency dimension from pending files and return it."""
    return _load_and_read_feed(spark, data_dir, feeds.CURRENCIES)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending exchange rate files and return the rate versions."""
    return _load_and_read_feed(spark, data_dir, feeds.RATES)


def load_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the columns present in pending ledger files and return the chart of accounts."""
    return _load_and_read_feed(spark, data_dir, feeds.LEDGERS)


def load_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending deal files, regardless of encoding, and return the loan deals."""
    return _load_and_read_feed(spark, data_dir, feeds.DEALS)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan products after a full refresh from the latest valid pending file."""
    return _load_and_read_feed(spark, data_dir, feeds.PRODUCTS)


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six detail tables and return the load log with each table's final row count."""
    warehouse = _start(spark, data_dir)
    loading.load_feeds(warehouse, read_pending_lines(spark, data_dir))
    row_counts = union_all(
        warehouse.read(feed.table).selectExpr(
            f"'{feed.name}' as feed", "count(*) as table_rows"
        )
        for feed in feeds.DETAIL_LAYER_FEEDS
    )
    load_log = warehouse.read(tables.LOAD_LOG).join(row_counts, "feed")
    return load_log.select(
        "file_id",
        "feed",
        "file_name",
        "status",
        "record_count",
        "error_message",
        "table_rows",
    )


def reload_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot files twice and return insert and update counts per file and run."""
    warehouse = _start(spark, data_dir)
    lines = read_pending_lines(spark, data_dir)
    first_run_id = loading.load_feed(warehouse, lines, feeds.SNAPSHOTS)
    loading.load_feed(warehouse, lines, feeds.SNAPSHOTS, reload=True)
    run_no = when(col("run_id") == first_run_id, 1).otherwise(2).alias("run_no")
    load_log = warehouse.read(tables.LOAD_LOG)
    return load_log.select(
        run_no, "file_id", "status", "inserted_count", "updated_count"
    )


def load_undeclared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending files with per-file schema inference and return their values."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    loading.load_undeclared(warehouse, read_pending_lines(spark, data_dir))
    return warehouse.read(tables.UNDECLARED_VALUES)


def turnover_day(
    spark: SparkSession, data_dir: str, day: date = date(2018, 1, 9)
) -> DataFrame:
    """Build the turnover mart for a single day."""
    return turnover_period(spark, data_dir, Period.day(day))


def turnover_period(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Build the turnover mart for every day in a period."""
    return _create_warehouse_with_turnover(spark, data_dir, period).read(
        tables.TURNOVER
    )


def turnover_period_relaxed(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Build the turnover mart with debit- or credit-only days and inclusive version end dates."""
    warehouse = _start(spark, data_dir)
    closing.fill_turnover(
        warehouse,
        period.first,
        period.last,
        require_both_sides=False,
        end_inclusive=True,
    )
    return warehouse.read(tables.TURNOVER)


def balance_seed(
    spark: SparkSession, data_dir: str, day: date = MONTH.eve
) -> DataFrame:
    """Return the balance mart seeded from a snapshot converted to roubles."""
    warehouse = _start(spark, data_dir)
    closing.seed_balances(warehouse, day)
    return warehouse.read(tables.BALANCES)


def balance_day(
    spark: SparkSession, data_dir: str, day: date = MONTH.first
) -> DataFrame:
    """Compute one day's balances from the previous day's snapshot."""
    period = Period.day(day)
    warehouse = _create_warehouse_with_turnover(spark, data_dir, period)
    closing.seed_balances(warehouse, period.eve)
    closing.fill_balance_day(warehouse, day)
    return warehouse.read(tables.BALANCES, period.days)


def balance_period(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Roll balances forward from a snapshot through a period, excluding ambiguous accounts."""
    return _create_warehouse_with_balances(spark, data_dir, period).read(
        tables.BALANCES
    )


def balance_month_continuation(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Build a month's balance mart, then add the next month from the stored closing balances."""
    warehouse = _create_warehouse_with_balances(spark, data_dir, month)
    closing.continue_month(warehouse, month.last + timedelta(days=1))
    return warehouse.read(tables.BALANCES)


def rejected_accounts(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the ambiguous accounts excluded from the balance mart, with rejection reasons."""
    rejected = _create_warehouse_with_balances(spark, data_dir, period).read(
        tables.REJECTED_ACCOUNTS
    )
    return rejected.drop("carried_forward")


def f101_report(spark: SparkSession, data_dir: str, month: Period = MONTH) -> DataFrame:
    """Build Form 101 for one month from the stored marts."""
    return _create_warehouse_with_report(spark, data_dir, month).read(tables.FORM101)


def f101_quarter_backfill(
    spark: SparkSession, data_dir: str, months: Period = QUARTER
) -> DataFrame:
    """Backfill Form 101 for several months, carrying balances forward between months."""
    return _create_warehouse_with_report(spark, data_dir, months).read(tables.FORM101)


def f101_export_csv(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Export Form 101 to CSV and return the exported lines."""
    warehouse = _create_warehouse_with_report(spark, data_dir, month)
    exporting.export_form101(warehouse)
    return exporting.read_exported_lines(warehouse)


def load_f101_copy(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Export and re-import Form 101, then return the copy table."""
    warehouse = _create_warehouse_with_report(spark, data_dir, month)
    exporting.import_form101(warehouse, exporting.export_form101(warehouse))
    return warehouse.read(tables.FORM101_COPY)


def month_close(spark: SparkSession, data_dir: str, month: Period = MONTH) -> DataFrame:
    """Run a full month-end close and return the procedure log, newest first."""
    warehouse = _start(spark, data_dir)
    closing.close_month(warehouse, month.first)
    return read_procedure_log(warehouse).select(
        "proc_name", "on_date", "row_count", "recency"
    )


def extracts_to_f101(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Load pending files, run the month-end close and return the Form 101 copy table."""
    warehouse = _start(spark, data_dir)
    build_report_from_files(warehouse, read_pending_lines(spark, data_dir), month.first)
    return warehouse.read(tables.FORM101_COPY)


def posting_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the postings and return daily control totals computed from the written files."""
    return exporting.archive_postings(_start(spark, data_dir))


def posting_archive_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by restoring the archive into an empty warehouse and returning its postings."""
    original = _start(spark, data_dir)
    restored = create_sandbox_warehouse(spark, data_dir)
    exporting.archive_postings(original)
    exporting.restore_postings(restored, original.folders(tables.POSTING_ARCHIVE))
    return restored.read(tables.POSTINGS)


def loan_holiday_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan holiday mart."""
    warehouse = _start(spark, data_dir)
    rebuilding.build_loan_holiday_mart(warehouse)
    return warehouse.read(tables.LOAN_HOLIDAY_MART)


def loan_holiday_info_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending deal and product files and return the rebuilt loan holiday mart."""
    warehouse = _start(spark, data_dir)
    rebuilding.reload_loan_holiday_mart(warehouse, read_pending_lines(spark, data_dir))
    return warehouse.read(tables.LOAN_HOLIDAY_MART)


def loan_holiday_info_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mart rows added or removed per product by loading the pending files."""
    warehouse = _start(spark, data_dir)
    rebuilding.build_loan_holiday_mart(warehouse)
    before = warehouse.read(tables.LOAN_HOLIDAY_MART)
    rebuilding.reload_loan_holiday_mart(warehouse, read_pending_lines(spark, data_dir))
    return count_changes(
        before, warehouse.read(tables.LOAN_HOLIDAY_MART), ["product_rk"]
    )


def account_balance_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily balance mart from the source data without repairs."""
    warehouse = _start(spark, data_dir)
    rebuilding.build_daily_balance_mart(warehouse)
    return warehouse.read(tables.DAILY_BALANCE_MART)


def repair_balance_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily balance mart, repair it in place and return the result."""
    warehouse = _start(spark, data_dir)
    rebuilding.build_daily_balance_mart(warehouse)
    rebuilding.repair_daily_balance_mart(warehouse)
    return warehouse.read(tables.DAILY_BALANCE_MART)


def currency_dictionary_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the currency lookup from its files and return the repaired daily balance mart."""
    warehouse = _start(spark, data_dir)
    files = reassemble_files(
        read_table(spark, data_dir, tables.FILE_PIECES), feeds.CURRENCY_NAMES
    )
    rebuilding.reload_currency_dictionary(warehouse, split_files_into_lines(files))
    return warehouse.read(tables.DAILY_BALANCE_MART)


def account_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account history, resolving overlaps and merging identical adjacent versions."""
    warehouse = _start(spark, data_dir)
    rebuilding.build_account_history(warehouse)
    return warehouse.read(tables.ACCOUNT_HISTORY)


def deal_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the deals and return each distinct row with its occurrence count."""
    return rebuilding.deduplicate_deals(_start(spark, data_dir))


def _start(spark: SparkSession, data_dir: str) -> Warehouse:
    return create_sandbox_warehouse(spark, data_dir, *tables.SOURCE_TABLES)


def _load_and_read_feed(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    warehouse = _start(spark, data_dir)
    loading.load_feed(warehouse, read_pending_lines(spark, data_dir), feed)
    return warehouse.read(feed.table)


def _create_warehouse_with_turnover(
    spark: SparkSession, data_dir: str, period: Period
) -> Warehouse:
    warehouse = _start(spark, data_dir)
    closing.fill_turnover(warehouse, period.first, period.last)
    return warehouse


def _create_warehouse_with_balances(
    spark: SparkSession, data_dir: str, period: Period
) -> Warehouse:
    warehouse = _create_warehouse_with_turnover(spark, data_dir, period)
    closing.fill_balances(warehouse, period.first, period.last, from_snapshot=True)
    return warehouse


def _create_warehouse_with_report(
    spark: SparkSession, data_dir: str, months: Period
) -> Warehouse:
    warehouse = _start(spark, data_dir)
    closing.backfill(warehouse, months.first, months.last, from_snapshot=True)
    return warehouse
