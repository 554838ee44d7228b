"""Run the streaming jobs as queries over a dataset folder.

Each function streams all of the dataset's available files into a new warehouse and returns the
job's output table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldora import tables
from saldora.defaults import MONTH
from saldora.sources.datasets import stream_table, create_sandbox_warehouse
from saldora.streaming import files, postings
from saldora.streaming import tables as kept
from saldora.streaming.balances import maintain_corrected_openings
from saldora.streaming.change_logs import read_current
from saldora.streaming.loans import match_loan_holidays


def stream_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings from all valid files, with files deduplicated by content."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    stream = stream_table(spark, data_dir, tables.EXTRACT_FILES)
    files.load_posting_files(warehouse, stream).awaitTermination()
    return warehouse.read(tables.POSTINGS).select(*tables.POSTING_VALUE_COLUMNS)


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after upserting all valid files, with each row's source file."""
    warehouse = create_sandbox_warehouse(spark, data_dir, tables.ACCOUNTS)
    stream = stream_table(spark, data_dir, tables.EXTRACT_FILES)
    files.upsert_account_files(warehouse, stream).awaitTermination()
    return warehouse.read(tables.ACCOUNTS_WITH_LINEAGE).drop(
        "source_arrived_at", "source_line_no"
    )


def stream_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover mart for all booking dates."""
    warehouse = create_sandbox_warehouse(spark, data_dir, tables.ACCOUNTS, tables.RATES)
    stream = stream_table(spark, data_dir, tables.POSTINGS)
    postings.maintain_turnover(warehouse, stream).awaitTermination()
    return warehouse.read(tables.TURNOVER)


def stream_account_position(
    spark: SparkSession, data_dir: str, snapshot_day: date = MONTH.eve
) -> DataFrame:
    """Return the final balance of each account with postings after ``snapshot_day``."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, tables.ACCOUNTS, tables.SNAPSHOTS
    )
    stream = stream_table(spark, data_dir, tables.POSTINGS)
    postings.maintain_positions(warehouse, stream, snapshot_day).awaitTermination()
    return read_current(warehouse, kept.POSITIONS)


def stream_posting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated postings."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    stream = stream_table(spark, data_dir, tables.POSTINGS)
    postings.deduplicate_postings(warehouse, stream).awaitTermination()
    return warehouse.read(kept.DISTINCT_POSTINGS)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume and lateness metrics for the posting feed."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    stream = stream_table(spark, data_dir, tables.POSTINGS)
    postings.monitor_arrivals(warehouse, stream).awaitTermination()
    return warehouse.read(kept.ARRIVAL_HOURS)


def stream_fix_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw balances deduplicated by account and day, with corrected opening balances."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    stream = stream_table(spark, data_dir, tables.RAW_BALANCES)
    maintain_corrected_openings(warehouse, stream).awaitTermination()
    return warehouse.read(kept.CORRECTED_BALANCES).select(
        *tables.RAW_BALANCES.columns, "corrected"
    )


def stream_loan_holiday_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan holiday mart rows that have a matching holiday."""
    warehouse = create_sandbox_warehouse(spark, data_dir, tables.PRODUCTS)
    deals, holidays = (
        stream_table(spark, data_dir, t) for t in (tables.DEALS, tables.HOLIDAYS)
    )
    match_loan_holidays(warehouse, deals, holidays).awaitTermination()
    return warehouse.read(kept.MATCHED_HOLIDAYS)
