"""Data quality checks exposed as queries over a dataset directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from saldora.controls import balances, files, integrity, postings
from saldora.marts.queries import postings_in_roubles
from saldora.operators.merge import union_all
from saldora.plans.loading import quarantine_bad_records
from saldora.sources.datasets import (
    read_table,
    read_tables,
    create_sandbox_warehouse,
    read_pending_lines,
)
from saldora.sources.undeclared import infer_column_types
from saldora.tables import (
    ACCOUNTS,
    CURRENCY_NAMES,
    EXTRACT_FILES,
    LEDGERS,
    POSTINGS,
    QUARANTINED_RECORDS,
    RATES,
    RAW_ACCOUNTS,
    RAW_BALANCES,
    SNAPSHOTS,
)


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pending file's encoding, total and bad record counts, and resend status."""
    validation_results = files.validate_files(
        read_table(spark, data_dir, EXTRACT_FILES)
    )
    return validation_results.select(
        "file_id", "feed", "encoding", "record_count", "bad_records", "sound", "resent"
    )


def extract_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and rejection reason of each quarantined record in the pending files."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    quarantine_bad_records(warehouse, read_pending_lines(spark, data_dir))
    return warehouse.read(QUARANTINED_RECORDS).drop("line_bytes")


def extract_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each pending file's column names and types from its contents."""
    return infer_column_types(read_pending_lines(spark, data_dir))


def posting_leg_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which posting legs the turnover mart includes, and why the others are excluded."""
    return postings.reconcile_posting_legs(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    )


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that debits and credits balance in roubles for each posting date."""
    return postings.check_double_entry(postings_in_roubles(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that are stored more than once."""
    return postings.find_duplicate_postings(read_table(spark, data_dir, POSTINGS))


def posting_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that reverse another posting within a seven-day lookback window."""
    return postings.find_reversals(read_table(spark, data_dir, POSTINGS))


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days and currencies with turnover but without exactly one usable exchange rate."""
    return postings.find_rate_gaps(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each balance snapshot against the postings."""
    return balances.reconcile_snapshots(
        *read_tables(spark, data_dir, SNAPSHOTS, POSTINGS, ACCOUNTS)
    )


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw opening balances that differ from the previous closing balance."""
    return balances.find_opening_balance_breaks(
        read_table(spark, data_dir, RAW_BALANCES)
    )


def currency_code_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currency codes that need fixing in the lookup table for the mart to be correct."""
    sources = read_tables(spark, data_dir, RAW_ACCOUNTS, RAW_BALANCES, CURRENCY_NAMES)
    return balances.find_currency_code_gaps(*sources)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in fact tables that have no matching dimension row."""
    return integrity.find_orphan_keys(partial(read_table, spark, data_dir))


def account_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account versions that overlap, leave gaps or end before they start."""
    return integrity.find_version_conflicts(read_table(spark, data_dir, ACCOUNTS))


def detail_layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew for every column of the three large detail tables."""
    return union_all(
        integrity.profile_columns(read_table(spark, data_dir, table), table.name)
        for table in (POSTINGS, SNAPSHOTS, ACCOUNTS)
    )
