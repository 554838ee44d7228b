"""Read-only mart queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from saldora.marts import daily_balances
from saldora.marts.postings import get_posting_months, in_roubles
from saldora.marts.turnover import build_all_movements, aggregate_daily_amounts
from saldora.operators.skew import KeyCounts
from saldora.sources.datasets import read_table, read_tables
from saldora.tables import (
    ACCOUNTS,
    CURRENCY_NAMES,
    POSTINGS,
    RATES,
    RAW_ACCOUNTS,
    RAW_BALANCES,
    TURNOVER,
)


def turnover_all_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily account turnover without duplicates, including credit- or debit-only days."""
    postings, accounts, rates = read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    movements = build_all_movements(
        aggregate_daily_amounts(postings), accounts, rates, get_posting_months(postings)
    )
    return movements.select(*TURNOVER.columns)


def postings_in_roubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings with the ledger account and rouble amount of both sides."""
    return in_roubles(*read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES))


def fix_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily balance mart with each opening set to the previous closing balance."""
    return daily_balances.fix_openings(*_build_mart_with_key_counts(spark, data_dir))


def fix_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily balance mart with each closing set to the next opening balance."""
    return daily_balances.fix_closing_balances(
        *_build_mart_with_key_counts(spark, data_dir)
    )


def balance_statement_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily balance mart as a statement, numbered in account and date order."""
    mart, _ = _build_mart_with_key_counts(spark, data_dir)
    return daily_balances.with_row_numbers(mart)


def balance_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw balances, forward-filled to one row per account and calendar day."""
    return daily_balances.forward_fill_missing_days(
        read_table(spark, data_dir, RAW_BALANCES)
    )


def _build_mart_with_key_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, KeyCounts]:
    sources = read_tables(spark, data_dir, RAW_ACCOUNTS, RAW_BALANCES, CURRENCY_NAMES)
    return daily_balances.build_mart_with_counts(*sources)
