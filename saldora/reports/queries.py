"""Query entry points that run the accounting reports against a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldora.defaults import MONTH, QUARTER
from saldora.functions.periods import Period
from saldora.marts.balances import compute_balance_spans, daily_balances, seed_balances
from saldora.marts.queries import postings_in_roubles, turnover_all_movements
from saldora.marts.turnover import (
    build_all_movements,
    aggregate_daily_amounts,
    build_standard_turnover,
)
from saldora.reports import flows, positions, trial_balance
from saldora.session import checkpoint
from saldora.sources.datasets import read_table, read_tables
from saldora.tables import ACCOUNTS, LEDGERS, POSTINGS, RATES, SNAPSHOTS


def account_turnover_sheet(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Return the monthly trial balance per account, as a drill-down for Form 101."""
    snapshots, accounts, rates = read_tables(
        spark, data_dir, SNAPSHOTS, ACCOUNTS, RATES
    )
    movements = build_all_movements(
        _compute_daily_amounts(spark, data_dir, month), accounts, rates, month.months
    )
    return trial_balance.build_trial_balance(
        snapshots, movements, accounts, rates, month
    )


def f101_corrected(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Return a reconciled Form 101 with all movements, no double counting and no missing keys."""
    account_totals = account_turnover_sheet(spark, data_dir, month)
    return trial_balance.build_corrected_form101(
        account_totals, read_table(spark, data_dir, LEDGERS), month
    )


def ledger_rollup(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Return the monthly trial balance with subtotals at every level of the chart of accounts."""
    account_totals = account_turnover_sheet(spark, data_dir, month)
    return trial_balance.roll_up_chart_of_accounts(
        account_totals, read_table(spark, data_dir, LEDGERS)
    )


def daily_trial_balance(
    spark: SparkSession, data_dir: str, month: Period = MONTH
) -> DataFrame:
    """Return each ledger's daily rouble balance and its month-to-date average."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return trial_balance.compute_daily_ledger_balances(
        _compute_balances(spark, data_dir, month), accounts, month
    )


def fx_revaluation(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return the daily open position and unbooked revaluation for each foreign currency."""
    accounts, rates = read_tables(spark, data_dir, ACCOUNTS, RATES)
    balances = _compute_balances(spark, data_dir, period)
    return positions.compute_open_currency_positions(balances, accounts, rates, period)


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return periods of consecutive days in which an account's running balance was negative."""
    return positions.find_negative_balance_periods(
        _compute_balances(spark, data_dir, period)
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, day: date = QUARTER.last
) -> DataFrame:
    """Return open accounts with no postings in the last 30 days, with their latest balances."""
    return positions.find_dormant_accounts(
        *read_tables(spark, data_dir, ACCOUNTS, POSTINGS, SNAPSHOTS), day
    )


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flows between each pair of ledger accounts."""
    return flows.build_ledger_correspondence(postings_in_roubles(spark, data_dir))


def top_accounts_by_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by turnover for each ledger and month."""
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return flows.rank_top_accounts(turnover_all_movements(spark, data_dir), accounts)


def turnover_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account's outflow far exceeded its recent average."""
    return flows.detect_outflow_spikes(read_table(spark, data_dir, POSTINGS))


def _compute_daily_amounts(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return aggregate_daily_amounts(
        read_table(spark, data_dir, POSTINGS).filter(period.contains("oper_date"))
    )


def _compute_turnover(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    accounts, rates = read_tables(spark, data_dir, ACCOUNTS, RATES)
    return build_standard_turnover(
        _compute_daily_amounts(spark, data_dir, period), accounts, rates, period.months
    )


def _spans(
    spark: SparkSession, data_dir: str, turnover: DataFrame, period: Period
) -> DataFrame:
    snapshots, accounts, rates = read_tables(
        spark, data_dir, SNAPSHOTS, ACCOUNTS, RATES
    )
    return compute_balance_spans(
        accounts, seed_balances(snapshots, rates, period.eve), turnover, period
    )


def _compute_balances(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Compute the balance mart for a period without writing it to the warehouse."""
    return daily_balances(
        _spans(spark, data_dir, _compute_turnover(spark, data_dir, period), period)
    )
