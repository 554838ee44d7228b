"""Analytics queries over a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldora.analytics import estimates, network
from saldora.analytics.anomalies import score_postings
from saldora.analytics.forecast import forecast_ledger_activity
from saldora.analytics.sampling import monetary_unit_sample
from saldora.analytics.segments import segment_accounts
from saldora.defaults import QUARTER
from saldora.functions.periods import Period
from saldora.marts.postings import in_roubles
from saldora.sources.datasets import read_table, read_tables
from saldora.tables import ACCOUNTS, POSTINGS, RATES

FORECAST_TRAINING = Period(QUARTER.first, date(2018, 3, 17))


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by bidirectional payments."""
    return network.find_mutual_payment_groups(read_table(spark, data_dir, POSTINGS))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank in the payment graph."""
    return network.compute_pagerank(read_table(spark, data_dir, POSTINGS))


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible recipients of funds from unknown accounts, up to five hops away."""
    return network.trace_unknown_funds(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active account counts."""
    return estimates.estimate_active_accounts(read_table(spark, data_dir, POSTINGS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting amount quantiles per month and currency."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    )


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts with at least one thousandth of all posting legs."""
    return estimates.find_heavy_hitter_accounts(read_table(spark, data_dir, POSTINGS))


def posting_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary-unit sample of postings with 1000 sampling points."""
    sources = read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    return monetary_unit_sample(in_roubles(*sources, sides=["debet"]))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by payment behaviour."""
    return segment_accounts(read_table(spark, data_dir, POSTINGS))


def ledger_activity_forecast(
    spark: SparkSession, data_dir: str, training: Period = FORECAST_TRAINING
) -> DataFrame:
    """Forecast each ledger's daily debit posting count for two weeks after the training period."""
    return forecast_ledger_activity(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS), training
    )


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each posting against the paying account's baseline."""
    return score_postings(*read_tables(spark, data_dir, POSTINGS, ACCOUNTS))
