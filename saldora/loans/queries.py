"""Loan report queries over a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from saldora.defaults import QUARTER
from saldora.functions.periods import Period
from saldora.loans.book import loan_book, monthly_portfolio
from saldora.loans.deals import find_source_gaps
from saldora.loans.holidays import summarise_holiday_outcomes, join_overlapping_versions
from saldora.loans.propensity import score_holiday_propensity
from saldora.sources.datasets import read_table, read_tables
from saldora.tables import DEALS, HOLIDAYS, PRODUCTS

BOOK_HISTORY = Period(date(2016, 1, 1), QUARTER.last)


def loan_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts per effective date to identify likely missing deal or product loads."""
    return find_source_gaps(*read_tables(spark, data_dir, DEALS, HOLIDAYS, PRODUCTS))


def loan_book_as_of(
    spark: SparkSession, data_dir: str, day: date = QUARTER.last
) -> DataFrame:
    """Return the deals active on ``day``, with product name and repayment holiday status."""
    return loan_book(
        *read_tables(spark, data_dir, DEALS, HOLIDAYS, PRODUCTS), [day]
    ).drop("day")


def loan_portfolio_by_month(
    spark: SparkSession, data_dir: str, months: Period = BOOK_HISTORY
) -> DataFrame:
    """Aggregate the loan book by product at each month end."""
    return monthly_portfolio(
        *read_tables(spark, data_dir, DEALS, HOLIDAYS, PRODUCTS), months
    )


def loan_holiday_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deal and holiday versions on overlapping validity rather than equal start dates."""
    return join_overlapping_versions(*read_tables(spark, data_dir, DEALS, HOLIDAYS))


def loan_holiday_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise repayment holiday outcomes by start month and type."""
    return summarise_holiday_outcomes(read_table(spark, data_dir, HOLIDAYS))


def holiday_propensity(
    spark: SparkSession, data_dir: str, cut_off: date = date(2017, 7, 1)
) -> DataFrame:
    """Predict the holiday probability of deals from ``cut_off`` on, training on earlier deals."""
    return score_holiday_propensity(
        *read_tables(spark, data_dir, DEALS, HOLIDAYS), cut_off
    )
