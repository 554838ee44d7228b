"""Repayment holiday outcomes and overlaps with deal versions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from saldora.functions.periods import distinct_month_starts
from saldora.loans.book import EFFECTIVE_DATES
from saldora.marts.loan_holidays import DEAL_VERSION_KEY
from saldora.operators.merge import get_max_row_per_key
from saldora.operators.skew import KeySalting
from saldora.operators.temporal import (
    VALIDITY,
    VersionLookup,
    collect_distinct_dates,
    with_validity,
)

# Sentinel end date that the loan systems use for open-ended versions.
OPEN_END = date(2999, 12, 31)

DEAL_COLUMNS = ("deal_sum", "product_rk")
HOLIDAY_COLUMNS = (
    "loan_holiday_type_cd",
    "loan_holiday_start_date",
    "loan_holiday_finish_date",
)


def join_overlapping_versions(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Join distinct deal and holiday versions on deal key and overlapping validity.

    Two spans overlap if and only if one starts within the other. The join therefore reduces to two
    point-in-time lookups, which avoids comparing a deal's versions with all of its holidays.
    """
    version_keys = deals.select(*DEAL_VERSION_KEY).union(
        holidays.select(*DEAL_VERSION_KEY)
    )
    months = distinct_month_starts(
        collect_distinct_dates(version_keys, "effective_from_date")
    )
    salting = KeySalting.measure(version_keys, ["deal_rk"])

    def join_as_of_start(
        spans: DataFrame, start_column: str, versions: DataFrame
    ) -> DataFrame:
        lookup = VersionLookup(versions, "deal_rk", months, salting)
        return lookup.join(spans.drop(*VALIDITY), "deal_rk", start_column, how="inner")

    deals_with_holidays = salting.join(
        deals, holidays.select("deal_rk").distinct(), ["deal_rk"], "left_semi"
    )
    deal_spans = _spans(deals_with_holidays, "deal", DEAL_COLUMNS)
    holiday_spans = _spans(holidays, "holiday", HOLIDAY_COLUMNS)
    overlaps = join_as_of_start(holiday_spans, "holiday_from", deal_spans).unionByName(
        join_as_of_start(deal_spans, "deal_from", holiday_spans).filter(
            "deal_from > holiday_from"
        )
    )
    return overlaps.selectExpr(
        "deal_rk",
        "greatest(deal_from, holiday_from) as from_date",
        "least(deal_to, holiday_to) as to_date",
        *DEAL_COLUMNS,
        *HOLIDAY_COLUMNS,
        "deal_from = holiday_from as same_start",
    )


def summarise_holiday_outcomes(holidays: DataFrame) -> DataFrame:
    """Aggregate holiday outcomes by start month and type, using each holiday's latest version."""
    holiday_key = ["deal_rk", "loan_holiday_start_date"]
    versions = (
        holidays.dropna(subset=holiday_key)
        .groupBy(*holiday_key, "effective_from_date")
        .agg(
            expr("max(loan_holiday_type_cd) as loan_holiday_type_cd"),
            expr("max(loan_holiday_fact_finish_date) as finish"),
            expr("max(loan_holiday_last_possible_date) as last_possible"),
            expr("any(loan_holiday_finish_flg) as by_borrower"),
        )
    )
    return (
        get_max_row_per_key(versions, holiday_key, ["effective_from_date"])
        .withColumn("start_month", trunc("loan_holiday_start_date", "month"))
        .groupBy("start_month", "loan_holiday_type_cd")
        .agg(
            expr("count(*) as holidays"),
            expr("count_if(finish is null) as still_open"),
            expr("count_if(by_borrower) as ended_by_borrower"),
            expr("count_if(finish > last_possible) as past_limit"),
            expr("avg(datediff(finish, loan_holiday_start_date)) as mean_days"),
        )
    )


def _spans(versions: DataFrame, prefix: str, columns: tuple[str, ...]) -> DataFrame:
    return (
        with_validity(versions.distinct(), *EFFECTIVE_DATES, open_end=OPEN_END)
        .filter("valid_from <= valid_to")
        .selectExpr(
            "deal_rk",
            *columns,
            *VALIDITY,
            f"valid_from as {prefix}_from",
            f"valid_to as {prefix}_to",
        )
    )
