"""Point-in-time snapshots of the loan book."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from saldora.functions.money import total
from saldora.functions.periods import Period
from saldora.operators.merge import get_max_row_per_key
from saldora.operators.skew import SALT_COLUMN, KeySalting
from saldora.operators.temporal import explode_on_dates, with_validity

EFFECTIVE_DATES = ("effective_from_date", "effective_to_date")

# Deal output columns, also the sort order for deduplication: the greatest valid version is kept.
DEAL_TERMS = (
    "effective_from_date",
    "deal_sum",
    "product_rk",
    "department_rk",
    "client_rk",
)


def loan_book(
    deals: DataFrame, holidays: DataFrame, products: DataFrame, days: list[date]
) -> DataFrame:
    """Return one row per ``day`` and active deal, with its product name and ``on_holiday`` flag."""

    def get_valid_versions(versions: DataFrame, key: str) -> DataFrame:
        return explode_on_dates(
            with_validity(versions.dropna(subset=key), *EFFECTIVE_DATES), days, "day"
        )

    def get_latest_versions(
        versions: DataFrame, key: str, order_by: tuple[str, ...]
    ) -> DataFrame:
        candidates = get_valid_versions(versions, key).select(key, "day", *order_by)
        return get_max_row_per_key(candidates, [key, "day"], order_by)

    active_holidays = (
        get_valid_versions(holidays, "deal_rk")
        .filter(
            "day between loan_holiday_start_date"
            " and coalesce(loan_holiday_fact_finish_date, loan_holiday_finish_date, day)"
        )
        .selectExpr("deal_rk", "day", "true as paused")
        .distinct()
    )
    product_names = get_latest_versions(
        products, "product_rk", ("effective_from_date", "product_name")
    )
    book = get_latest_versions(deals, "deal_rk", DEAL_TERMS).join(
        active_holidays, ["deal_rk", "day"], "left"
    )
    salting = KeySalting.measure(deals, ["product_rk"])
    product_names = salting.replicate(
        product_names.drop("effective_from_date"), ["product_rk"]
    )
    return (
        salting.scatter(book, ["product_rk"], by=["deal_rk"])
        .join(product_names, ["product_rk", "day", SALT_COLUMN], "left")
        .selectExpr(
            "day",
            "deal_rk",
            *DEAL_TERMS,
            "product_name",
            "paused is not null as on_holiday"
        )
    )


def monthly_portfolio(
    deals: DataFrame, holidays: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Aggregate the book by product at each month end in ``period``, with on-holiday subtotals."""
    return (
        loan_book(deals, holidays, products, period.month_ends)
        .groupBy(col("day").alias("month_end"), "product_rk", "product_name")
        .agg(
            expr("count(*) as deals"),
            expr("count(distinct client_rk) as client_count"),
            total("deal_sum").alias("total_sum"),
            expr("count_if(on_holiday) as holiday_deals"),
            total("if(on_holiday, deal_sum, 0)").alias("holiday_sum"),
        )
    )
