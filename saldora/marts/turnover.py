"""Daily credit and debit turnover per account, in the account currency and in roubles.

Postings are aggregated before any join. Partial aggregation reduces a hot account to one row per
day within each task, and a period of any length takes a single pass.
"""

from datetime import date

from pyspark.sql import DataFrame

from saldora.functions.money import money, rate_or_one, to_roubles
from saldora.marts.dimensions import (
    get_effective_daily_rates,
    get_all_daily_rates,
    with_rates,
)
from saldora.marts.postings import SIDES, legs, side_amount_expr
from saldora.operators.temporal import (
    VALIDITY,
    join_versions_for_known_keys,
    with_validity,
)
from saldora.tables import MOVEMENTS, TURNOVER


def aggregate_daily_amounts(postings: DataFrame) -> DataFrame:
    """Sum ``credit_amount`` and ``debet_amount`` per day and account; null if a side has none."""
    return (
        legs(postings)
        .withColumnRenamed("oper_date", "on_date")
        .groupBy("on_date", "account_rk")
        .agg(
            *(
                money(f"sum({side_amount_expr(side)})").alias(f"{side}_amount")
                for side in SIDES
            )
        )
    )


def build_standard_turnover(
    daily_amounts: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    months: list[date],
    *,
    require_both_sides: bool = True,
    end_inclusive: bool = False,
) -> DataFrame:
    """Build the turnover mart from ``aggregate_daily_amounts`` rows that fall within ``months``.

    The standard rules require both a credit and a debit per account and day, and treat account and
    rate end dates as exclusive; the keyword arguments relax these rules. Unknown accounts are
    dropped, a missing rate defaults to 1, and overlapping versions each produce a row.
    """
    if require_both_sides:
        daily_amounts = daily_amounts.filter(
            "credit_amount is not null and debet_amount is not null"
        )
    versions = _get_account_currency_versions(accounts, end_inclusive)
    with_currency = join_versions_for_known_keys(
        daily_amounts, versions, "account_rk", "on_date", months
    )
    enriched = with_rates(
        with_currency, get_all_daily_rates(rates, months, end_inclusive=end_inclusive)
    )
    return _with_rouble_amounts(enriched).selectExpr(*TURNOVER.columns)


def build_all_movements(
    daily_amounts: DataFrame, accounts: DataFrame, rates: DataFrame, months: list[date]
) -> DataFrame:
    """Build turnover with exactly one row per known account and day that has a posting leg.

    Credit- or debit-only days are kept, end dates are inclusive, and overlapping versions resolve
    to the latest start date. The output includes the applied ``currency_rk`` and ``rate``.
    """
    versions = _get_account_currency_versions(accounts, end_inclusive=True)
    with_currency = join_versions_for_known_keys(
        daily_amounts, versions, "account_rk", "on_date", months, only_latest=True
    )
    return revalue_movements(with_currency, rates, months).selectExpr(
        *MOVEMENTS.columns
    )


def revalue_movements(
    movements: DataFrame, rates: DataFrame, months: list[date]
) -> DataFrame:
    """Set ``rate`` and the rouble amounts of rows that already have their ``currency_rk``."""
    return _with_rouble_amounts(
        with_rates(movements.drop("rate"), get_effective_daily_rates(rates, months))
    )


def _get_account_currency_versions(
    accounts: DataFrame, end_inclusive: bool
) -> DataFrame:
    versions = with_validity(accounts, end_inclusive=end_inclusive)
    return versions.selectExpr("account_rk", "currency_rk", *VALIDITY)


def _with_rouble_amounts(df: DataFrame) -> DataFrame:
    amounts = {f"{side}_amount": money(f"coalesce({side}_amount, 0)") for side in SIDES}
    return df.withColumns({**amounts, "rate": rate_or_one()}).withColumns(
        {f"{side}_amount_rub": to_roubles(f"{side}_amount") for side in SIDES}
    )
