"""Views of the account, rate and ledger dimensions that marts and reports join to."""

from datetime import date

from pyspark.sql import DataFrame

from saldora.functions.accounts import extract_ledger_account
from saldora.operators.merge import get_max_row_per_key
from saldora.operators.skew import broadcast_or_salted_join
from saldora.operators.temporal import (
    explode_by_day,
    with_validity_until_next_start,
    with_validity,
)


def get_all_daily_rates(
    rates: DataFrame,
    months: list[date],
    *,
    end_inclusive: bool = False,
    day: str = "on_date"
) -> DataFrame:
    """Return ``currency_rk``, ``day`` and ``rate`` for each version and valid day in ``months``.

    Most rate versions end on the day the next one starts, so the end is exclusive by default.
    """
    daily_rates = explode_by_day(
        with_validity(rates, end_inclusive=end_inclusive), months, day
    )
    return daily_rates.selectExpr("currency_rk", day, "reduced_cource as rate")


def get_effective_daily_rates(rates: DataFrame, months: list[date]) -> DataFrame:
    """Return the latest-starting valid ``rate`` per currency and ``on_date`` (end inclusive)."""
    daily_rates = explode_by_day(with_validity(rates), months, "on_date")
    daily_rates = daily_rates.selectExpr(
        "currency_rk", "on_date", "valid_from", "reduced_cource as rate"
    )
    return get_max_row_per_key(
        daily_rates, ["currency_rk", "on_date"], ["valid_from"]
    ).drop("valid_from")


def forward_fill_rates(
    rates: DataFrame, months: list[date], day: str = "on_date"
) -> DataFrame:
    """Return the last known non-null ``rate`` per currency and day, regardless of its age."""
    versions = with_validity_until_next_start(
        rates.filter("reduced_cource is not null"), "currency_rk"
    )
    return explode_by_day(versions, months, day).selectExpr(
        "currency_rk", day, "reduced_cource as rate"
    )


def with_rates(facts: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Left join ``daily_rates`` using its first two columns, currency and day, as the join key.

    Most facts are in roubles, so a plain shuffle join would send a whole day to one task.
    """
    return broadcast_or_salted_join(
        facts, daily_rates, daily_rates.columns[:2], "left", by=facts.columns
    )


def get_latest_accounts(accounts: DataFrame, *attributes: str) -> DataFrame:
    """Return each account's latest ``attributes``, which may include ``ledger_account``."""
    versions = accounts.withColumn("ledger_account", extract_ledger_account())
    versions = versions.select("account_rk", "data_actual_date", *attributes)
    return get_max_row_per_key(versions, ["account_rk"], ["data_actual_date"]).drop(
        "data_actual_date"
    )


def get_latest_ledgers(ledgers: DataFrame, *attributes: str) -> DataFrame:
    """Return each ``ledger_account`` as a string, with its latest ``attributes`` by start date."""
    versions = ledgers.selectExpr(
        "string(ledger_account) as ledger_account", "start_date", *attributes
    )
    return get_max_row_per_key(versions, ["ledger_account"], ["start_date"]).drop(
        "start_date"
    )
