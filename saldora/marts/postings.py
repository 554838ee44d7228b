"""Credit and debit legs of postings. Money moves from the debit account to the credit account."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from saldora.functions.accounts import is_rouble, extract_ledger_account
from saldora.functions.money import to_roubles
from saldora.functions.periods import distinct_month_starts
from saldora.marts.dimensions import forward_fill_rates, with_rates
from saldora.operators.skew import KeyCounts, KeySalting
from saldora.operators.temporal import (
    VALIDITY,
    VersionLookup,
    collect_distinct_dates,
    with_validity_until_next_start,
)
from saldora.tables import POSTING_VALUE_COLUMNS

SIDES = ("credit", "debet")


def legs(postings: DataFrame) -> DataFrame:
    """Split each posting into two legs: ``side``, ``account_rk``, ``amount``, ``counterparty_rk``."""
    return postings.selectExpr(
        "*", "explode(array(true, false)) as is_credit"
    ).selectExpr(
        "oper_date",
        "if(is_credit, 'credit', 'debet') as side",
        "if(is_credit, credit_account_rk, debet_account_rk) as account_rk",
        "if(is_credit, debet_account_rk, credit_account_rk) as counterparty_rk",
        "if(is_credit, credit_amount, debet_amount) as amount",
    )


def side_amount_expr(side: str) -> str:
    """Return a SQL expression for a leg's amount if it is on ``side``, and null otherwise."""
    return f"if(side = '{side}', amount, null)"


def get_posting_months(postings: DataFrame) -> list[date]:
    """Return the months that have postings, scanning only the date column."""
    return distinct_month_starts(collect_distinct_dates(postings, "oper_date"))


def get_months_and_salting(
    postings: DataFrame, sides: Sequence[str] = SIDES
) -> tuple[list[date], KeySalting]:
    """Compute the posting months and salting for hot accounts on ``sides`` in one narrow scan."""
    account_key = explode(array(*(f"{side}_account_rk" for side in sides))).alias(
        "account_rk"
    )
    counts, posting_dates = KeyCounts.measure_along_with(
        postings.select(account_key, "oper_date"),
        ["account_rk"],
        "collect_set(oper_date)",
    )
    return distinct_month_starts(posting_dates), counts.lanes()


def in_roubles(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    sides: Sequence[str] = SIDES,
) -> DataFrame:
    """Return all postings with ``<side>_ledger`` and ``<side>_amount_rub`` for each of ``sides``.

    Uses the last known account version and rate as of the posting date, ignoring their end dates.
    Unlike the turnover mart, there is no default rate: amounts that cannot be converted are null.
    """
    months, salting = get_months_and_salting(postings, sides)
    versions = with_validity_until_next_start(accounts, "account_rk").select(
        "account_rk",
        extract_ledger_account().alias("ledger"),
        "currency_rk",
        is_rouble().alias("rouble"),
        *VALIDITY,
    )
    lookup = VersionLookup(versions, "account_rk", months, salting)
    daily_rates = forward_fill_rates(rates, months, "oper_date")
    for side in sides:
        side_rates = daily_rates.toDF(
            f"{side}_currency_rk", "oper_date", f"{side}_rate"
        )
        postings = lookup.join(
            postings, f"{side}_account_rk", "oper_date", prefix=f"{side}_"
        )
        postings = with_rates(postings, side_rates)
    return postings.select(
        *POSTING_VALUE_COLUMNS,
        *(f"{side}_ledger" for side in sides),
        *(
            to_roubles(f"{side}_amount", f"if({side}_rouble, 1, {side}_rate)").alias(
                f"{side}_amount_rub"
            )
            for side in sides
        ),
    )
