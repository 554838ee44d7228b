"""Reports on account balances and currency positions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, unix_date

from saldora.functions.accounts import ACTIVE, is_rouble
from saldora.functions.money import money, to_roubles, total
from saldora.functions.periods import Period
from saldora.marts.balances import with_account_version
from saldora.marts.dimensions import forward_fill_rates
from saldora.marts.postings import legs
from saldora.operators.temporal import filter_valid_on, with_validity


def compute_open_currency_positions(
    balances: DataFrame, accounts: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Compute assets minus liabilities and unbooked revaluation per day and foreign currency.

    ``book_rub`` is the balance mart's book value at historical rates. ``revaluation_rub`` is the
    market value at the last known rate minus the book value, or null if no rate is available.
    """

    def sum_net_balance(balance_column: str) -> Column:
        return total(f"if(char_type = '{ACTIVE}', {balance_column}, -{balance_column})")

    return (
        with_account_version(balances, accounts, period)
        .filter(~is_rouble())
        .groupBy("on_date", "currency_rk")
        .agg(
            sum_net_balance("balance_out").alias("net_position"),
            sum_net_balance("balance_out_rub").alias("book_rub"),
        )
        .join(
            forward_fill_rates(rates, period.months), ["on_date", "currency_rk"], "left"
        )
        .withColumn("market_rub", to_roubles("net_position"))
        .withColumn("revaluation_rub", money("market_rub - book_rub"))
        .drop("market_rub")
    )


def find_negative_balance_periods(balances: DataFrame) -> DataFrame:
    """Find each account's periods of consecutive days with a negative balance.

    Each period includes its minimum balance and the first date on which it occurred.
    """
    row_number = F.row_number().over(
        Window.partitionBy("account_rk").orderBy("on_date")
    )
    return (
        balances.filter("balance_out < 0")
        .withColumn("spell", unix_date("on_date") - row_number)
        .groupBy("account_rk", "spell")
        .agg(
            expr("min(on_date) as from_date"),
            expr("max(on_date) as to_date"),
            expr("int(count(*)) as day_count"),
            expr("min(balance_out) as lowest_balance"),
            expr("min(struct(balance_out, on_date)).on_date as lowest_date"),
        )
        .drop("spell")
    )


def find_dormant_accounts(
    accounts: DataFrame,
    postings: DataFrame,
    snapshots: DataFrame,
    as_of_date: date,
    min_idle_days: int = 30,
) -> DataFrame:
    """Find accounts open on ``as_of_date`` with no postings in the ``min_idle_days`` ending then.

    Each row includes the account's last posting date, if any, and its latest snapshot balance.
    """
    last_postings = (
        legs(postings.filter(col("oper_date") <= as_of_date))
        .groupBy("account_rk")
        .agg(expr("max(oper_date) as last_posting_date"))
    )
    last_balances = (
        snapshots.filter(col("on_date") <= as_of_date)
        .groupBy("account_rk")
        .agg(expr("max_by(balance_out, on_date) as balance_out"))
    )
    return (
        filter_valid_on(with_validity(accounts), as_of_date)
        .select("account_rk")
        .distinct()
        .join(last_postings, "account_rk", "left")
        .withColumn("idle_days", datediff(lit(as_of_date), "last_posting_date"))
        .filter(f"idle_days is null or idle_days >= {min_idle_days}")
        .join(last_balances, "account_rk", "left")
    )
