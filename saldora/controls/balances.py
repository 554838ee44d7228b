"""Reconciliation and continuity checks for source balances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, last, lit

from saldora.functions.accounts import signed_movement
from saldora.functions.money import money
from saldora.marts.postings import SIDES
from saldora.marts.turnover import aggregate_daily_amounts
from saldora.operators.merge import union_all
from saldora.operators.ordering import ascending, with_adjacent_values
from saldora.operators.skew import KeyCounts


def reconcile_snapshots(
    snapshots: DataFrame, postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Reconcile each snapshot against the account's previous snapshot plus the postings in between.

    Snapshots, daily totals and account version starts are unioned into one timeline per account, so
    the movement between two snapshots is a difference of running totals. The status is ``ok``,
    ``break``, or ``unchecked`` if a balance or the account type is unknown.
    """
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    timeline = union_all(
        [
            snapshots.selectExpr(
                "account_rk", "on_date", "balance_out", "true as is_snapshot"
            ),
            aggregate_daily_amounts(postings),
            accounts.selectExpr(
                "account_rk", "data_actual_date as on_date", "char_type"
            ),
        ]
    )
    return (
        timeline.withColumns(
            {
                "char_type": last("char_type", ignorenulls=True).over(account_window),
                **{
                    side: coalesce(F.sum(f"{side}_amount").over(account_window), lit(0))
                    for side in SIDES
                },
            }
        )
        .filter("is_snapshot")
        .withColumns(
            {
                "previous_date": lag("on_date").over(account_window),
                "previous_balance": lag("balance_out").over(account_window),
                **{side: col(side) - lag(side).over(account_window) for side in SIDES},
            }
        )
        .filter("previous_date is not null")
        .withColumn(
            "expected", col("previous_balance") + signed_movement("debet", "credit")
        )
        .select(
            "on_date",
            "account_rk",
            "previous_date",
            money("expected").alias("expected_balance"),
            money("balance_out - expected").alias("difference"),
        )
        .selectExpr(
            "*",
            """case when difference is null then 'unchecked'
                    when difference = 0 then 'ok' else 'break' end as status""",
        )
    )


def find_opening_balance_breaks(raw_balances: DataFrame) -> DataFrame:
    """Find distinct rows whose opening balance differs from the account's previous closing balance.

    ``cause`` classifies the date gap between the two rows as ``repeated_day``, ``next_day`` or
    ``missing_days``.
    """
    distinct_balances = raw_balances.dropna(
        subset=["account_rk", "effective_date"]
    ).distinct()
    sort_order = ascending(["effective_date", "account_out_sum", "account_in_sum"])
    lag_columns = {
        "previous_date": "effective_date",
        "previous_out_sum": "account_out_sum",
    }
    key_counts = KeyCounts.measure(raw_balances, ["account_rk"])
    return (
        with_adjacent_values(
            distinct_balances,
            "account_rk",
            sort_order,
            -1,
            lag_columns,
            counts=key_counts,
        )
        .filter("account_in_sum != previous_out_sum")
        .select(
            "account_rk",
            "effective_date",
            "account_in_sum",
            *lag_columns,
            money("account_in_sum - previous_out_sum").alias("difference"),
            expr("""case datediff(effective_date, previous_date)
                       when 0 then 'repeated_day' when 1 then 'next_day' else 'missing_days'
                   end as cause"""),
        )
    )


def find_currency_code_gaps(
    accounts: DataFrame, raw_balances: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Find account currency codes with no name or multiple matches in the currency dictionary.

    ``problem`` is ``lost_zeros`` if the code only matches after zero-padding, otherwise
    ``missing``, ``several_versions`` or ``unnamed``. ``account_rows`` and ``balance_rows`` measure
    the impact on the daily balance mart.
    """
    currency_stats = currencies.groupBy("currency_cd").agg(
        expr("count(*) as versions"), expr("count(currency_name) as names")
    )
    known_codes = currency_stats.selectExpr(
        "currency_cd as padded", "true as padded_is_known"
    )
    problem_expr = """case when versions is null then if(padded_is_known, 'lost_zeros', 'missing')
                      when versions > 1 then 'several_versions'
                      when names = 0 then 'unnamed' end as problem"""
    return (
        accounts.groupBy("account_rk", "currency_cd")
        .agg(expr("count(*) as copies"))
        .join(raw_balances.groupBy("account_rk").count(), "account_rk", "left")
        .groupBy("currency_cd")
        .agg(
            expr("sum(copies) as account_rows"),
            expr("coalesce(sum(copies * count), 0) as balance_rows"),
        )
        .join(currency_stats, "currency_cd", "left")
        .selectExpr(
            "*",
            "if(length(currency_cd) < 3, lpad(currency_cd, 3, '0'), null) as padded",
        )
        .join(known_codes, "padded", "left")
        .selectExpr("currency_cd", problem_expr, "account_rows", "balance_rows")
        .filter("problem is not null")
    )
