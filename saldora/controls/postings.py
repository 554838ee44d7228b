"""Posting checks: mart reconciliation, double entry, duplicates, reversals and rate coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct, unix_date

from saldora.functions.accounts import is_rouble
from saldora.functions.money import money, total
from saldora.marts.dimensions import get_all_daily_rates
from saldora.marts.postings import SIDES, get_posting_months, legs, side_amount_expr
from saldora.operators.skew import repeat_rows
from saldora.operators.temporal import join_latest_valid_version, with_validity
from saldora.tables import POSTING_VALUE_COLUMNS


def reconcile_posting_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count the legs included in or excluded from the turnover mart, by day, side and reason.

    The exclusion reasons, in order of precedence, are ``unknown_account``, ``no_amount`` and
    ``one_sided`` (the account has amounts on only one side that day). Other legs are ``counted``.
    """
    agg_exprs, outcome_exprs = [], []
    for side, opposite_side in (SIDES, SIDES[::-1]):
        agg_exprs += [
            expr(f"count_if(side = '{side}') as {side}_legs"),
            expr(f"count({side_amount_expr(side)}) as {side}_valued"),
            expr(f"sum({side_amount_expr(side)}) as {side}_amount"),
        ]
        outcome_with_amount = f"if({opposite_side}_valued = 0, 'one_sided', 'counted')"
        outcome_exprs += [
            f"'{side}', 'unknown_account', if(known, 0, {side}_legs), {side}_amount",
            f"'{side}', 'no_amount', if(known, {side}_legs - {side}_valued, 0), null",
            f"'{side}', {outcome_with_amount}, if(known, {side}_valued, 0), {side}_amount",
        ]
    return (
        legs(postings)
        .groupBy("oper_date", "account_rk")
        .agg(*agg_exprs)
        .join(
            accounts.selectExpr("account_rk", "true as known").distinct(),
            "account_rk",
            "left",
        )
        .selectExpr(
            "oper_date",
            f"stack({len(outcome_exprs)}, {', '.join(outcome_exprs)}) as (side, fate, legs, amount)",
        )
        .filter("legs > 0")
        .groupBy("oper_date", "side", "fate")
        .agg(
            expr("sum(legs) as legs"),
            expr("count(*) as accounts"),
            total("amount").alias("amount"),
        )
    )


def check_double_entry(rouble_postings: DataFrame, tolerance_rub: int = 1) -> DataFrame:
    """Check that debits and credits balance in roubles for each posting date.

    The tolerance allows for rounding in foreign currency. A posting with a side that could not be
    converted counts as ``unchecked`` and is excluded from the sums.
    """
    return (
        rouble_postings.selectExpr(
            "*", "abs(credit_amount_rub - debet_amount_rub) as difference"
        )
        .groupBy("oper_date")
        .agg(
            expr("count(*) as postings"),
            expr("count_if(difference is null) as unchecked"),
            *(
                total(f"if(difference is null, 0, {side}_amount_rub)").alias(
                    f"{side}_rub"
                )
                for side in SIDES
            ),
            expr(f"count_if(difference > {tolerance_rub}) as unbalanced"),
            money("coalesce(max(difference), 0)").alias("largest_difference"),
        )
    )


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Find duplicate postings. A ``loads`` value above 1 suggests that a file was reloaded.

    This takes one shuffle. The set of load timestamps collected per posting is bounded by the
    number of file deliveries.
    """
    return (
        postings.groupBy(*POSTING_VALUE_COLUMNS)
        .agg(
            expr("count(*) as copies"),
            expr("bigint(size(collect_set(loaded_at))) as loads"),
            expr("min(loaded_at) as first_loaded_at"),
            expr("max(loaded_at) as last_loaded_at"),
        )
        .filter("copies > 1")
    )


def find_reversals(postings: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Find postings that exactly reverse another posting within the last ``lookback_days`` days.

    ``originals`` counts the matching postings and ``original_date`` is the latest of their dates.
    A posting and its reversal have the same two legs, so both directions are counted per day under
    one key and matched with a lookback window. This avoids a pairwise self-join.
    """
    credit, debit = (
        f"({side}_account_rk as account, {side}_amount as amount)" for side in SIDES
    )
    lookback_window = Window.partitionBy("low", "high").orderBy(unix_date("oper_date"))
    lookback_window = lookback_window.rangeBetween(-lookback_days, 0)
    directions = [
        struct(
            col(credit_leg).alias("credit"),
            col(debit_leg).alias("debet"),
            col(f"to_{credit_leg}").alias("copies"),
            expr(f"max(if(to_{debit_leg} > 0, oper_date, null))")
            .over(lookback_window)
            .alias("original_date"),
            F.sum(f"to_{debit_leg}").over(lookback_window).alias("originals"),
        )
        for credit_leg, debit_leg in (("low", "high"), ("high", "low"))
    ]
    transfers = (
        postings.filter("credit_account_rk != debet_account_rk")
        .filter("credit_amount > 0 and debet_amount > 0")
        .selectExpr(
            "oper_date",
            f"least({credit}, {debit}) as low",
            f"greatest({credit}, {debit}) as high",
            "credit_account_rk < debet_account_rk as credits_low",
        )
    )
    reversals = (
        transfers.groupBy("low", "high", "oper_date")
        .agg(
            expr("count_if(credits_low) as to_low"),
            expr("count_if(not credits_low) as to_high"),
        )
        .select("oper_date", array(*directions).alias("directions"))
        .select("oper_date", inline("directions"))
        .filter("copies > 0 and originals > 0")
        .selectExpr(
            "oper_date",
            *(f"{side}.account as {side}_account_rk" for side in SIDES),
            *(f"{side}.amount as {side}_amount" for side in SIDES),
            "original_date",
            "originals",
            "copies",
        )
    )
    return repeat_rows(reversals, "copies")


def find_rate_gaps(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Report foreign currency turnover that the mart converts at a rate of 1 or double-counts.

    Results are grouped by day and currency. The ``problem`` is a ``missing`` rate version, an
    ``overlap`` of several, or a ``null_rate``.
    """
    rate_coverage = (
        get_all_daily_rates(rates, get_posting_months(postings), day="oper_date")
        .groupBy("oper_date", "currency_rk")
        .agg(expr("count(*) as rate_versions"), expr("count(rate) as rates"))
    )
    daily_account_totals = (
        legs(postings)
        .groupBy("oper_date", "account_rk")
        .agg(expr("count(*) as legs"), expr("sum(amount) as amount"))
    )
    problem_expr = """case when rate_versions = 0 then 'missing'
                      when rate_versions > 1 then 'overlap'
                      when rates = 0 then 'null_rate' end"""
    account_versions = with_validity(accounts)
    return (
        join_latest_valid_version(
            daily_account_totals, account_versions, "account_rk", "oper_date", "inner"
        )
        .filter(~is_rouble())
        .groupBy("oper_date", "currency_rk")
        .agg(expr("sum(legs) as legs"), total("amount").alias("amount"))
        .join(rate_coverage, ["oper_date", "currency_rk"], "left")
        .fillna({"rate_versions": 0})
        .selectExpr(
            "oper_date",
            "currency_rk",
            f"{problem_expr} as problem",
            "rate_versions",
            "legs",
            "amount",
        )
        .filter("problem is not null")
    )
