"""Forecasts of daily debit posting counts per ledger account.

The daily count is modelled as the ledger's recent level multiplied by weekday and month-end
seasonal factors. The factors are estimated across all ledgers, and each ledger's own weekday
pattern is shrunk towards the global one according to how much data supports it.
"""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, weekday, when

from saldora.functions.periods import Period, explode_date_range
from saldora.marts.dimensions import get_latest_accounts
from saldora.session import checkpoint

# Half-life of the exponential decay weights used to estimate the level.
HALF_LIFE_DAYS = 14

# Posting count at which a ledger's own weekday pattern and the global one have equal weight.
WEEKDAY_PRIOR_WEIGHT = 30


def forecast_ledger_activity(
    postings: DataFrame, accounts: DataFrame, training: Period, horizon_days: int = 14
) -> DataFrame:
    """Return a daily ``forecast`` over the horizon for each ledger active during ``training``.

    ``actual_postings`` is the observed count for that day and does not affect the forecast.
    """
    full_period = Period(training.first, training.last + timedelta(days=horizon_days))
    daily_counts = checkpoint(
        postings.filter(full_period.contains("oper_date"))
        .groupBy(col("debet_account_rk").alias("account_rk"), "oper_date")
        .count()
        .join(get_latest_accounts(accounts, "ledger_account"), "account_rk")
        .groupBy("ledger_account", "oper_date")
        .agg(expr("sum(count) as actual_postings"))
    )
    history = daily_counts.filter(training.contains("oper_date"))
    daily_totals = dict(history.groupBy("oper_date").sum("actual_postings").collect())
    age_days = datediff(lit(training.last), "oper_date")
    ledger_window = "over (partition by ledger_account)"
    weekday_window = "over (partition by ledger_account, weekday(oper_date))"
    return (
        history.select("ledger_account")
        .distinct()
        .withColumn(
            "oper_date",
            explode_date_range(
                f"date'{full_period.first}'", f"date'{full_period.last}'"
            ),
        )
        .join(daily_counts, ["ledger_account", "oper_date"], "left")
        .fillna({"actual_postings": 0})
        .withColumns(
            {
                "common": _calendar_factor(daily_totals, training),
                "is_past": training.contains("oper_date").cast("int"),
                "recency": F.pow(0.5, age_days / HALF_LIFE_DAYS),
            }
        )
        .selectExpr(
            "*", "actual_postings * is_past as seen", "common * is_past as past_common"
        )
        .selectExpr(
            "*",
            f"past_common * sum(seen) {ledger_window} / sum(past_common) {ledger_window} as usual",
        )
        .selectExpr(
            "*",
            f"common * (sum(seen) {weekday_window} + {WEEKDAY_PRIOR_WEIGHT})"
            f" / (sum(usual) {weekday_window} + {WEEKDAY_PRIOR_WEIGHT}) as factor",
        )
        .selectExpr(
            "*",
            f"sum(recency * seen) {ledger_window} / sum(recency * factor * is_past) {ledger_window} as level",
        )
        .filter("is_past = 0")
        .selectExpr(
            "ledger_account",
            "oper_date",
            "actual_postings",
            "level * factor as forecast",
        )
    )


def _calendar_factor(daily_totals: dict[date, int], training: Period) -> Column:
    """Return the bank-wide seasonal factor for ``oper_date``, which is always positive."""

    def smoothed_mean(days: list[date]) -> float:
        return (sum(daily_totals.get(day, 0) for day in days) + 1) / max(len(days), 1)

    month_ends = [day for day in training.month_ends if day <= training.last]
    regular_days = [day for day in training.days if day not in month_ends]
    weekday_means = [
        smoothed_mean([d for d in regular_days if d.weekday() == n] or regular_days)
        for n in range(7)
    ]
    month_end_baselines = [weekday_means[day.weekday()] for day in month_ends]
    uplift = (
        smoothed_mean(month_ends) / fmean(month_end_baselines) if month_ends else 1.0
    )
    month_end_factor = when(expr("oper_date = last_day(oper_date)"), uplift).otherwise(
        1.0
    )
    return lit(weekday_means)[weekday("oper_date")] * month_end_factor
