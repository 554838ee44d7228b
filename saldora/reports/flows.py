"""Reports on account turnover and money flows between ledgers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    trunc,
    unix_date,
)

from saldora.functions.money import money, total
from saldora.marts.dimensions import get_latest_accounts
from saldora.session import checkpoint

UNKNOWN_LEDGER = "-1"


def build_ledger_correspondence(rouble_postings: DataFrame) -> DataFrame:
    """Aggregate monthly rouble amounts for each pair of debit and credit ledgers.

    ``net_rub`` subtracts the flow in the opposite direction.
    """
    ledger_columns = ("debet_ledger", "credit_ledger")
    pair_window = Window.partitionBy(
        "month_start", least(*ledger_columns), greatest(*ledger_columns)
    )
    return (
        rouble_postings.fillna(UNKNOWN_LEDGER, subset=ledger_columns)
        .groupBy(trunc("oper_date", "month").alias("month_start"), *ledger_columns)
        .agg(
            expr("count(*) as postings"), total("debet_amount_rub").alias("amount_rub")
        )
        .withColumn(
            "returned", F.sum("amount_rub").over(pair_window) - col("amount_rub")
        )
        .withColumn(
            "net_rub",
            money("if(debet_ledger = credit_ledger, 0, amount_rub - returned)"),
        )
        .drop("returned")
    )


def rank_top_accounts(
    movements: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top accounts by rouble turnover per month and ledger, with their turnover share.

    Totals are aggregated separately so that the ranking is the only window. Spark can then limit
    each group to ``top_n`` rows per task before the shuffle, regardless of ledger size.
    """
    group_keys = ["month_start", "ledger_account"]
    monthly_turnover = checkpoint(
        movements.groupBy("account_rk", trunc("on_date", "month").alias("month_start"))
        .agg(total("debet_amount_rub + credit_amount_rub").alias("turnover_rub"))
        .filter("turnover_rub > 0")
        .join(get_latest_accounts(accounts, "ledger_account"), "account_rk")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("turnover_rub"), "account_rk"
    )
    return (
        monthly_turnover.withColumn("rank_no", row_number().over(rank_window))
        .filter(f"rank_no <= {top_n}")
        .join(
            monthly_turnover.groupBy(*group_keys).agg(
                expr("sum(turnover_rub) as ledger_rub")
            ),
            group_keys,
        )
        .selectExpr(
            *group_keys,
            "rank_no",
            "account_rk",
            "turnover_rub",
            "double(turnover_rub) / double(ledger_rub) as turnover_share",
        )
    )


def detect_outflow_spikes(
    postings: DataFrame,
    lookback_days: int = 28,
    min_active_days: int = 5,
    spike_factor: int = 5,
) -> DataFrame:
    """Find days when account outflow exceeds ``spike_factor`` times its recent active-day mean."""
    lookback_window = Window.partitionBy("account_rk").orderBy(unix_date("oper_date"))
    lookback_window = lookback_window.rangeBetween(-lookback_days, -1)
    return (
        postings.filter("debet_amount > 0")
        .groupBy(col("debet_account_rk").alias("account_rk"), "oper_date")
        .agg(total("debet_amount").alias("debet_amount"))
        .withColumns(
            {
                "prior_days": count("*").over(lookback_window),
                "prior_amount": F.sum("debet_amount").over(lookback_window),
            }
        )
        .withColumn("prior_amount", money("prior_amount"))
        .filter(f"prior_days >= {min_active_days}")
        .filter(f"debet_amount * int(prior_days) > {spike_factor} * prior_amount")
    )
