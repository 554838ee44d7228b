"""Approximate aggregations using mergeable sketches, which shuffle a few KB per task, not rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, lit, percentile_approx

from saldora.marts.postings import legs, get_months_and_salting
from saldora.operators.skew import lookup_join
from saldora.operators.temporal import (
    VALIDITY,
    VersionLookup,
    with_validity_until_next_start,
)
from saldora.session import checkpoint

# 2 ** 14 registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Number of intermediate groups in the two-stage merge of per-task top-k sketches.
MERGE_GROUPS = 256


def estimate_active_accounts(postings: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct active accounts for each posting date.

    One HyperLogLog sketch is built per day; the 30-day estimate is a union of the daily sketches.
    """
    return (
        legs(postings)
        .groupBy(col("oper_date").alias("day"))
        .agg(hll_sketch_agg("account_rk", DISTINCT_SKETCH_BITS).alias("sketch"))
        .selectExpr("*", "explode(sequence(day, date_add(day, 29))) as oper_date")
        .groupBy("oper_date")
        .agg(
            expr(
                "max(if(day = oper_date, hll_sketch_estimate(sketch), null)) as accounts_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) as accounts_30_days"),
        )
        .filter("accounts_day is not null")
    )


def estimate_amount_quantiles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 debit amounts per month and debit account currency.

    Spark's sketch stores floating-point values, which cannot represent every amount exactly, so a
    second pass maps each estimate back to the corresponding exact amount.
    """
    history = with_validity_until_next_start(accounts, "account_rk")
    versions = history.select("account_rk", "currency_rk", *VALIDITY)
    lookup = VersionLookup(
        versions, "account_rk", *get_months_and_salting(postings, ["debet"])
    )
    postings_with_amount = postings.dropna(subset="debet_amount")
    amounts = checkpoint(
        lookup.join(
            postings_with_amount, "debet_account_rk", "oper_date", how="inner"
        ).selectExpr(
            "trunc(oper_date, 'month') as month_start",
            "currency_rk",
            "debet_amount",
            "double(debet_amount) as size",
        )
    )
    group_keys = ["month_start", "currency_rk"]
    estimates = amounts.groupBy(*group_keys).agg(
        expr("count(*) as postings"),
        percentile_approx("size", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "sizes"
        ),
    )
    return (
        lookup_join(amounts, estimates, group_keys)
        .filter("array_contains(sizes, size)")
        .groupBy(*group_keys, "postings")
        .agg(
            *(
                expr(f"min(if(size = sizes[{index}], debet_amount, null)) as {name}")
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def find_heavy_hitter_accounts(
    postings: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return all accounts with at least ``min_share`` of the posting legs, with estimated counts.

    The sketch never underestimates, and overestimates by less than ``0.3 * min_share`` of the total
    leg count. Accounts slightly below the threshold may therefore appear as false positives.
    """
    max_items_tracked = math.ceil(10 / min_share)
    merged_sketch = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        legs(postings)
        .selectExpr(
            "account_rk", f"pmod(spark_partition_id(), {MERGE_GROUPS}) as merge_group"
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(account_rk, {max_items_tracked}) as sketch"),
            expr("count(*) as legs"),
        )
        # Group by a constant so empty input yields no groups; Spark cannot combine zero sketches.
        .groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate({merged_sketch}, {max_items_tracked}) as frequent"
            ),
            expr("sum(legs) as all_legs"),
        )
        .selectExpr("all_legs", "inline(frequent)")
        .filter(f"count >= floor(all_legs * {min_share}d)")
        .selectExpr("item as account_rk", "count as legs")
    )
