"""Streaming jobs for postings. Results are independent of arrival order, batch size and restarts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, datediff, expr, struct, window
from pyspark.sql.streaming import StreamingQuery

from saldora.functions.accounts import signed_movement
from saldora.functions.money import money, total
from saldora.functions.periods import distinct_month_starts
from saldora.marts.dimensions import get_latest_accounts
from saldora.marts.postings import SIDES, legs, side_amount_expr
from saldora.marts.turnover import aggregate_daily_amounts, build_standard_turnover
from saldora.operators.temporal import collect_distinct_dates
from saldora.session import checkpoint, checkpoint_as_table, run_concurrently
from saldora.sources.warehouse import StagedChange, Warehouse, collect_partitions
from saldora.streaming.change_logs import stage_upserts
from saldora.streaming.runner import start_stream
from saldora.streaming.tables import (
    ARRIVAL_HOURS,
    DAILY_SUMS,
    DISTINCT_POSTINGS,
    POSITION_OPENINGS,
    POSITIONS,
)
from saldora.tables import ACCOUNTS, POSTING_VALUE_COLUMNS, RATES, SNAPSHOTS, TURNOVER

# A posting is late if it is loaded at least this many days after its booking date.
LATE_AFTER_DAYS = 2


def maintain_turnover(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the turnover mart, recomputing only the dates present in each batch.

    Sums in account currency are stored for all accounts, even for days with only debits or only
    credits so far. The mart's rouble amounts are always converted from the full daily sums, so the
    stream must be the only source of postings for the dates it covers.
    """

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        batch_sums = checkpoint(aggregate_daily_amounts(batch))
        affected_days = collect_distinct_dates(batch_sums, "on_date")
        daily_sums = checkpoint(
            warehouse.read(DAILY_SUMS, affected_days)
            .unionByName(batch_sums)
            .groupBy(*DAILY_SUMS.key)
            .agg(
                *(
                    money(f"sum({side}_amount)").alias(f"{side}_amount")
                    for side in SIDES
                )
            )
        )
        mart = build_standard_turnover(
            daily_sums,
            warehouse.read(ACCOUNTS),
            warehouse.read(RATES),
            distinct_month_starts(affected_days),
        )
        return run_concurrently(
            warehouse.spark,
            lambda: warehouse.stage_replace(DAILY_SUMS, daily_sums, affected_days),
            lambda: warehouse.stage_replace(TURNOVER, mart, affected_days),
        )

    return start_stream(
        warehouse,
        "turnover",
        postings.select(*POSTING_VALUE_COLUMNS),
        stage_batch,
        every,
    )


def maintain_positions(
    warehouse: Warehouse,
    postings: DataFrame,
    snapshot_day: date,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each account's running balance: its ``snapshot_day`` snapshot plus later postings.

    The balance is null if the account's current version has no known type. Each batch appends only
    the accounts it updates; use ``change_logs.read_current`` to read the current positions.
    """
    running_totals = (
        legs(postings.filter(col("oper_date") > snapshot_day))
        .groupBy("account_rk")
        .agg(
            expr("count(*) as legs"),
            expr("max(oper_date) as last_oper_date"),
            *(total(side_amount_expr(side)).alias(f"{side}_amount") for side in SIDES),
        )
    )

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        updated_totals = checkpoint(batch)
        _refresh_opening_balances(warehouse, snapshot_day)
        openings = warehouse.read(
            POSITION_OPENINGS, collect_partitions(updated_totals, POSITION_OPENINGS)
        )
        movement = signed_movement("debet_amount", "credit_amount")
        positions = updated_totals.join(openings, "account_rk", "left").withColumn(
            "balance", expr("coalesce(balance_out, 0)") + movement
        )
        return stage_upserts(warehouse, POSITIONS, positions)

    return start_stream(warehouse, "positions", running_totals, stage_batch, every)


def deduplicate_postings(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each distinct posting once, regardless of how late its duplicates arrive.

    The target table serves as deduplication state: each batch is compared with the partitions for
    its booking dates. The batch is materialized first so that the planner knows its size and, for
    a small batch, only needs to scan those partitions.
    """
    posting_struct = struct(*POSTING_VALUE_COLUMNS).alias("posting")

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        incoming = checkpoint_as_table(batch.distinct())
        existing = warehouse.read(
            DISTINCT_POSTINGS, collect_distinct_dates(incoming, "oper_date")
        )
        duplicates = existing.select(posting_struct).join(
            incoming.select(posting_struct), "posting", "left_semi"
        )
        new_postings = incoming.select(posting_struct).join(
            duplicates, "posting", "left_anti"
        )
        return [
            warehouse.stage_append(DISTINCT_POSTINGS, new_postings.select("posting.*"))
        ]

    return start_stream(
        warehouse,
        "distinct_postings",
        postings.select(*POSTING_VALUE_COLUMNS),
        stage_batch,
        every,
    )


def monitor_arrivals(
    warehouse: Warehouse, postings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track total, late and incomplete posting counts and the oldest booking date per load hour."""
    is_late = datediff("loaded_at", "oper_date") >= LATE_AFTER_DAYS
    is_incomplete = expr("credit_amount is null or debet_amount is null")
    hourly_metrics = (
        postings.groupBy(window("loaded_at", "1 hour"))
        .agg(
            expr("count(*) as postings"),
            count_if(is_late).alias("late_postings"),
            count_if(is_incomplete).alias("incomplete_postings"),
            expr("min(oper_date) as oldest_oper_date"),
        )
        .withColumn("hour_start", col("window.start"))
    )

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        return [warehouse.stage_upsert(ARRIVAL_HOURS, checkpoint(batch))]

    return start_stream(
        warehouse, "arrivals", ARRIVAL_HOURS.conform(hourly_metrics), stage_batch, every
    )


def _refresh_opening_balances(warehouse: Warehouse, snapshot_day: date) -> None:
    """Recompute each account's opening balance and type if the inputs have changed."""
    fingerprint = f"{snapshot_day} {warehouse.fingerprint(SNAPSHOTS, ACCOUNTS)}"
    if warehouse.progress(POSITION_OPENINGS.name) != fingerprint:
        account_types = get_latest_accounts(warehouse.read(ACCOUNTS), "char_type")
        openings = warehouse.read(SNAPSHOTS, [snapshot_day]).join(
            account_types, "account_rk", "full"
        )
        change = warehouse.stage_replace(POSITION_OPENINGS, openings)
        warehouse.publish(change, progress={POSITION_OPENINGS.name: fingerprint})
