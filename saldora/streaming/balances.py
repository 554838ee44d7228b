"""Correct daily opening balances from a stream of raw balances that may arrive out of order."""

from bisect import bisect_right
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, desc, expr, greatest, lag, last, lead
from pyspark.sql.streaming import StreamingQuery

from saldora.marts.daily_balances import deduplicate_daily_balances
from saldora.operators.temporal import collect_distinct_dates
from saldora.session import checkpoint, run_concurrently
from saldora.sources.warehouse import StagedChange, Warehouse, collect_partitions
from saldora.streaming.change_logs import get_latest_rows, stage_upserts
from saldora.streaming.runner import start_stream
from saldora.streaming.tables import CORRECTED_BALANCES, LAST_CLOSINGS

# Initial lookahead in days when searching for a late row's successor, and its growth factor.
FIRST_REACH, WIDENING = 4, 8


def maintain_corrected_openings(
    warehouse: Warehouse, balances: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per account and day, with the opening balance set to the previous closing.

    A late or conflicting row also updates the account's next day. Each stored row includes the
    previous closing balance, and each account's latest closing is stored in a separate table. An
    in-order row therefore reads no daily partitions, and a late row only those up to its successor.
    """

    def stage_batch(batch: DataFrame) -> list[StagedChange]:
        incoming = checkpoint(
            _with_last_stored_closing(
                warehouse, checkpoint(deduplicate_daily_balances(batch))
            )
        )
        recomputed = checkpoint(
            _recompute_openings(incoming, _read_adjacent_rows(warehouse, incoming))
        )
        revised = CORRECTED_BALANCES.conform(recomputed.filter("is_revised"))
        balance_change, closing_changes = run_concurrently(
            warehouse.spark,
            lambda: warehouse.stage_upsert(CORRECTED_BALANCES, revised),
            lambda: stage_upserts(
                warehouse, LAST_CLOSINGS, recomputed.filter("is_last")
            ),
        )
        return [balance_change, *closing_changes]

    return start_stream(warehouse, "corrected_openings", balances, stage_batch, every)


def _with_last_stored_closing(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Add a ``last_stored`` struct with each account's latest stored date and closing balance."""
    closing_log = warehouse.read(
        LAST_CLOSINGS, collect_partitions(incoming, LAST_CLOSINGS)
    )
    latest = get_latest_rows(
        closing_log.join(incoming, "account_rk", "left_semi"), LAST_CLOSINGS
    ).selectExpr(
        "account_rk",
        "(effective_date as day, account_out_sum as closing) as last_stored",
    )
    return incoming.join(latest, "account_rk", "left")


def _read_adjacent_rows(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Read stored rows that include at least the same-day row and successor of each late row."""
    late_rows = incoming.filter("effective_date <= last_stored.day").selectExpr(
        "account_rk as late_account",
        "effective_date as late_day",
        "last_stored.day as last_day",
    )
    late_days = collect_distinct_dates(late_rows, "late_day")
    if not late_days:
        return CORRECTED_BALANCES.empty(warehouse.spark)
    stored_days = map(date.fromisoformat, warehouse.partitions(CORRECTED_BALANCES))
    day_offsets = {
        day: (day - late_days[bisect_right(late_days, day) - 1]).days
        for day in stored_days
        if day >= late_days[0]
    }
    condition_prefix, lookahead = (
        "account_rk = late_account and datediff(effective_date, late_day)",
        FIRST_REACH,
    )
    while True:
        stored = warehouse.read(
            CORRECTED_BALANCES, [d for d in day_offsets if day_offsets[d] <= lookahead]
        )
        adjacent = checkpoint(
            stored.join(
                late_rows,
                expr(f"{condition_prefix} between 0 and {lookahead}"),
                "left_semi",
            )
        )
        with_successor = late_rows.filter("late_day < last_day")
        if with_successor.join(
            adjacent, expr(f"{condition_prefix} between 1 and {lookahead}"), "left_anti"
        ).isEmpty():
            return adjacent
        lookahead *= WIDENING


def _recompute_openings(incoming: DataFrame, adjacent: DataFrame) -> DataFrame:
    """Recompute openings for incoming and adjacent stored rows; flag changes in ``is_revised``."""
    key_columns = list(CORRECTED_BALANCES.key)
    asc_window = Window.partitionBy("account_rk").orderBy("effective_date")
    desc_window = Window.partitionBy("account_rk").orderBy(desc("effective_date"))
    stored_rows = adjacent.selectExpr(
        *key_columns,
        "(account_out_sum as closing, delivered_in_sum as opening) as stored_sums",
        "(previous_date as day, previous_out_sum as closing) as stored_previous",
    )
    new_rows = incoming.selectExpr(
        *key_columns,
        "(account_out_sum as closing, account_in_sum as opening) as new_sums",
        "last_stored",
    )
    # The previous row is the later of two candidates: the preceding row in this window, and the
    # predecessor recorded on the next stored row (or the account's last stored row if none follows).
    previous = greatest(
        lag(expr("(effective_date as day, sums.closing as closing)")).over(asc_window),
        coalesce(
            last("stored_previous", ignorenulls=True).over(desc_window), "last_stored"
        ),
    )
    is_unchanged = (
        "sums <=> stored_sums and (previous.day, previous.closing) <=> stored_previous"
    )
    return (
        stored_rows.join(new_rows, key_columns, "full")
        .withColumn("sums", greatest("stored_sums", "new_sums"))
        .withColumns(
            {
                "previous": previous,
                "is_last": lead("effective_date").over(asc_window).isNull(),
            }
        )
        .withColumn(
            "corrected", expr("coalesce(sums.opening != previous.closing, false)")
        )
        .selectExpr(
            *key_columns,
            "if(corrected, previous.closing, sums.opening) as account_in_sum",
            "sums.closing as account_out_sum",
            "corrected",
            "sums.opening as delivered_in_sum",
            "previous.day as previous_date",
            "previous.closing as previous_out_sum",
            f"not ({is_unchanged}) as is_revised",
            "is_last",
        )
    )
