"""Reduce padding by splitting pieces across gaps that whole pieces cannot fill.

Many copies of a 600-token document leave 424 of every 1,024 tokens empty under any packing plan.
In that case the least-filled sequences are eliminated. Their contents are concatenated along one
axis, as are the gaps in the remaining sequences, and each piece is split across the gaps it
overlaps. This is arithmetic on a piece's offset, so it needs no shuffle. Offsets are measured in
the plan's units.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, when

from saldora.llm.cutting_stock import Pattern
from saldora.llm.frames import literal_structs

# (pattern, count) pairs in sequence order.
Plan = Sequence[tuple[Pattern, int]]

# A run of sequences starting at `first`. Each supplies or receives `width` units of [low, high).
RUN_SCHEMA = "first bigint, width bigint, low bigint, high bigint"


def count_sequences_to_keep(
    plan: Plan, capacity: int, max_padding: float, num_full: int
) -> int:
    """Count the planned sequences that ``max_padding`` allows, keeping enough to hold all pieces.

    The ``num_full`` full sequences outside the plan count towards the padding ratio's denominator.
    """
    num_planned = sum(repeats for _, repeats in plan)
    used_units = num_full * capacity + sum(
        sum(pattern) * repeats for pattern, repeats in plan
    )
    if used_units >= (1 - max_padding) * (num_full + num_planned) * capacity:
        return num_planned
    return (
        max(int(used_units / (1 - max_padding)) // capacity, -(-used_units // capacity))
        - num_full
    )


def fill_gaps(
    pieces_df: DataFrame, plan: Plan, num_kept: int, capacity: int, unit_size: int
) -> DataFrame:
    """Move pieces from later sequences into the gaps of the first ``num_kept`` sequences.

    The plan must list the fullest sequences first. The widest gaps are used to limit splitting.
    """
    source_runs, gap_runs = (
        literal_structs(runs, RUN_SCHEMA)
        for runs in _find_moves_and_gaps(plan, num_kept, capacity)
    )
    should_move = col("sequence_id") >= num_kept
    source_run = F.filter(source_runs, lambda run: run["first"] <= col("sequence_id"))[
        0
    ]
    overlapping_runs = F.filter(
        gap_runs, lambda run: (run["low"] < col("high")) & (run["high"] > col("low"))
    )
    first_gap = "(greatest(low, run.low) - run.low) div run.width"
    last_gap = "(least(high, run.high) - run.low - 1) div run.width"
    fragments_df = (
        pieces_df.withColumn("run", when(should_move, source_run))
        .withColumn(
            "low", expr("run.low + (sequence_id - run.first) * run.width + offset")
        )
        .withColumn("high", expr("low + units"))
        .withColumn("run", explode_outer(when(should_move, overlapping_runs)))
        .withColumn("gap", expr(f"explode_outer(sequence({first_gap}, {last_gap}))"))
        .withColumn("ahead", expr("run.low + gap * run.width - low"))
        .withColumn("skipped", expr(f"greatest(ahead, 0) * {unit_size}"))
        .withColumn(
            "taken",
            expr(f"least((ahead + run.width) * {unit_size}, row.length) - skipped"),
        )
    )
    updates = {
        "row": col("row")
        .withField("start", expr("row.start + skipped"))
        .withField("length", col("taken"))
        .withField(
            "ids", expr("substring(row.ids, int(4 * skipped + 1), int(4 * taken))")
        ),
        "sequence_id": expr("run.first + gap"),
        "offset": expr(f"{capacity} - run.width - least(ahead, 0)"),
    }
    return fragments_df.select(
        *(
            when(should_move, value).otherwise(col(name)).alias(name)
            for name, value in updates.items()
        )
    )


def _find_moves_and_gaps(
    plan: Plan, num_kept: int, capacity: int
) -> tuple[list[tuple], list[tuple]]:
    """Scan the plan in reverse and return the runs to move and enough gap runs to hold them."""
    source_runs = []
    gap_runs = []
    moved_units = 0
    gap_units = 0
    end = sum(repeats for _, repeats in plan)
    for pattern, repeats in reversed(plan):
        width, start = sum(pattern), end - repeats
        num_removed = min(max(end - num_kept, 0), repeats)
        if num_removed:
            source_runs.append(
                (
                    end - num_removed,
                    width,
                    moved_units,
                    moved_units + num_removed * width,
                )
            )
            moved_units += num_removed * width
        if num_removed < repeats and gap_units < moved_units:
            free_units = (repeats - num_removed) * (capacity - width)
            gap_runs.append(
                (start, capacity - width, gap_units, gap_units + free_units)
            )
            gap_units += free_units
        end = start
    return source_runs, gap_runs
