"""Sharding by best-fit-decreasing bin packing.

Rows form indivisible groups. In descending size order, each group goes to the shard with the least
free space that still fits it. Groups of equal size are interchangeable, so the packing is planned
on a size histogram, and Spark then maps each group to its planned shard by rank.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit, xxhash64

from saldora.llm.balanced_tree import BalancedTree
from saldora.llm.batches import counts_to_offsets, map_batches
from saldora.llm.frames import carried, column, rank_within
from saldora.operators.skew import salted_join
from saldora.session import checkpoint_as_table

# Group sizes are rounded up to this many significant bits. This wastes at most 0.05% of a shard and
# keeps the histogram under 2,048 entries per power of two, regardless of the number of groups.
SIZE_BITS = 12

Histogram = Sequence[tuple[int, int]]


class Run(NamedTuple):
    """``count`` consecutive groups of equal ``size`` assigned to the same ``shard``."""

    size: int
    count: int
    shard: int


def assign_shards(
    df: DataFrame,
    *,
    capacity: int | None = None,
    shard_count: int | None = None,
    size_column: str = "size",
    group_column: str = "group",
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Pass either ``capacity``, to pack into few shards of at most that size, or ``shard_count``, to
    use the smallest capacity that fits in that many shards. Rows with the same ``group_column``
    value, including null, share a shard, and a group that exceeds the capacity gets its own. Some
    shards are unused if there are too few groups. Null or negative sizes count as 0, duplicate rows
    each get a slot, ties are broken by hash, and existing ``shard`` and ``slot`` columns are
    overwritten. Empty input returns an empty DataFrame.

    The size, group and id columns are scanned several times, so they should be materialised rather
    than recomputed from text.
    """
    if (capacity is None) == (shard_count is None) or (
        capacity or shard_count or 0
    ) < 1:
        raise ValueError("give either a positive capacity or a positive shard_count")
    items = df.select(
        carried(df, without=["shard", "slot"]),
        column(id_column).alias("id"),
        xxhash64(column(group_column)).alias("group"),
        greatest(column(size_column).cast("long"), lit(0)).alias("size"),
    )
    shift_bits = f"greatest(length(bin(size)) - {SIZE_BITS}, 0)"
    rounded_size = expr(
        f"shiftleft(shiftright(size - 1, {shift_bits}) + 1, {shift_bits})"
    )
    groups = checkpoint_as_table(
        items.groupBy("group")
        .agg(expr("greatest(sum(size), 1) as size"))
        .withColumn("size", rounded_size)
    )
    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    plan = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shard_count)
    )
    assignments = checkpoint_as_table(
        _apply_shard_plan(plan, rank_within(groups, "size", ["group"], "rank"))
    )
    sharded = salted_join(items, assignments, ["group"], by=["id"])
    return rank_within(sharded, "shard", ["id", "group"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet partition per shard, sorted by slot. Large shards span multiple tasks."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Run]:
    """Pack ``(size, count)`` entries, which must be sorted by descending size.

    The best-fit shard remains the best fit until it runs out of space, so a whole run is assigned
    in one step.
    """
    shards_by_free_space = BalancedTree()
    plan = []
    num_shards = 0
    for size, count in histogram:
        while count:
            free_space, shard = shards_by_free_space.pop_ceiling((size, 0)) or (
                max(capacity, size),
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            num_assigned = min(count, free_space // size)
            plan.append(Run(size, num_assigned, shard))
            shards_by_free_space.add((free_space - num_assigned * size, shard))
            count -= num_assigned
    return plan


def find_min_capacity(histogram: Histogram, shard_count: int) -> int:
    """Search upwards from the mean shard size for a capacity needing at most ``shard_count`` shards."""

    def is_feasible(capacity: int) -> bool:
        return all(
            run.shard < shard_count for run in best_fit_decreasing(histogram, capacity)
        )

    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shard_count
    for size, count in histogram:
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        remaining_shards = remaining_shards - count
    low = high = max(-(-remaining_size // remaining_shards), 1)
    step = stride = max(low // (1000 * shard_count), 1)
    while not is_feasible(high):
        low = high + step
        high = high + stride
        stride = 2 * stride
    return low + step * bisect_left(range(low, high, step), True, key=is_feasible)


def _apply_shard_plan(plan: Sequence[Run], ranked_groups: DataFrame) -> DataFrame:
    """Look up each group's shard from its rank among groups of the same size.

    Each run either exhausts a size or more than halves a shard's free space, so the plan is small
    enough to broadcast.
    """
    broadcast_plan = ranked_groups.sparkSession.sparkContext.broadcast(
        np.array(plan, np.int64).reshape(-1, 3)
    )

    def look_up_shards(batch: pa.RecordBatch):
        sizes, counts, shards = broadcast_plan.value.T
        run_offsets = counts_to_offsets(counts)
        size_offsets = run_offsets[np.searchsorted(-sizes, -batch["size"].to_numpy())]
        positions = size_offsets + batch["rank"].to_numpy()
        return batch["group"], shards[
            np.searchsorted(run_offsets, positions, "right") - 1
        ].astype(np.int32)

    return map_batches(ranked_groups, look_up_shards, "group bigint, shard int")
