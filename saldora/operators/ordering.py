"""Row numbering, weighted sampling and lag/lead over ordered data too large for one task.

Spark processes each window partition in a single task. These operators range-partition rows into
blocks instead, and collect only one total per block to compute its starting offset.
"""

from collections.abc import Mapping, Sequence
from decimal import MAX_PREC, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
)

from saldora.operators.skew import KeyCounts, key_hash_in_expr
from saldora.session import checkpoint

ROWS_PER_WINDOW = 100_000
ROWS_PER_SEGMENT = 64


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return sort expressions in the project's standard order: ascending, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a consecutive global row number starting at 1."""
    blocks = _sort_into_blocks(df, order_by)
    offsets, rows_before = {}, 0
    block_stats = blocks.groupBy("_block").agg(count("*"), F.min("_serial"))
    for block, size, first_serial in sorted(block_stats.collect()):
        offsets[block] = rows_before + 1 - first_serial
        rows_before += size
    row_number = col("_serial") + _lookup_by_block(offsets, "bigint")
    return blocks.withColumn(output_col, row_number).drop("_block", "_serial")


def systematic_sample(
    df: DataFrame, order_by: Sequence[Column], weight_col: str, num_points: int
) -> DataFrame:
    """Sample rows at evenly spaced points along the cumulative sum of ``weight_col``.

    Weights must be positive decimals. The last point is at the total weight, and ``hits`` counts
    the points that fall in each row, using exact arithmetic. Short segments of sorted rows are
    summed first, so only segments containing a point are shuffled again.
    """
    blocks = _sort_into_blocks(df, order_by).selectExpr(
        "*", f"_serial div {ROWS_PER_SEGMENT} as _stretch"
    )
    segments = checkpoint(
        blocks.groupBy("_block", "_stretch").agg(F.sum(weight_col).alias("_length"))
    )
    sum_type = segments.schema["_length"].dataType.simpleString()
    offsets, total_weight = {}, 0
    with localcontext(prec=MAX_PREC):
        for block, block_weight in sorted(
            segments.groupBy("_block").sum("_length").collect()
        ):
            offsets[block] = total_weight
            total_weight += block_weight

    def count_hits(length_col: str) -> Column:
        hits_at_start, hits_at_end = (
            f"cast({bound} as {sum_type}) * {num_points} div cast('{total_weight}' as {sum_type})"
            for bound in (f"_end - {length_col}", "_end")
        )
        return expr(f"int({hits_at_end} - {hits_at_start})")

    block_cumsum = F.sum("_length").over(
        Window.partitionBy("_block").orderBy("_stretch")
    )
    segment_cumsum = F.sum(weight_col).over(
        Window.partitionBy("_stretch").orderBy("_serial")
    )
    sampled_segments = (
        segments.withColumn(
            "_end", _lookup_by_block(offsets, sum_type) + block_cumsum.cast(sum_type)
        )
        .filter(count_hits("_length") > 0)
        .selectExpr("_stretch", "_end - _length as _start")
    )
    return (
        blocks.join(
            broadcast(sampled_segments), "_stretch"
        )  # At most one segment per point.
        .withColumn("_end", col("_start") + segment_cumsum)
        .select(*df.columns, count_hits(weight_col).alias("hits"))
        .filter("hits > 0")
    )


def with_adjacent_values(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    offset: int,
    columns: Mapping[str, str],
    rows_per_window: int = ROWS_PER_WINDOW,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Add values from the row at ``offset`` within the same key: -1 for lag, 1 for lead.

    ``columns`` maps each output column to its source column. Hot keys with more than
    ``rows_per_window`` rows use distributed row numbering and a self-join; all others use a
    regular window. If ``counts`` is not given, hot keys are detected by scanning the key column.
    """

    def shift_with_window(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy(*order_by)
        return subset.withColumns(
            {
                alias: lead(source_col, offset).over(window)
                for alias, source_col in columns.items()
            }
        )

    def shift_with_self_join(subset: DataFrame) -> DataFrame:
        numbered = with_row_number(subset, [asc(key), *order_by], "_place")
        shifted = numbered.selectExpr(
            f"{key} as _key",
            f"_place - ({offset}) as _neighbour_of",
            *(f"{source_col} as {alias}" for alias, source_col in columns.items()),
        )
        is_adjacent = expr(f"_place = _neighbour_of and {key} <=> _key")
        return numbered.join(shifted, is_adjacent, "left").drop(
            "_key", "_place", "_neighbour_of"
        )

    hot_keys = (counts or KeyCounts.measure(df, [key])).above(rows_per_window)
    if not hot_keys:
        return shift_with_window(df)
    df = checkpoint(df)
    is_hot = expr(key_hash_in_expr([key], hot_keys))
    return shift_with_window(df.filter(~is_hot)).unionByName(
        shift_with_self_join(df.filter(is_hot))
    )


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition rows into sorted ``_block``s, with a consecutive ``_serial`` within each.

    The input partition ID breaks ties, so large groups of identical rows are spread over several
    blocks. The checkpoint ensures that every consumer sees the same sampled range boundaries.
    """
    return checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def _lookup_by_block(values: Mapping[int, object], value_type: str) -> Column:
    literals = ", ".join(
        f"'{values.get(block, 0)}'" for block in range(max(values, default=0) + 1)
    )
    return expr(f"cast(array({literals}) as array<{value_type}>)[_block]")
