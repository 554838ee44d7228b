"""Union, deduplication, upsert and diff operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key, with nulls sorting lowest.

    The remaining columns break ties. Partial aggregation keeps one candidate per task and key
    before the shuffle, so hot keys do not cause skew.
    """
    tie_breakers = [name for name in df.columns if name not in (*key, *order_by)]
    max_row = expr(f"max(struct({', '.join([*order_by, *tie_breakers])})) as _greatest")
    return df.groupBy(*key).agg(max_row).select(*key, "_greatest.*")


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates``, which must have one row per key, into ``target``."""
    return target.join(updates.select(*key), list(key), "left_anti").unionByName(
        updates
    )


def count_changes(
    before: DataFrame, after: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Count unchanged, added and removed rows per group, including duplicates."""
    return (
        union_all(
            [before.selectExpr("*", "1 as was"), after.selectExpr("*", "1 as now")]
        )
        .groupBy(*before.columns)
        .agg(expr("count(was) as was"), expr("count(now) as now"))
        .groupBy(*group_by)
        .agg(
            expr("sum(least(was, now)) as kept_rows"),
            expr("sum(greatest(now - was, 0)) as added_rows"),
            expr("sum(greatest(was - now, 0)) as removed_rows"),
        )
    )
