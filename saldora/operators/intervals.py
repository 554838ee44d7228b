"""Flatten overlapping versions into a history of non-overlapping validity intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag

from saldora.operators.merge import union_all
from saldora.session import checkpoint

# 2 ** 22 days cover the full date range, years 1 to 9999.
BLOCK_LEVELS = 22


def flatten_versions(
    versions: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Resolve overlaps by latest start date and merge adjacent intervals with equal ``attributes``.

    ``versions`` must have ``valid_from`` and ``valid_to``, and one row per key and start date. An
    older version resumes after a newer one nested in it ends, and gaps are preserved. Cost scales
    with the number of versions, not with their duration or the number of overlapping pairs.
    """
    intervals = versions.filter("valid_from <= valid_to").selectExpr(
        key,
        f"""named_struct('first', unix_date(valid_from), 'last', unix_date(valid_to),
                         'state', struct({", ".join(attributes)})) as version""",
    )
    segments = checkpoint(_split_at_version_boundaries(intervals, key))
    # The latest-starting version is usually still valid. Search only where it has expired.
    unresolved = segments.filter("version.last < first").drop("version")
    resolved = segments.filter("version.last >= first").unionByName(
        _with_latest_covering_version(unresolved, intervals, key)
    )
    window = Window.partitionBy(key).orderBy("first")
    extends_previous = (lag("last").over(window) == col("first") - 1) & (
        lag("version.state").over(window) == col("version.state")
    )
    return (
        resolved.withColumn("run", count_if(~extends_previous).over(window))
        .groupBy(key, "run", "version.state")
        .agg(
            expr("date_from_unix_date(min(first)) as valid_from"),
            expr("date_from_unix_date(max(last)) as valid_to"),
        )
        .select(key, "valid_from", "valid_to", "state.*")
    )


def _split_at_version_boundaries(intervals: DataFrame, key: str) -> DataFrame:
    """Split the timeline at version boundaries; give each segment the last version started."""
    boundaries = union_all(
        [
            intervals.selectExpr(key, "version.first as first", "version"),
            intervals.selectExpr(key, "version.last + 1 as first"),
        ]
    )
    over_clause = f"over (partition by {key} order by first)"
    return (
        boundaries.groupBy(key, "first")
        .agg(F.max("version").alias("version"))
        .selectExpr(
            key,
            "first",
            f"lead(first) {over_clause} - 1 as last",
            f"max(version) {over_clause} as version",
            f"max(version.last) {over_clause} >= first as is_covered",
        )
        .filter("is_covered")
        .drop("is_covered")
    )


def _with_latest_covering_version(
    segments: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Add the latest-starting version that is valid on each segment's first day.

    Each version is decomposed into dyadic intervals: aligned blocks of 1, 2, 4, ... days, at most
    two per size. Every block keeps only its latest version. A day falls in one block of each size,
    so a segment needs one lookup per size, regardless of how many versions overlap it.
    """
    level_expr = f"explode(sequence(0, {BLOCK_LEVELS})) as level"
    blocks = (
        intervals.join(segments, key, "left_semi")
        .selectExpr("*", level_expr)
        .selectExpr(
            "*",
            "-shiftright(-version.first, level) as low",
            "shiftright(version.last + 1, level) as high",
        )
        .filter("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low & 1 = 1, low, null), if(high & 1 = 1, high - 1, null))) as block",
        )
        .filter("block is not null")
        .groupBy(key, "level", "block")
        .agg(F.max("version").alias("version"))
    )
    return (
        segments.selectExpr("*", level_expr)
        .withColumn("block", expr("shiftright(first, level)"))
        .join(blocks, [key, "level", "block"])
        .groupBy(key, "first", "last")
        .agg(F.max("version").alias("version"))
    )
