"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from saldora.session import get_shuffle_partitions


def column(name: str) -> Column:
    """Return a top-level column, quoting its name so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def carried(df: DataFrame, without: Iterable[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid collisions with operator columns."""
    excluded = {name.lower() for name in without}
    return struct(*(column(c) for c in df.columns if c.lower() not in excluded)).alias(
        "row"
    )


def literal_structs(rows: Iterable[Sequence], ddl: str) -> Column:
    """Build a literal array with one struct per row."""
    field_names = StructType.fromDDL(ddl).names
    rows_json = json.dumps([dict(zip(field_names, row)) for row in rows])
    return from_json(lit(rows_json), f"array<struct<{ddl}>>")


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Build a small DataFrame whose rows are embedded in the query plan."""
    return spark.range(0, 1, 1, 1).select(inline(literal_structs(rows, ddl)))


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` rows by lowest key hash, never exceeding that limit.

    Smaller inputs are returned in full. Rows with a hash far above the cutoff are filtered out
    during the scan, so that each task does not have to return ``max_rows`` rows.
    """
    key_hash = pmod(xxhash64(lit("sample"), *keys), lit(max(df.count(), 1)))
    return (
        df.filter(key_hash < 2 * max_rows + 16).orderBy(key_hash, *keys).limit(max_rows)
    )


def rank_within(
    df: DataFrame, key: str, order_by: Sequence[str], rank_column: str
) -> DataFrame:
    """Assign consecutive zero-based ranks within each non-null ``key``, even for skewed keys.

    Rows are bucketed by a hash of ``order_by`` and numbered bucket by bucket, so the order is
    pseudorandom but deterministic. ``df`` is scanned twice, first only to compute bucket sizes.
    """
    num_buckets = lit(get_shuffle_partitions(df.sparkSession))
    bucketed_df = df.withColumn("lane", pmod(xxhash64(*order_by), num_buckets))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("lane")) - col("count")
    offsets_df = (
        bucketed_df.groupBy(key, "lane")
        .count()
        .select(key, "lane", offset.alias(rank_column))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(key, "lane").orderBy(*order_by)) - 1
    )
    joined_df = bucketed_df.join(offsets_df.hint("shuffle_hash"), [key, "lane"])
    return joined_df.withColumn(rank_column, col(rank_column) + rank_in_bucket).drop(
        "lane"
    )
