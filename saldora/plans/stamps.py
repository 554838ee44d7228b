"""Preserve ``loaded_at`` for archived postings, since the posting feed has no such field.

A sidecar directory next to the archive's date partitions stores posting counts per fingerprint
and load timestamp. A count may be split across several rows. Writing and matching timestamps each
take one shuffle by date, salted for skewed dates, which also distributes the rows for a
date-partitioned write.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, first, isnull, lit, xxhash64

from saldora.operators.merge import union_all
from saldora.operators.skew import (
    SALT_COLUMN,
    KeySalting,
    key_hash_in_expr,
    repeat_rows,
)
from saldora.session import checkpoint_as_table
from saldora.tables import POSTING_VALUE_COLUMNS

LOAD_TIMESTAMPS_DIR = "_stamps"
LOAD_TIMESTAMPS_SCHEMA = (
    "fingerprint array<bigint>, loaded_at timestamp_ntz, count bigint"
)

DATE_COLUMN = "oper_date"
POSTINGS_PER_LANE = 500_000


@dataclass(frozen=True)
class _Layout:
    """Salt buckets per skewed date, with enough partitions that full buckets rarely share one."""

    lanes: KeySalting
    tasks: int

    @classmethod
    def measure(cls, df: DataFrame, count_column: str) -> "_Layout":
        """Size the layout from posting counts in ``count_column``. Collects one total per date."""
        daily_counts = dict(
            df.groupBy(xxhash64(DATE_COLUMN)).sum(count_column).collect()
        )
        bucket_counts = {
            date_hash: math.ceil(count / POSTINGS_PER_LANE)
            for date_hash, count in daily_counts.items()
        }
        num_partitions = math.ceil(2 * sum(daily_counts.values()) / POSTINGS_PER_LANE)
        return cls(
            KeySalting(
                {
                    date_hash: count
                    for date_hash, count in bucket_counts.items()
                    if count > 1
                }
            ),
            max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
        )

    @property
    def key(self) -> list[str]:
        """The shuffle key. Omits a constant salt, which Spark would not see as a grouping key."""
        return [DATE_COLUMN, SALT_COLUMN] if self.lanes.by_key_hash else [DATE_COLUMN]


def write_load_timestamps(
    postings: DataFrame, daily_totals: DataFrame, archive_dir: str
) -> None:
    """Write the sidecar under ``archive_dir``. ``daily_totals`` holds each date's ``row_count``."""
    layout = _Layout.measure(daily_totals, "row_count")
    timestamps = postings.select(DATE_COLUMN, _fingerprint(), "loaded_at")
    (
        layout.lanes.scatter(timestamps, [DATE_COLUMN], by=["fingerprint", "loaded_at"])
        .repartition(layout.tasks, *layout.key)
        .groupBy(*layout.key, "fingerprint", "loaded_at")
        .count()
        .selectExpr(f"{DATE_COLUMN} as day", "fingerprint", "loaded_at", "count")
        .write.parquet(f"{archive_dir}/{LOAD_TIMESTAMPS_DIR}", partitionBy="day")
    )


def read_load_timestamps(spark: SparkSession, partition_dirs: list[str]) -> DataFrame:
    """Read load timestamps for the given archive partitions, taking ``oper_date`` from the path."""
    path_parts = (path.rstrip("/").rpartition("/") for path in partition_dirs)
    timestamps = spark.read.schema(LOAD_TIMESTAMPS_SCHEMA).parquet(
        *(f"{parent}/{LOAD_TIMESTAMPS_DIR}/{name}" for parent, _, name in path_parts)
    )
    date_expr = "substring_index(substring_index(_metadata.file_path, '=', -1), '/', 1)"
    return timestamps.withColumn(DATE_COLUMN, expr(f"try_cast({date_expr} as date)"))


def with_load_timestamps(records: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Restore each distinct record's ``loaded_at`` values, with one row per original occurrence.

    Heavily duplicated postings skew their salt bucket. Records in those buckets are deduplicated
    before timestamp matching, then replicated across tasks.
    """
    layout = _Layout.measure(timestamps, "count")
    records, timestamps = (
        layout.lanes.assign(df, [DATE_COLUMN], "fingerprint[0]")
        for df in (records.select(*POSTING_VALUE_COLUMNS, _fingerprint()), timestamps)
    )
    records = records.drop("fingerprint")
    bucket_sizes = timestamps.groupBy(
        xxhash64(DATE_COLUMN, SALT_COLUMN).alias("lane")
    ).agg(F.sum("count").alias("size"))
    skewed_buckets = [
        row.lane
        for row in bucket_sizes.filter(f"size > {2 * POSTINGS_PER_LANE}").collect()
    ]
    results = []
    if skewed_buckets:
        records, is_skewed = checkpoint_as_table(records), expr(
            key_hash_in_expr([DATE_COLUMN, SALT_COLUMN], skewed_buckets)
        )
        skewed_matches = _matched(
            records.filter(is_skewed).distinct(), timestamps.filter(is_skewed), layout
        )
        results.append(repeat_rows(skewed_matches, "count"))
        records, timestamps = records.filter(~is_skewed), timestamps.filter(~is_skewed)
    results.append(
        repeat_rows(_matched(records, timestamps, layout), "count", in_place=True)
    )
    return union_all(results)


def _matched(records: DataFrame, timestamps: DataFrame, layout: _Layout) -> DataFrame:
    """Return the timestamp rows that match a record, enriched with that record's values.

    A join would shuffle by fingerprint, spreading every date across all tasks. Fingerprints do
    not compress, so record fingerprints are computed after the shuffle.
    """
    fingerprint = coalesce("fingerprint", _fingerprint())
    posting_window = Window.partitionBy("high", "low", *layout.key)
    value_columns = {
        name: first(name, ignorenulls=True).over(posting_window)
        for name in POSTING_VALUE_COLUMNS
        if name != DATE_COLUMN
    }
    return (
        union_all([records, timestamps])
        .repartition(layout.tasks, *layout.key)
        .withColumns({"high": fingerprint[0], "low": fingerprint[1]})
        .withColumns(value_columns)
        .dropna(subset=["count", "credit_account_rk"])
        .select(*POSTING_VALUE_COLUMNS, "loaded_at", "count")
    )


def _fingerprint() -> Column:
    """Hash a posting's values to 128 bits, adding a null flag because ``xxhash64`` skips nulls."""
    hash_inputs = [*POSTING_VALUE_COLUMNS, isnull("credit_amount")]
    return array(*(xxhash64(lit(seed), *hash_inputs) for seed in (1, 2))).alias(
        "fingerprint"
    )
