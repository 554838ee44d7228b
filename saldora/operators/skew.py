"""Skew-resistant joins and row expansion for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from saldora.session import checkpoint, get_shuffle_partitions, run_concurrently

SALT_COLUMN = "_lane"

# A salt bucket holds about a quarter of a shuffle partition, so the load evens out after hashing.
SALT_BUCKETS_PER_PARTITION = 4

# Top-k sketch counters per salt bucket: enough to detect any key that fills a partition.
COUNTERS_PER_SALT_BUCKET = 6
MAX_SKETCH_COUNTERS = 1_000_000
MIN_HOT_KEY_THRESHOLD = 200

BROADCAST_ROWS = 200_000
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class KeyCounts:
    """Approximate row counts of the most frequent keys, from a sketch sized by partition count.

    ``frequent`` maps key hashes to row counts, in descending order of count.
    ``rows_per_lane`` is the target number of rows per salt bucket.
    """

    frequent: Mapping[int, int]
    rows_per_lane: float

    @classmethod
    def measure(cls, df: DataFrame, key: Sequence[str]) -> KeyCounts:
        """Estimate key counts in one pass over the key columns, without shuffling them."""
        return cls.measure_along_with(df, key)[0]

    @classmethod
    def measure_along_with(
        cls, df: DataFrame, key: Sequence[str], *aggregates: str
    ) -> tuple:
        """Return the key counts, followed by the values of ``aggregates`` from the same pass."""
        num_buckets = (
            get_shuffle_partitions(df.sparkSession) * SALT_BUCKETS_PER_PARTITION
        )
        num_counters = min(num_buckets * COUNTERS_PER_SALT_BUCKET, MAX_SKETCH_COUNTERS)
        sketch = f"approx_top_k({_hash_expr(key)}, {min(num_buckets, num_counters)}, {num_counters})"
        row_count, top_keys, *values = df.selectExpr(
            "count(*)", sketch, *aggregates
        ).first()
        return cls(dict(top_keys), max(row_count / num_buckets, 1)), *values

    def above(self, threshold: float) -> list[int]:
        """Return the hashes of keys with more than ``threshold`` rows."""
        return [
            key_hash for key_hash, count in self.frequent.items() if count > threshold
        ]

    def lanes(self, column: str = SALT_COLUMN) -> KeySalting:
        hot_keys = self.above(max(self.rows_per_lane, MIN_HOT_KEY_THRESHOLD))
        return KeySalting(
            {h: math.ceil(self.frequent[h] / self.rows_per_lane) for h in hot_keys},
            column,
        )

    def joined_with(self, other: KeyCounts) -> KeyCounts:
        """Estimate the key counts of the join result."""
        keys = self.frequent.keys() | other.frequent.keys()
        joined_counts = {
            h: self.frequent.get(h, 1) * other.frequent.get(h, 1) for h in keys
        }
        return KeyCounts(joined_counts, max(self.rows_per_lane, other.rows_per_lane))


@dataclass(frozen=True)
class KeySalting:
    """Join key salting: each hot key is split into salt buckets in proportion to its row count.

    The large side is distributed over a key's buckets and the other side is replicated to all of
    them; the salt ``column`` is then added to the join key. Other keys have a single bucket. The
    choice of hot keys affects only load balancing, never the join result.

    Spark's own skew detection uses compressed size, so it misses large groups of identical rows.
    """

    by_key_hash: Mapping[int, int]
    column: str = SALT_COLUMN

    @classmethod
    def measure(
        cls, df: DataFrame, key: Sequence[str], column: str = SALT_COLUMN
    ) -> KeySalting:
        """Find the hot keys with a sketch, in one pass over the key columns."""
        return KeyCounts.measure(df, key).lanes(column)

    def scatter(
        self, df: DataFrame, key: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from the ``by`` columns and the input partition ID. This spreads even
        identical rows and, unlike a random salt, is deterministic across task retries.
        """
        salt = f"spark_partition_id() + bigint(hash({', '.join(['0', *by])}))"
        return self._with_lane(df, f"int(pmod({salt}, {self._lane_count(key)}))")

    def assign(self, df: DataFrame, key: Sequence[str], by: str) -> DataFrame:
        """Salt each row using only the integer ``by``, so equal values share a bucket."""
        return self._with_lane(df, f"int(pmod({by}, {self._lane_count(key)}))")

    def replicate(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._with_lane(df, f"explode(sequence(0, {self._lane_count(key)} - 1))")

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        key: list[str],
        how: str,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Join salted ``df`` to replicated ``lookup``, or use a plain join if no key is hot."""
        if not self.by_key_hash:
            return df.join(lookup, key, how)
        salted = self.scatter(df, key, by)
        replicated = self.replicate(lookup, key)
        return salted.join(replicated, [*key, self.column], how).drop(self.column)

    def _with_lane(self, df: DataFrame, salt_expr: str) -> DataFrame:
        return df.withColumn(self.column, expr(salt_expr if self.by_key_hash else "0"))

    def _lane_count(self, key: Sequence[str]) -> str:
        pairs = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.by_key_hash.items()
        )
        return f"if({key_hash_in_expr(key, self.by_key_hash)}, map({pairs})[{_hash_expr(key)}], 1)"


def key_hash_in_expr(key: Sequence[str], key_hashes: Iterable[int]) -> str:
    """Return a SQL predicate that checks whether a row's key hash is in ``key_hashes``."""
    literals = ", ".join(f"{key_hash}L" for key_hash in key_hashes)
    return f"({_hash_expr(key)} in ({literals}))" if literals else "false"


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting any hot keys in ``df``."""
    return KeySalting.measure(df, key).join(df, lookup, key, how, by)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: list[str], how: Literal["inner", "left"]
) -> DataFrame:
    """Join two DataFrames, salting keys that are hot on either or both sides."""
    return join_with_key_counts(left, right, key, how)[0]


def join_with_key_counts(
    left: DataFrame, right: DataFrame, key: list[str], how: Literal["inner", "left"]
) -> tuple[DataFrame, KeyCounts]:
    """Return the ``many_to_many_join`` result and its estimated key counts, saving a later scan.

    Each side is read once for its keys and once for the join, which is unsalted if no key is hot.
    Otherwise each side is distributed over its own salt buckets and replicated to the other's, so
    each pair of rows is joined exactly once. A key that is hot on the right always has matches, so
    copies of a left row that were replicated to an empty bucket are dropped.
    """
    right = right.dropna(subset=key)
    left_counts, right_counts = run_concurrently(
        left.sparkSession,
        lambda: KeyCounts.measure(left, key),
        lambda: KeyCounts.measure(right, key),
    )
    left_salting = left_counts.lanes("_left_lane")
    right_salting = right_counts.lanes("_right_lane")
    if left_salting.by_key_hash:
        left, right = left_salting.scatter(left, key), left_salting.replicate(
            right, key
        )
    if right_salting.by_key_hash:
        left, right = right_salting.replicate(left, key), right_salting.scatter(
            right, key
        )
    salt_cols = [
        salting.column
        for salting in (left_salting, right_salting)
        if salting.by_key_hash
    ]
    joined = (
        left.join(right.withColumn("_matched", lit(True)), [*key, *salt_cols], how)
        .filter(f"_matched or not {key_hash_in_expr(key, right_salting.by_key_hash)}")
        .drop("_matched", *salt_cols)
    )
    return joined, left_counts.joined_with(right_counts)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast, assuming narrow rows. Triggers a count."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed ``df`` if its row count is within the threshold."""
    return broadcast(df) if fits_broadcast(df) else df


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str = "inner",
    by: Sequence[str] = (),
    lookup_row_count: int | None = None,
) -> DataFrame:
    """Join a narrow ``lookup`` with a broadcast join if it is small, or a salted join otherwise.

    Without ``lookup_row_count`` it is counted, so it should be materialised or cheap to compute.
    """
    if (
        lookup.count() if lookup_row_count is None else lookup_row_count
    ) <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, how, by)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint an unmaterialised ``lookup``, then apply ``broadcast_or_salted_join``."""
    return broadcast_or_salted_join(df, checkpoint(lookup), key, how)


def repeat_rows(
    df: DataFrame,
    count_col: str,
    per_task: int = COPIES_PER_TASK,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Repeat each row ``count_col`` times, reversing a ``groupBy().count()``.

    Large counts are split across tasks. Set ``in_place`` to skip the shuffle when the counts are
    known to be evenly distributed.
    """
    columns = [name for name in df.columns if name != count_col]
    chunks = df.withColumn(
        "_first", expr(f"explode(sequence(1L, {count_col}, {per_task}L))")
    )
    return (
        (chunks if in_place else chunks.repartition(*columns, "_first"))
        .selectExpr(
            "*",
            f"explode(sequence(_first, least({count_col}, _first + {per_task - 1})))",
        )
        .select(*columns)
    )
