"""Tiled all-pairs comparison of each group's left and right rows, for groups of any size.

Rows have a ``group``, a ``side`` (``LEFT`` or ``RIGHT``), an ``id`` and a ``load``: the fraction
of a tile's per-side capacity that the row uses. Each side of a large group is hash-partitioned into
strips, and every pair of left and right strips forms a tile. Each left-right pair in a group is
thus compared exactly once inside a task, in bounded memory, without materialising pairs as rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from saldora.llm.batches import (
    arrow_schema,
    prepare_workers,
    concat_ranges,
    run_start_mask,
    chunk_ranges,
)
from saldora.operators.skew import broadcast_or_salted_join
from saldora.session import checkpoint, get_shuffle_partitions, get_task_count

LEFT, RIGHT = 0, 1
PAIRS_PER_BATCH = 4096


def into_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row for every ``tile`` it belongs to. ``df`` should be materialised."""
    strip_counts = df.groupBy("group").agg(
        *(
            expr(f"greatest(ceil(sum(if(side = {side}, least(load, 1), 0))), 1)").alias(
                name
            )
            for side, name in ((LEFT, "left_strips"), (RIGHT, "right_strips"))
        )
    )
    large_groups = checkpoint(
        strip_counts.filter("left_strips * right_strips > 1").coalesce(
            get_task_count(df)
        )
    )
    tile_ids_sql = f"""
        case when left_strips is null then array(0L)
        when side = {LEFT} then transform(
            sequence(0L, right_strips - 1), r -> pmod(xxhash64(id), left_strips) * right_strips + r)
        else transform(
            sequence(0L, left_strips - 1), l -> l * right_strips + pmod(xxhash64(id), right_strips))
        end"""
    joined = broadcast_or_salted_join(df, large_groups, ["group"], "left", by=["id"])
    return joined.select(*df.columns, explode(expr(tile_ids_sql)).alias("tile"))


class Tiles:
    """A batch of complete tiles, with ``rows`` sorted by tile, left side first."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self._starts = _tile_starts(rows)
        self._ends = np.append(self._starts[1:], len(rows))
        self._is_left = self["side"] == LEFT
        self._middles = self._starts + np.add.reduceat(
            self._is_left, self._starts, dtype=np.int64
        )

    def __getitem__(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def sides(self) -> Iterator[tuple[pa.Table, pa.Table]]:
        """The left and right rows of each tile that has both."""
        for start, split, end in zip(self._starts, self._middles, self._ends):
            if start < split < end:
                yield self.rows[start:split], self.rows[split:end]

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The row numbers of the left and right rows that meet, a few thousand at a time."""
        left_idx = np.flatnonzero(self._is_left)
        tile_idx = np.searchsorted(self._starts, left_idx, "right") - 1
        right_starts = self._middles[tile_idx]
        counts = (self._ends - self._middles)[tile_idx]
        for start, end in chunk_ranges(counts, PAIRS_PER_BATCH):
            chunk = slice(start, end)
            yield np.repeat(left_idx[chunk], counts[chunk]), concat_ranges(
                right_starts[chunk], counts[chunk]
            )


def map_tiles(
    tiled: DataFrame, compare: Callable[[Tiles], Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Repartition by tile and return the column batches that ``compare`` yields as a DataFrame."""
    spark = tiled.sparkSession
    prepare_workers(spark)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            for columns in compare(Tiles(rows)):
                yield pa.record_batch(list(columns), schema=schema)

    return (
        tiled.repartition(get_shuffle_partitions(spark), "group", "tile")
        .sortWithinPartitions("group", "tile", "side", "id")
        .mapInArrow(process_partition, ddl)
    )


def _tile_starts(rows: pa.Table) -> np.ndarray:
    return np.flatnonzero(
        run_start_mask(rows["group"].to_numpy(), rows["tile"].to_numpy())
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign sorted batches to tile boundaries, combining small tiles into one batch."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        starts = _tile_starts(rows)
        loads = np.add.reduceat(rows["load"].to_numpy(), starts)
        for start_tile, end_tile in chunk_ranges(loads[:-1], 2):
            yield rows[starts[start_tile] : starts[end_tile]]
        pending = rows[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
