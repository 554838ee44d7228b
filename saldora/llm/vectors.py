"""Shared vector index utilities: input validation, centroid fitting and cell-based search.

An index assigns each row to a numbered cell. Consecutive cells form a segment, the unit that Spark
shuffles. A query generates one probe for each segment that contains cells to search. Probes are
processed in tiles, so a skewed cell holding a third of all rows is searched by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, forall, lit, row_number, size

from saldora.llm.batches import (
    arrow_schema,
    map_batches,
    prepare_workers,
    concat_ranges,
    run_start_mask,
)
from saldora.llm.frames import bounded_sample, column
from saldora.llm.tiles import LEFT, RIGHT, Tiles, into_tiles, map_tiles
from saldora.operators.merge import union_all
from saldora.session import checkpoint_as_table, get_task_count

TILE_COMPONENTS = 1 << 19
TILE_QUERIES = 1024
ROWS_PER_BATCH = 2048
LLOYD_STEPS = 10


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-empty and finite. Null vectors or components give false or null."""
    return (size(vector) > 0) & forall(
        vector, lambda x: F.abs(x.cast("double")) < math.inf
    )


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite vector."""
    ids = column(id_column)
    vectors = column(vector_column)
    return df.filter(ids.isNotNull() & is_finite_vector(vectors)).select(
        ids.cast("long").alias("id"),
        vectors.cast(f"array<{element_type}>").alias("vector"),
    )


@dataclass(frozen=True)
class SampledVectors:
    """The ``vectors`` with the most common length, their ``count``, and a bounded ``sample``."""

    vectors: DataFrame
    count: int
    sample: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, sample_size: int) -> SampledVectors:
        length_counts = vectors.groupBy(size("vector").alias("length")).count()
        length, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
        vectors = vectors.filter(size("vector") == length)
        sample_table = bounded_sample(vectors, ["id", "vector"], sample_size).toArrow()
        sample = (
            to_matrix(sample_table["vector"])
            if len(sample_table)
            else np.zeros((1, length))
        )
        return cls(vectors, count, sample.astype(np.float64))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=-1)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = squared_norms(centroids) / 2
    batches = np.split(vectors, range(ROWS_PER_BATCH, len(vectors), ROWS_PER_BATCH))
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def fit_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's k-means on the distinct rows of ``sample``, which may number fewer than ``k``."""
    points = np.unique(sample, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:k]
    for _ in range(LLOYD_STEPS):
        labels = nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def top_k_indices(costs: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` lowest costs in order, breaking ties by smaller id."""
    candidates = np.flatnonzero(
        costs <= (np.partition(costs, k)[k] if len(costs) > k else np.inf)
    )
    return candidates[np.lexsort((ids[candidates], costs[candidates]))[:k]]


def top_k_per_query(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows per query. Spark applies the limit per task, before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


class Segment:
    """The index entries in one tile, sorted by cell and then by ``radius``."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by([("cell", "ascending"), ("radius", "ascending")])
        self.ids, self._cells, self.radii = (
            entries[c].to_numpy() for c in ("id", "cell", "radius")
        )
        self.vectors = to_matrix(entries["vector"])

    def bounds(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self._cells, cells), np.searchsorted(
            self._cells, cells, "right"
        )

    def rows_in(self, cells: np.ndarray) -> np.ndarray:
        starts, ends = self.bounds(cells)
        return concat_ranges(starts, ends - starts)


@dataclass(frozen=True)
class Probe:
    """A query vector with an optional score threshold, ``bar``."""

    id: int
    vector: np.ndarray
    bar: float | None


@dataclass(frozen=True)
class CellStore:
    """Stored index ``entries``: each row's id, vector, cell, and radius from the cell's centre."""

    entries: DataFrame
    dimensions: int
    cells_per_segment: int

    @classmethod
    def build(
        cls, sampled: SampledVectors, cell_count: int, assign_cells: Callable
    ) -> CellStore:
        """Build the store. ``assign_cells`` maps a matrix of vectors to their cells and radii."""
        vector_type = sampled.vectors.schema["vector"].dataType.simpleString()
        entries = map_batches(
            sampled.vectors,
            lambda batch: (
                batch["id"],
                batch["vector"],
                *assign_cells(to_matrix(batch["vector"])),
            ),
            f"id bigint, vector {vector_type}, cell bigint, radius double",
        )
        dimensions = sampled.sample.shape[1]
        segment_count = 1 + 2 * sampled.count * dimensions // TILE_COMPONENTS
        return cls(
            checkpoint_as_table(entries), dimensions, -(-cell_count // segment_count)
        )

    def distinct_queries(self, queries: DataFrame) -> DataFrame:
        """Drop queries of the wrong dimension and deduplicate by id, keeping the maximum vector."""
        valid_queries = queries.filter(size("vector") == self.dimensions)
        return valid_queries.groupBy("id").agg(F.max("vector").alias("vector"))

    def search(
        self,
        queries: DataFrame,
        route: Callable[[Probe], np.ndarray],
        scan: Callable[[Probe, np.ndarray, Segment], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Return ``query_id``, ``vec_id`` and ``score`` for the best matches in each tile.

        ``route`` returns the cells to search for a query. ``scan`` receives those that belong to
        one segment, in the same order, and returns ids and scores.
        """
        score_type = self.entries.schema["vector"].dataType.elementType.simpleString()
        if "bar" not in queries.columns:
            queries = queries.withColumn("bar", lit(None).cast(score_type))
        probes = checkpoint_as_table(self._probes(queries, route, score_type))
        left = probes.withColumns({"side": lit(LEFT), "load": lit(1 / TILE_QUERIES)})
        right = self.entries.selectExpr(
            "*",
            f"cell div {self.cells_per_segment} as group",
            f"{RIGHT} as side",
            f"{self.dimensions / TILE_COMPONENTS}d as load",
        )

        def search_tiles(tiles: Tiles) -> Iterator[tuple]:
            for probe_rows, entries in tiles.sides():
                segment, results = Segment(entries), []
                for probe, cells in zip(_read_probes(probe_rows), probe_rows["cells"]):
                    ids, scores = scan(probe, cells.values.to_numpy(), segment)
                    results.append((np.full(len(ids), probe.id), ids, scores))
                yield map(np.concatenate, zip(*results))

        tiled = into_tiles(union_all([left, right]))
        return map_tiles(
            tiled, search_tiles, f"query_id bigint, vec_id bigint, score {score_type}"
        )

    def _probes(
        self, queries: DataFrame, route: Callable, score_type: str
    ) -> DataFrame:
        query_fields = f"id bigint, vector array<{score_type}>, bar {score_type}"
        ddl = f"{query_fields}, group bigint, cells array<int>"
        schema = arrow_schema(ddl)
        segment_size = self.cells_per_segment
        prepare_workers(queries.sparkSession)

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                for row_index, probe in enumerate(_read_probes(batch)):
                    cells = route(probe)
                    cells = cells[np.argsort(cells // segment_size, kind="stable")]
                    starts = np.flatnonzero(run_start_mask(cells // segment_size))
                    cell_lists = pa.ListArray.from_arrays(
                        np.append(starts, len(cells)), cells.astype(np.int32)
                    )
                    query_columns = batch.take(np.full(len(starts), row_index)).columns
                    yield pa.record_batch(
                        [*query_columns, cells[starts] // segment_size, cell_lists],
                        schema=schema,
                    )

        repartitioned = queries.select("id", "vector", "bar").repartition(
            get_task_count(self.entries), "id"
        )
        return repartitioned.mapInArrow(generate_probes, ddl)


def _read_probes(rows: pa.Table | pa.RecordBatch) -> Iterator[Probe]:
    return map(
        Probe,
        rows["id"].to_pylist(),
        to_matrix(rows["vector"]),
        rows["bar"].to_pylist(),
    )
