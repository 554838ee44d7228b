"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, so two small codebooks give a fine grid of
cells. A query uses a heap to probe cells in order of summed distance until it has enough
candidates, which are then reranked by exact Euclidean distance.

The candidate list length depends on the data, so it is calibrated at build time: a few rows are
searched by brute force, and the length is set high enough to retrieve their true neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, collect_list

from saldora.llm.batches import map_batches
from saldora.llm.vectors import (
    CellStore,
    Probe,
    Segment,
    SampledVectors,
    fit_centroids,
    top_k_indices,
    to_matrix,
    nearest_centroids,
    top_k_per_query,
    squared_norms,
    select_valid_vectors,
)

ROWS_PER_CELL = 16

# Caps the grid at 2^20 cells, since the cell sizes are broadcast to every task.
MAX_CENTROIDS = 1024


@dataclass(frozen=True)
class Codebooks:
    """Centroids for both subvectors. Centroid pair ``(i, j)`` is cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        return cls(
            *(fit_centroids(half, n_centroids) for half in _split_subvectors(sample))
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and its distance from the cell centroid."""
        left, right = _split_subvectors(vectors)
        i = nearest_centroids(left, self.first)
        j = nearest_centroids(right, self.second)
        sq_distances = squared_norms(left - self.first[i]) + squared_norms(
            right - self.second[j]
        )
        return i * len(self.second) + j, np.sqrt(sq_distances)

    def distances(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each subvector to its codebook's centroids."""
        left, right = _split_subvectors(vector)
        return squared_norms(self.first - left), squared_norms(self.second - right)

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Yield cells nearest first, using the multi-sequence algorithm to avoid a full sort."""
        left, right = (
            sorted(zip(d.tolist(), range(len(d)))) for d in self.distances(vector)
        )
        frontier = [(left[0][0] + right[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield left[i][1] * len(right) + right[j][1]
            if j + 1 < len(right):
                heapq.heappush(frontier, (left[i][0] + right[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(frontier, (left[i + 1][0] + right[0][0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index that reranks at least ``list_length`` candidates per query.

    Rows are excluded from both indexing and querying if their id is null or their vector is null,
    empty, all zeros, has non-finite values, or differs from the most common dimension. Other
    columns are ignored.
    """

    store: CellStore
    codebooks: Codebooks
    cell_sizes: np.ndarray
    list_length: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        recall: float = 0.98,
        k: int = 10,
        sample_rows: int = 16_384,
        trial_queries: int = 128,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> MultiIndex:
        """Fit codebooks on at most ``sample_rows`` rows and index all valid rows.

        The candidate list length is calibrated on ``trial_queries`` sampled vectors to reach the
        target ``recall`` for the ``k`` nearest neighbours.
        """
        sampled = SampledVectors.of(
            _filter_valid_vectors(df, id_column, vector_column), sample_rows
        )
        n_centroids = min(math.isqrt(sampled.count // ROWS_PER_CELL) + 1, MAX_CENTROIDS)
        codebooks = Codebooks.fit(sampled.sample, n_centroids)
        store = CellStore.build(sampled, codebooks.cell_count, codebooks.locate)
        cell_counts = store.entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(codebooks.cell_count, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        list_lengths = _required_list_lengths(
            store, codebooks, sizes, sampled.sample[:trial_queries], k
        )
        list_length = int(np.quantile(list_lengths or [0], recall, method="higher"))
        return cls(store, codebooks, sizes, list_length)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score`` (the distance).
        Entries with the query's own id are excluded, and ties go to the smaller id. Duplicate
        entries may appear more than once. Queries are deduplicated by id, keeping the greatest
        vector. If there are fewer than ``k`` entries, all are returned. The result is empty if
        there are no entries or no queries.
        """
        min_candidates = max(self.list_length, 4 * k)
        grid_broadcast = queries.sparkSession.sparkContext.broadcast(
            (self.codebooks, self.cell_sizes)
        )

        def select_cells(query: Probe) -> np.ndarray:
            (codebooks, sizes), cells, n_candidates = grid_broadcast.value, [], 0
            for cell in filter(sizes.item, codebooks.walk(query.vector)):
                cells.append(cell)
                n_candidates += sizes.item(cell)
                if n_candidates >= min_candidates:
                    break
            return np.array(cells, np.int64)

        def rerank(query: Probe, cells: np.ndarray, segment: Segment):
            rows = segment.rows_in(cells)
            rows = rows[segment.ids[rows] != query.id]
            distances = np.sqrt(squared_norms(segment.vectors[rows] - query.vector))
            top_k = top_k_indices(distances, segment.ids[rows], k)
            return segment.ids[rows[top_k]], distances[top_k]

        distinct_queries = self.store.distinct_queries(
            _filter_valid_vectors(queries, id_column, vector_column)
        )
        return top_k_per_query(
            self.store.search(distinct_queries, select_cells, rerank), asc("score"), k
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = select_valid_vectors(df, id_column, vector_column, "double")
    return vectors.filter("exists(vector, x -> x != 0)")


def _split_subvectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split vectors in half. A single-component vector is used as both halves."""
    middle = vectors.shape[-1] // 2
    return vectors[..., : max(middle, 1)], vectors[..., middle:]


def _required_list_lengths(
    store: CellStore,
    codebooks: Codebooks,
    sizes: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> list[int]:
    """Return the minimum list length that reaches the cell of each true neighbour of each query."""

    def brute_force_search(batch: pa.RecordBatch):
        vectors = to_matrix(batch["vector"])
        cells = batch["cell"].to_numpy()
        scores = squared_norms(vectors) - 2 * queries @ vectors.T
        top_k = np.array([top_k_indices(row, cells, k + 1) for row in scores])
        query_ids = np.repeat(np.arange(len(queries)), top_k.shape[1])
        return query_ids, cells[top_k.ravel()], scores[query_ids, top_k.ravel()]

    candidates = map_batches(
        store.entries,
        brute_force_search,
        "query_id bigint, vec_id bigint, score double",
    )
    neighbours = top_k_per_query(candidates, asc("score"), k + 1).filter("rank > 1")
    list_lengths = []
    for query_id, cells in (
        neighbours.groupBy("query_id").agg(collect_list("vec_id")).collect()
    ):
        distances = np.add.outer(*codebooks.distances(queries[query_id])).ravel()
        list_lengths += [
            int(sizes[distances < distances[cell]].sum()) + 1 for cell in cells
        ]
    return list_lengths
