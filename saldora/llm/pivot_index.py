"""Exact maximum inner product search with a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance from it, and each pivot's vectors are
partitioned into annuli of increasing radius. By the triangle inequality, no vector is closer to a
query than the difference of their distances from the pivot. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this gives an upper bound on the scores in an annulus.

A first pass over the most promising annuli sets a score threshold for each query. A second pass
scans the rest in descending order of upper bound, stopping once the bound is below the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr
from pyspark.sql.types import IntegralType

from saldora.llm.vectors import (
    CellStore,
    Probe,
    Segment,
    SampledVectors,
    fit_centroids,
    top_k_indices,
    nearest_centroids,
    top_k_per_query,
    squared_norms,
    select_valid_vectors,
)
from saldora.session import checkpoint_as_table

ANNULI_PER_PIVOT = 4
MAX_PIVOTS = 4096

# Relative tolerance added to bounds so that rounding errors never prune a tie.
BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Pivots:
    """Pivot points and the boundary radii between each pivot's annuli."""

    points: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_pivots: int) -> Pivots:
        points = fit_centroids(sample, n_pivots)
        nearest = nearest_centroids(sample, points)
        radii = np.sqrt(squared_norms(sample - points[nearest]))
        quantiles = np.arange(1, ANNULI_PER_PIVOT) / ANNULI_PER_PIVOT
        edges = [
            np.quantile(np.append(radii[nearest == p], 0), quantiles)
            for p in range(len(points))
        ]
        return cls(points, np.array(edges))

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's annulus and its distance from that annulus's pivot."""
        nearest = nearest_centroids(vectors, self.points)
        radii = np.sqrt(squared_norms(vectors - self.points[nearest]))
        annulus = (radii[:, None] > self.edges[nearest]).sum(axis=1)
        return nearest * ANNULI_PER_PIVOT + annulus, radii


@dataclass(frozen=True)
class Annuli:
    """Per-annulus statistics: row count, minimum and maximum radius, and maximum squared norm."""

    pivots: np.ndarray
    sizes: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def promising(self, query: np.ndarray, min_rows: int) -> np.ndarray:
        """Return enough annuli of the highest-scoring pivots to cover at least ``min_rows``."""
        scores = np.repeat((self.pivots * query).sum(axis=1), ANNULI_PER_PIVOT)
        order = np.argsort(-scores, kind="stable")
        order = order[self.sizes[order] > 0]
        return order[
            : np.searchsorted(np.cumsum(self.sizes[order]), min_rows) + ANNULI_PER_PIVOT
        ]

    def bounds(self, query: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each annulus's pivot distance and upper bounds on ``|q|^2 + |x|^2`` and score."""
        distances = np.sqrt(
            squared_norms(self.pivots[cells // ANNULI_PER_PIVOT] - query)
        )
        gaps = distances - np.clip(distances, self.inner[cells], self.outer[cells])
        sq_norm_bounds = squared_norms(query) + self.longest[cells]
        sq_norm_bounds += BOUND_TOLERANCE * (
            sq_norm_bounds + np.square(distances + self.outer[cells])
        )
        return distances, sq_norm_bounds, (sq_norm_bounds - np.square(gaps)) / 2


@dataclass(frozen=True)
class PivotIndex:
    """An exact inner product index. Scores are exact integers for integer vectors, else doubles.

    Rows are excluded from both indexing and querying if their id is null or their vector is null,
    empty, has non-finite values, or differs from the most common dimension. Other columns are
    ignored.
    """

    store: CellStore
    annuli: Annuli
    element: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        sample_rows: int = 16_384,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> PivotIndex:
        """Fit pivots on at most ``sample_rows`` rows and index all valid rows."""
        is_integral = isinstance(
            df.schema[vector_column].dataType.elementType, IntegralType
        )
        element_type = "bigint" if is_integral else "double"
        sampled = SampledVectors.of(
            select_valid_vectors(df, id_column, vector_column, element_type),
            sample_rows,
        )
        pivots = Pivots.fit(
            sampled.sample, min(math.isqrt(sampled.count) // 8 + 1, MAX_PIVOTS)
        )
        cell_count = len(pivots.points) * ANNULI_PER_PIVOT
        store = CellStore.build(sampled, cell_count, pivots.locate)
        stats_df = store.entries.groupBy("cell").agg(
            count("*"),
            F.min("radius"),
            F.max("radius"),
            expr("max(aggregate(vector, 0d, (total, x) -> total + double(x) * x))"),
        )
        cell_stats = np.zeros((cell_count, 4))
        for cell, *values in stats_df.collect():
            cell_stats[cell] = values
        return cls(store, Annuli(pivots.points, *cell_stats.T), element_type)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the top ``k`` entries by inner product for each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Entries with the
        query's own id are excluded, and ties go to the smaller id. Duplicate entries may appear
        more than once. Queries are deduplicated by id, keeping the greatest vector. If there are
        fewer than ``k`` entries, all are returned. The result is empty if there are no entries or
        no queries. The search fails if integer vectors have norms so large that a score could
        overflow 64 bits.
        """
        annuli_broadcast = queries.sparkSession.sparkContext.broadcast(self.annuli)

        def select_initial_cells(query: Probe) -> np.ndarray:
            return annuli_broadcast.value.promising(query.vector, k + 1)

        def select_remaining_cells(query: Probe) -> np.ndarray:
            cells = np.setdiff1d(
                np.flatnonzero(annuli_broadcast.value.sizes),
                select_initial_cells(query),
            )
            *_, upper_bounds = annuli_broadcast.value.bounds(query.vector, cells)
            return cells if query.bar is None else cells[upper_bounds >= query.bar]

        def scan_cells(query: Probe, cells: np.ndarray, segment: Segment):
            return _search_cells(annuli_broadcast.value, query, cells, segment, k)

        valid_queries = select_valid_vectors(
            queries, id_column, vector_column, self.element
        )
        distinct_queries = checkpoint_as_table(
            self.store.distinct_queries(valid_queries)
        )
        first_pass = checkpoint_as_table(
            top_k_per_query(
                self.store.search(distinct_queries, select_initial_cells, scan_cells),
                desc("score"),
                k,
            )
        )
        thresholds = first_pass.filter(f"rank = {k}").selectExpr(
            "query_id as id", "score as bar"
        )
        second_pass = self.store.search(
            distinct_queries.join(thresholds, "id", "left"),
            select_remaining_cells,
            scan_cells,
        )
        return top_k_per_query(
            first_pass.drop("rank").unionByName(second_pass), desc("score"), k
        )


def _search_cells(
    annuli: Annuli, query: Probe, cells: np.ndarray, segment: Segment, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores in ``cells``, pruning by the k-th best score so far."""
    if query.vector.dtype.kind == "i":
        if squared_norms(query.vector) * annuli.longest[cells].max() > 2.0**125:
            raise OverflowError(f"scores of query {query.id} may not fit 64 bits")
    ids = np.zeros(0, np.int64)
    scores = np.zeros(0, query.vector.dtype)
    threshold = -math.inf if query.bar is None else query.bar
    distances, sq_norm_bounds, upper_bounds = annuli.bounds(query.vector, cells)
    starts, ends = segment.bounds(cells)
    for cell in np.argsort(-upper_bounds):
        if upper_bounds[cell] < threshold:
            break
        search_radius = math.sqrt(sq_norm_bounds[cell] - 2 * float(threshold))
        radii = segment.radii[starts[cell] : ends[cell]]
        low = starts[cell] + np.searchsorted(radii, distances[cell] - search_radius)
        high = starts[cell] + np.searchsorted(
            radii, distances[cell] + search_radius, "right"
        )
        cell_scores = np.einsum("ij,j->i", segment.vectors[low:high], query.vector)
        candidates = np.flatnonzero(
            (cell_scores >= threshold) & (segment.ids[low:high] != query.id)
        )
        if len(candidates):
            ids = np.append(ids, segment.ids[low + candidates])
            scores = np.append(scores, cell_scores[candidates])
            top_k = top_k_indices(-scores, ids, k)
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
    return ids, scores
