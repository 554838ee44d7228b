"""Test MultiIndex and PivotIndex against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from saldora.llm.multi_index import Codebooks, MultiIndex
from saldora.llm.pivot_index import PivotIndex
from saldora.llm.queries import nearest_neighbours, read_corpus, top_inner_products
from tests.llm.support import table, with_conflicting_columns

REALS, INTEGERS = (
    f"vec_id bigint, embedding array<{element_type}>"
    for element_type in ("double", "bigint")
)
INVALID_VECTORS = [
    None,
    [],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
    [1.0, 2.0, 3.0],
]


def generate_clustered_vectors(count: int) -> np.ndarray:
    """Generate integer-valued vectors around 20 centroids; every third row is identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 60, (20, 8))[rng.integers(20, size=count)] + rng.normal(
        0, 3, (count, 8)
    )
    vectors[::3] = vectors[0]
    return vectors.round()


def brute_force_neighbours(
    vectors: np.ndarray, cost_fn, step: int
) -> dict[int, list[tuple]]:
    costs = {
        query_id: cost_fn(vectors, vectors[query_id])
        for query_id in range(0, len(vectors), step)
    }
    return {
        query_id: [
            (i, row[i]) for i in np.argsort(row, kind="stable")[:11] if i != query_id
        ][:10]
        for query_id, row in costs.items()
    }


def distances(vectors, query):
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def collect_neighbour_lists(results_df) -> dict[int, list[tuple]]:
    neighbours = defaultdict(list)
    for row in sorted(results_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours[row.query_id])
    return neighbours


def recall(actual, expected) -> float:
    return np.mean(
        [
            len(set(actual[query_id]) & set(top_k)) / len(top_k)
            for query_id, top_k in expected.items()
        ]
    )


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr("saldora.llm.vectors.TILE_COMPONENTS", 8 * 200)
    monkeypatch.setattr("saldora.llm.vectors.TILE_QUERIES", 20)


def test_codebook_walk_visits_all_cells_in_ascending_distance_order():
    sample = np.random.default_rng(0).normal(size=(200, 7))
    codebooks = Codebooks.fit(sample, 9)
    cell_distances = np.add.outer(*codebooks.distances(sample[0])).ravel()
    assert list(codebooks.walk(sample[0])) == np.argsort(cell_distances).tolist()


def test_multi_index_has_high_recall_with_limited_candidates(spark, small_tiles):
    vectors = generate_clustered_vectors(3000)
    df = table(spark, enumerate(vectors.tolist()), REALS)
    index = MultiIndex.build(df, sample_rows=800)
    actual = collect_neighbour_lists(index.search(df.filter("vec_id % 20 = 0")))
    expected = brute_force_neighbours(vectors, distances, 20)
    assert index.cell_sizes.sum() == 3000 and index.list_length < 1500
    assert recall(actual, expected) >= 0.95 and actual[60] == expected[60]


def test_pivot_index_is_exact_and_prunes_cells(spark, small_tiles):
    vectors = generate_clustered_vectors(3000).astype(int)
    df = table(spark, enumerate(vectors.tolist()), INTEGERS)
    index = PivotIndex.build(df, sample_rows=800)
    expected = brute_force_neighbours(
        vectors, lambda candidates, query: -candidates @ query, 20
    )
    actual = collect_neighbour_lists(index.search(df.filter("vec_id % 20 = 0")))
    assert actual == {
        query_id: [(i, -cost) for i, cost in top_k]
        for query_id, top_k in expected.items()
    }
    cells = np.flatnonzero(index.annuli.sizes)
    assert (
        np.mean(
            [
                index.annuli.bounds(vectors[q], cells)[2] < top_k[-1][1]
                for q, top_k in actual.items()
            ]
        )
        > 0.3
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (MultiIndex, {1: [(2, 4.0), (2, 4.0), (3, 4.0)], 2: [(1, 4.0), (3, 8.0)]}),
        (
            PivotIndex,
            {
                0: [(1, 0.0), (2, 0.0), (2, 0.0), (3, 0.0)],
                1: [(2, 9.0), (2, 9.0), (3, 9.0), (0, 0.0)],
                2: [(1, 9.0), (0, 0.0), (3, -7.0)],
            },
        ),
    ],
)
def test_search_handles_invalid_vectors_ties_duplicates_and_few_candidates(
    spark, kind, expected
):
    valid = [
        (0, [0.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [3.0, -4.0]),
    ]
    invalid = [(None, [3.0, 0.0]), *enumerate(INVALID_VECTORS, start=-10)]
    df = with_conflicting_columns(
        table(spark, valid + invalid, REALS), "vector", "cell", "score", "bar"
    )
    assert (
        collect_neighbour_lists(kind.build(df).search(df.filter("nvl(vec_id, 0) != 3")))
        == expected
    )


@pytest.mark.parametrize("kind", [MultiIndex, PivotIndex])
def test_search_returns_no_rows_for_empty_index_or_queries(spark, kind):
    empty_df = table(spark, [], REALS)
    single_row_df = table(spark, [(1, [2.0])], REALS)
    assert kind.build(empty_df).search(single_row_df).collect() == []
    index = kind.build(single_row_df)
    assert (
        index.search(empty_df).collect() == index.search(single_row_df).collect() == []
    )


def test_pivot_index_raises_on_int64_score_overflow(spark):
    df = table(spark, [(1, [2**32]), (2, [2**32])], INTEGERS)
    with pytest.raises(PythonException, match="64 bits"):
        PivotIndex.build(df).search(df).collect()


def test_nearest_neighbours_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_corpus(spark, sample_dir, "embeddings").collect())
        ]
    )
    actual = collect_neighbour_lists(nearest_neighbours(spark, sample_dir))
    assert recall(actual, brute_force_neighbours(vectors, distances, 100)) >= 0.9
