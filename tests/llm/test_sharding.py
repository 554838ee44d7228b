"""Tests for best-fit-decreasing sharding against a reference that assigns one group at a time."""

import math
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from saldora.llm.balanced_tree import BalancedTree
from saldora.llm.queries import document_shards, read_corpus
from saldora.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)
from tests.llm.support import (
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "doc_id bigint, size bigint, group string"
SIZES = st.lists(st.integers(1, 40), max_size=60)


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def get_validated_shard_sizes(assignments) -> list[int]:
    """Assert that shard IDs and slots are contiguous, and return each shard's size."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    assert all(
        sorted(r.slot for r in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [
        sum(max(row.size or 0, 0) for row in rows) for _, rows in sorted(shards.items())
    ]


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(0)
    tree = BalancedTree()
    keys = []
    for step in range(6000):
        tree.add(key := rng.choice([step, rng.randrange(500)]))
        insort(keys, key)
        if step % 3 == 0:
            index = bisect_left(keys, bound := rng.randrange(7000))
            assert tree.pop_ceiling(bound) == (
                keys.pop(index) if index < len(keys) else None
            )
    assert tree.height <= 1.45 * math.log2(len(keys))


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 90))
def test_best_fit_decreasing_matches_sequential_reference(sizes, capacity):
    free_space, expected = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, shard) for shard, free in enumerate(free_space) if free >= size
        ]
        free_space += [] if candidates else [capacity]
        shard = min(candidates)[1] if candidates else len(free_space) - 1
        free_space[shard] -= size
        expected.append((size, shard))
    plan = best_fit_decreasing(histogram(sizes), capacity)
    assert [(run.size, run.shard) for run in plan for _ in range(run.count)] == expected


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 9))
def test_min_capacity_respects_shard_count(sizes, shard_count):
    plan = best_fit_decreasing(
        histogram(sizes), find_min_capacity(histogram(sizes), shard_count)
    )
    assert all(run.shard < shard_count for run in plan)


def test_shards_colocate_groups_respect_capacity_and_can_be_written(spark, tmp_path):
    hot_rows = [(n, 900, "hot") for n in range(300)]
    regular_rows = [(n, 1 + n * 7919 % 20_011, str(n // 2)) for n in range(300, 900)]
    edge_case_rows = [
        (None, 5, None),
        (1000, None, None),
        (1001, -3, "x"),
        regular_rows[0],
        regular_rows[0],
    ]
    items_df = with_conflicting_columns(
        table(spark, hot_rows + regular_rows + edge_case_rows, ITEMS_SCHEMA),
        "Shard",
        "slot",
    )
    sharded_df = assign_shards(items_df, capacity=100_000)
    actual = sharded_df.collect()

    assert Counter(row[:3] for row in actual) == Counter(
        hot_rows + regular_rows + edge_case_rows
    )
    assert preserves_conflicting_columns(actual)
    assert len({(row.group, row.shard) for row in actual}) == len(
        {row.group for row in actual}
    )
    hot_shard_size, *other_sizes = get_validated_shard_sizes(actual)
    assert hot_shard_size == 270_000 and max(other_sizes) <= 100_000
    assert len(other_sizes) <= math.ceil(sum(other_sizes) / 100_000) + 1

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=0")).count() == 300


def test_handles_empty_input_and_rejects_invalid_limits(spark):
    assert assign_shards(table(spark, [], ITEMS_SCHEMA), shard_count=4).collect() == []
    for limits in ({}, {"capacity": 0}, {"capacity": 5, "shard_count": 2}):
        with pytest.raises(ValueError):
            assign_shards(table(spark, [], ITEMS_SCHEMA), **limits)


def test_splits_sample_corpus_into_40_balanced_shards(spark, sample_dir):
    texts = dict(read_corpus(spark, sample_dir).select("doc_id", "text").collect())
    actual = document_shards(spark, sample_dir).collect()
    sizes = get_validated_shard_sizes(actual)
    assert len(sizes) == 40 and max(sizes) < 1.02 * min(sizes)
    assert {row.doc_id: row.size for row in actual} == {
        n: len(t.encode()) + 16 for n, t in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )
