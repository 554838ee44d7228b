"""Tests for SetSketch, and for near-duplicate grouping against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from saldora.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from saldora.llm.queries import near_duplicate_components
from saldora.llm.set_sketch import JointLikelihood, ShingleSets, merge_sketches, sketch
from saldora.llm.tiles import LEFT, into_tiles
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    generate_words,
    table,
    with_conflicting_columns,
)


def build_sketches(*number_ranges, registers=200):
    texts = [" ".join(map(str, numbers)) for numbers in number_ranges]
    return sketch(ShingleSets.of(pa.array(texts), 1), registers)


def brute_force_near_duplicates(rows) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[s : s + 5]) for s in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations((n for n in shingles if shingles[n]), 2):
        if 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.randrange(3)}" if n in positions else word
        for n, word in enumerate(words)
    ]


def test_sketches_are_mergeable_and_independent_of_batching():
    left, right, union, empty = build_sketches(
        range(3), range(2, 90_000), range(90_000), []
    )
    assert (merge_sketches(left, right) == union).all() and (
        merge_sketches(left, empty) == left
    ).all()
    assert (build_sketches(range(3))[0] == left).all()


@pytest.mark.parametrize(
    ("size", "other_size", "common"), [(90, 90, 80), (900, 300, 200), (5, 5, 0)]
)
def test_jaccard_estimate_is_accurate_and_no_noisier_than_register_matching(
    size, other_size, common
):
    starts = range(0, 300 * 2000, 2000)
    left = build_sketches(*(range(s, s + size) for s in starts))
    right = build_sketches(
        *(range(s + size - common, s + size - common + other_size) for s in starts)
    )
    estimates = JointLikelihood(
        left, right, np.full(300, size), np.full(300, other_size)
    ).estimate()
    assert estimates.mean() == pytest.approx(
        common / (size + other_size - common), abs=0.006
    )
    assert estimates.std() <= (left == right).mean(axis=1).std() + 0.001


@pytest.mark.parametrize("broadcast_rows", [0, 200_000], ids=["salted", "broadcast"])
def test_groups_match_brute_force_with_small_tiles(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("saldora.operators.skew.BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("saldora.llm.near_duplicates.TILE_SKETCHES", 30)
    monkeypatch.setattr("saldora.llm.near_duplicates.TILE_TEXTS", 20)
    rng, base_words, chain_words = (
        random.Random(0),
        generate_words(100, 0),
        generate_words(120, 1),
    )
    texts = [
        " ".join(apply_random_edits(base_words, rng.randint(2, 4), rng))
        for _ in range(200)
    ]
    texts += [
        " ".join(chain_words := apply_random_edits(chain_words, 2, rng))
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(60, 2)} {generate_text(5 + n % 30, n + 10)}"
        for n in range(100)
    ]
    texts += [generate_text(30, 3)] * 150
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (44, 54, 67)]
    texts += [None, None, "", " ", "Few Words", "few\twords", "É", "é", "a a", "a a a"]
    texts += [
        generate_text(30_000, 4),
        generate_text(30_000, 4) + " end",
        generate_text(20_000, 4),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-50))
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(table(spark, rows), "kept", "load")
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_duplicates(rows)


def test_large_clusters_and_shared_passage_yield_at_most_two_candidate_families(
    spark, monkeypatch
):
    def spy_into_tiles(df):
        screened_rows.extend(
            df.filter(f"side = {LEFT}").collect() if "stray" in df.columns else []
        )
        return into_tiles(df)

    screened_rows = []
    monkeypatch.setattr("saldora.llm.near_duplicates.CROWD", 50)
    monkeypatch.setattr("saldora.llm.near_duplicates.into_tiles", spy_into_tiles)
    texts = [
        f"{generate_text(170, 1)} {generate_text(30, n % 2 + 2)} end{n}"
        for n in range(200)
    ]
    texts += [f"{generate_text(70, 4)} {generate_text(30, n + 5)}" for n in range(40)]
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(table(spark, rows))
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_duplicates(rows)
    assert len({row.family for row in screened_rows}) <= 2


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    expected = [(1, text_a), (4, None), (5, ""), (None, text_a)]
    rows = [
        *expected,
        (1, text_a),
        (2, text_a + " more"),
        (2, text_b),
        (3, text_b),
        (4, None),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "kept")
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        expected
    ) and preserves_conflicting_columns(actual)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
