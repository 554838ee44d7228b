"""Tests for source mixing by entropy balancing: targets, exponential tilting and rate rounding."""

import math
from collections import Counter, defaultdict

import pytest

from saldora.llm.mixing import compute_capped_targets, plan_mix, replicate_rows
from saldora.llm.queries import read_corpus, source_mix
from tests.llm.support import (
    preserves_conflicting_columns,
    uses_python_udf,
    table,
    with_conflicting_columns,
    split_words,
)

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"
ROWS = [
    *((n, "hot", 1 + n * 37 % 400) for n in range(1500)),
    *((n, "rare", 1 + n * 53 % 300) for n in range(1500, 2100)),
    *((n, None, 50) for n in range(2100, 2110)),
    *[
        (3000, "hot", 1_000_000),
        (3001, "unwanted", 9),
        (3002, "unwanted", 0),
        (3003, "rare", None),
    ],
    *[
        (None, "rare", 70),
        (3004, "rare", 80),
        (3004, "rare", 80),
        (3005, "wordless", 0),
    ],
]
WEIGHTS = {"hot": 2, "rare": 1, None: 1, "wordless": 1, "absent": 5}


def group_by_source(rows) -> dict:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


@pytest.fixture(scope="module")
def planned(spark):
    docs_df = with_conflicting_columns(
        table(spark, ROWS, SIZED_DOCS_SCHEMA), "Target", "copies", "tilt", "draw"
    )
    return plan_mix(docs_df, WEIGHTS, budget=0.3, max_copies=3)


def test_capped_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 40, "c": 950, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, 130, 2) == {
        "a": 20,
        "b": 220 / 3,
        "c": 110 / 3,
        "d": 0,
    }
    assert compute_capped_targets(sizes, weights, 1500, 2) == {
        "a": 20,
        "b": 80,
        "c": 1400,
        "d": 0,
    }
    assert compute_capped_targets(sizes, weights, 9000, 2) == {
        "a": 20,
        "b": 80,
        "c": 1900,
        "d": 0,
    }


def test_rates_meet_targets_and_are_exponentially_tilted(planned):
    rows_by_source = group_by_source(planned.filter("size > 0").collect())
    for rows in rows_by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=2e-4
        )
    for name, sign in (("hot", -1), ("rare", 1)):
        tilts = [
            math.log(row.rate) / row.size
            for row in rows_by_source[name]
            if 0 < row.rate < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts)) and tilts[0] * sign > 0


def test_rounded_rates_meet_targets_within_half_a_document(planned):
    for rows in group_by_source(planned.collect()).values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        assert (
            abs(sum(row.copies * (row.size or 0) for row in rows) - rows[0].target)
            <= 200
        )


def test_handles_edge_case_rows_and_conflicting_columns(planned):
    plan_rows = planned.collect()
    assert Counter(row[:3] for row in plan_rows) == Counter(
        ROWS
    ) and preserves_conflicting_columns(plan_rows)
    copies = {row.doc_id: row.copies for row in plan_rows}
    assert [copies[n] for n in (2100, 3001, 3002, 3003, 3005)] == [3, 0, 0, 1, 1]
    assert len({row.copies for row in plan_rows if row.doc_id == 3004}) == 1
    replicated_df = replicate_rows(planned)
    assert "rate" not in replicated_df.columns
    assert Counter(r.doc_id for r in replicated_df.collect()) == Counter(
        r.doc_id for r in plan_rows for _ in range(r.copies)
    )


def test_plan_is_independent_of_row_order_and_partitioning(spark, planned):
    rerun_df = plan_mix(
        table(spark, ROWS[::-1], SIZED_DOCS_SCHEMA, 7),
        WEIGHTS,
        budget=0.3,
        max_copies=3,
    )
    assert Counter(rerun_df.select("doc_id", "copies").collect()) == Counter(
        planned.select("doc_id", "copies").collect()
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        replicate_rows(plan_mix(table(spark, [], SIZED_DOCS_SCHEMA), [1])).collect()
        == []
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr("saldora.llm.mixing.MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2"):
        plan_mix(table(spark, ROWS, SIZED_DOCS_SCHEMA), [1])


def test_mixes_sample_corpus_without_python_udfs(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    assert not uses_python_udf(mix_df)
    docs_by_source = group_by_source(read_corpus(spark, sample_dir).collect())
    sizes = {
        name: sum(len(split_words(row.text)) for row in rows)
        for name, rows in docs_by_source.items()
    }
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes))}
    targets = compute_capped_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for name, rows in group_by_source(mix_df.collect()).items():
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[name], targets[name])
        }
        assert sum(row.taken for row in rows) == pytest.approx(targets[name], rel=0.05)
        assert all(row.taken <= 2 * row.size for row in rows)
