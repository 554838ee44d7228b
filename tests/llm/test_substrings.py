"""Tests for passage deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from saldora.llm.batches import BATCH_SETTING
from saldora.llm.queries import passage_dedup
from saldora.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support.running import settings


def brute_force_substring_dedup(rows, window: int) -> Counter:
    """Return a multiset with one (doc ID, word count, removed positions, kept words) per row."""
    docs = [(n, 2**63 if n is None else n, split_words(text)) for n, text in rows]
    first_seen = {}
    for _, sort_key, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(tuple(words[start : start + window]), sort_key)
    results = Counter()
    for doc_id, sort_key, words in docs:
        duplicate_starts = [
            s
            for s in range(len(words) - window + 1)
            if first_seen[tuple(words[s : s + window])] < sort_key
        ]
        removed = frozenset(
            p for start in duplicate_starts for p in range(start, start + window)
        )
        results[
            doc_id,
            len(words),
            removed,
            tuple(w for p, w in enumerate(words) if p not in removed),
        ] += 1
    return results


def summary(rows) -> Counter:
    results = Counter()
    for row in rows:
        removed = frozenset(
            p
            for start, length in row.removed_spans
            for p in range(start, start + length)
        )
        assert row.n_removed == len(removed)
        results[row.doc_id, row.n_words, removed, tuple(split_words(row.text))] += 1
    return results


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("window", [1, 9, 13, 50])
def test_detects_repeats_at_any_offset_unless_shorter_than_window(spark, window):
    rng, texts = random.Random(window), []
    for seed in range(300):
        passage = generate_words(window - seed % 3 + 1, seed)
        for copy in range(2):
            prefix, suffix = (
                generate_words(rng.choice([0, rng.randrange(40)]), f"{seed}{copy}{s}")
                for s in "ba"
            )
            texts.append(" ".join(prefix + passage + suffix))
    texts += [" ".join(rng.choices("ab", weights=[9, 1], k=90)) for _ in range(40)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-100))
    with settings(spark, {BATCH_SETTING: "3000"}):
        actual = remove_repeated_passages(
            table(spark, rows), window, block_bytes=20_000
        ).collect()
    assert summary(actual) == brute_force_substring_dedup(rows, window)


def test_handles_edge_case_rows_many_duplicates_and_conflicting_columns(spark):
    shared_text = generate_text(20, 1)
    long_text = generate_text(60_000, 2)
    rows = [(n, shared_text) for n in range(100, 400)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, shared_text),
        (5, f"{shared_text} {shared_text}"),
        (5, shared_text),
    ]
    rows += [(6, long_text), (6, long_text), (7, f"own {long_text[-5000:]}")]
    docs_df = with_conflicting_columns(table(spark, rows), "N_Words", "removed_spans")
    actual = remove_repeated_passages(docs_df, 13, block_bytes=50_000).collect()
    assert summary(actual) == brute_force_substring_dedup(
        rows, 13
    ) and preserves_conflicting_columns(actual)
    assert {row.doc_id: row.text for row in actual if row.n_words == 0} == {
        1: None,
        2: "",
        3: " \n",
    }


def test_preserves_text_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " Ü\ta\n\nb c  x\r\ny a b c "), (3, "A b c\n")]
    docs_df = table(spark, rows, "key bigint, body string").selectExpr("*", "0 as text")
    deduplicated_df = remove_repeated_passages(
        docs_df, 3, id_column="key", text_column="body"
    )
    assert sorted(deduplicated_df.select("key", "body", "text").collect()) == [
        (1, "a b c", 0),
        (2, " Ü\tx\r\ny ", 0),
        (3, "A b c\n", 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(spark, rows):
    deduplicated_df = remove_repeated_passages(table(spark, rows))
    assert summary(deduplicated_df.collect()) == brute_force_substring_dedup(rows, 50)
