"""Tests for the quality classifier, including its accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from saldora.llm.quality import fit_quality_model, score_quality
from saldora.llm.queries import quality_scores, read_corpus
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_words,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def made_up(seed: int) -> str:
    """Generate synthetic text. Odd seeds give low-quality text, either all caps or repetitive."""
    words = generate_words(60, seed)
    corrupted_variants = {
        1: [f"{word.upper()}!!" for word in words],
        3: np.repeat(words[:4], 15),
    }
    return " ".join(corrupted_variants.get(seed % 4, words))


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, made_up(n)) for n in range(80)] + [
        (80, None),
        (None, "x"),
        (0, made_up(0)),
    ]
    labels = [(n, 1 - n % 2) for n in range(81)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(table(spark, docs), "label", "quality"),
        with_conflicting_columns(table(spark, labels, LABELS_SCHEMA), "text"),
        steps=1500,
    )


def test_classifies_unseen_documents(model):
    scores = model.scores(pa.array([made_up(n) for n in range(100, 200)]))
    assert scores[0::2].min() > 0.7 and scores[1::2].max() < 0.3


def test_score_uses_full_text_and_is_independent_of_batching(model):
    text_with_clean_prefix = made_up(0) + f" {made_up(1)}" * 3000
    texts = [made_up(2), "", text_with_clean_prefix, "a", None, made_up(2)]
    batch_scores = model.scores(pa.array(texts))
    assert batch_scores.tolist() == [
        model.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert batch_scores[2] < 0.3 and batch_scores[1] == batch_scores[4]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [(1, None), (2, ""), (None, made_up(1)), (3, made_up(2)), (3, made_up(2))]
    actual = score_quality(
        with_conflicting_columns(table(spark, rows), "score"), model
    ).collect()
    assert len(actual) == 5 and preserves_conflicting_columns(actual)
    assert all(0 <= row.score <= 1 for row in actual)
    assert score_quality(table(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "docs", [[], [(1, "longer than the sample may be")]], ids=["none", "too long"]
)
def test_scores_are_neutral_without_training_examples(spark, docs):
    untrained_model = fit_quality_model(
        table(spark, docs), table(spark, [(1, 0)], LABELS_SCHEMA), max_bytes=10
    )
    assert untrained_model.scores(pa.array(["any text", None])).tolist() == [0.5, 0.5]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert len(scored) == read_corpus(spark, sample_dir).count()
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    labels = read_corpus(spark, sample_dir, "labels").collect()
    is_correct = [
        scored[n].predicted == quality for n, quality, _ in labels if scored[n].held_out
    ]
    assert np.mean(is_correct) >= 0.97
