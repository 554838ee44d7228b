"""Tests for each corpus pipeline stage, using the sample corpus plus synthetic documents."""

from collections import Counter

import pytest

import corpus_pipeline
from saldora.llm.queries import read_corpus
from saldora.session import checkpoint_as_table
from tests.llm.support import table, with_conflicting_columns, split_words

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN, COPY, NEAR_COPY, QUOTING, JUNK, NULL, EMPTY = range(10**6, 10**6 + 7)


@pytest.fixture(scope="module")
def added(spark, sample_dir):
    """Build synthetic texts from a high-quality document, reversed to avoid overlap with the sample."""
    labelled_df = read_corpus(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    words = split_words(
        labelled_df.filter("quality = 1").orderBy("n_chars", "doc_id").tail(1)[0].text
    )[::-1]
    return {
        CLEAN: " ".join(words[:400]),
        COPY: " ".join(words[:400]),
        NEAR_COPY: " ".join(words[:200] + words[201:400]),
        QUOTING: " ".join(words[500:600] + words[100:151] + words[600:700]),
        JUNK: " ".join(f"{word.upper()}!!" for word in words[700:900]),
        NULL: None,
        EMPTY: "",
    }


@pytest.fixture(scope="module")
def after(spark, sample_dir, added):
    rows = [
        (n, text, None, None, None if text is None else len(text))
        for n, text in added.items()
    ]
    docs_df = read_corpus(spark, sample_dir).union(
        table(spark, [*rows, rows[0]], CORPUS_SCHEMA)
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "size", "n_words", "copies", "kept"
    )
    stage_outputs = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = checkpoint_as_table(
            stage(spark, docs_df, sample_dir)
        )
    return stage_outputs


def added_rows(docs_df) -> list:
    return sorted(
        docs_df.filter(f"doc_id >= {CLEAN}").collect(), key=lambda row: row.doc_id
    )


def test_all_stages_except_last_preserve_schema(after):
    assert [df.dtypes for df in after.values()][:-1] == [after["input"].dtypes] * 5


def test_quality_filter_drops_only_low_quality_documents(spark, sample_dir, after):
    dropped_df = after["input"].join(after["quality"], "doc_id", "left_anti")
    assert [row.doc_id for row in added_rows(dropped_df)] == [JUNK]
    assert dropped_df.join(
        read_corpus(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    ).isEmpty()


def test_removes_exact_and_near_duplicates(after):
    assert [row.doc_id for row in added_rows(after["near_dedup"])] == [
        CLEAN,
        QUOTING,
        NULL,
        EMPTY,
    ]


def test_substring_dedup_removes_quoted_passage(after, added):
    words = split_words(added[QUOTING])
    expected_texts = [added[CLEAN], " ".join(words[:100] + words[151:]), None, ""]
    actual = [(row.text, row.n_chars) for row in added_rows(after["substring_dedup"])]
    assert actual == [
        (text, None if text is None else len(text)) for text in expected_texts
    ]


def test_mixing_increases_word_count_by_50_percent(after):
    input_word_count, mixed_word_count = (
        sum(len(split_words(row.text)) for row in after[name].collect())
        for name in ("substring_dedup", "mixing")
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, rel=0.01)


def test_packs_every_mixed_row(after):
    sequences = after["packing"].collect()
    packed_doc_counts = Counter(
        n
        for row in sequences
        for n, start in zip(row.doc_ids, row.starts)
        if start == 0
    )
    assert packed_doc_counts == Counter(row.doc_id for row in after["mixing"].collect())
    assert sum(row.n_tokens for row in sequences) > 0.98 * 1024 * len(sequences)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    table(spark, [], CORPUS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
