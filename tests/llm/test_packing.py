"""Tests for tokenisation, cutting-stock planning and lossless sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from saldora.llm.cutting_stock import plan_patterns, solve_relaxation
from saldora.llm.packing import assemble_sequences, place_pieces, tokenise_into_pieces
from saldora.llm.queries import packed_pieces, read_corpus, tokenizer_file
from saldora.llm.tokens import CachingEncoder
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab.,!'<|1 \n\t\r\x0b\x1c\x85\xa0 　é×я語😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_validated_sequence_lengths(placements) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, and return each sequence's length."""
    end_offsets = Counter()
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


def unpack_token_ids(placed_df, length: int) -> dict[int | None, list[int]]:
    """Assemble the sequences, check their padding, and return each document's token IDs."""
    pieces_by_doc = defaultdict(list)
    for row in assemble_sequences(placed_df, length, pad_id=70_000).collect():
        *pieces, padding = np.split(
            np.frombuffer(row.input_ids, "<u4"), np.cumsum(row.lengths)
        )
        assert padding.tolist() == [70_000] * (length - row.n_tokens)
        for doc_id, start, ids in zip(row.doc_ids, row.starts, pieces):
            pieces_by_doc[doc_id].append((start, ids.tolist()))
    return {
        n: [i for _, ids in sorted(pieces) for i in ids]
        for n, pieces in pieces_by_doc.items()
    }


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_uncached_tokenizer(name, monkeypatch):
    monkeypatch.setattr("saldora.llm.tokens.MEMORY_BYTES", 20_000)
    tokenizer_json = Path(tokenizer_file()).with_name(name).read_text()
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json)
    for size in (0, 500, 500, 3, 2000):
        texts = [
            None,
            "",
            *("".join(rng.choices(FRAGMENTS, k=20)) for _ in range(size)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            encode_token_ids(tokenizer, t) for t in texts
        ]


def test_column_generation_outperforms_greedy_packing():
    """Solve the classic worst case for first-fit decreasing, which needs 11,000 sequences."""
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert plan_patterns(demand, 100) == {(51, 26, 23): 6000, (27, 27, 23, 23): 3000}


def test_lp_relaxation_reaches_known_optimum():
    solution = solve_relaxation({45: 9700, 36: 61_000, 31: 39_500, 14: 21_100}, 100)
    assert sum(count for _, count in solution) == pytest.approx(45_225)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plan_meets_demand_exactly(demand):
    plan = plan_patterns(demand, 64)
    planned_counts = Counter()
    for pattern, count in plan.items():
        assert sum(pattern) <= 64
        for length in pattern:
            planned_counts[length] += count
    assert planned_counts == demand


@pytest.mark.parametrize("length", [64, 5000])
def test_documents_round_trip_through_packing(spark, length):
    rows = [(n, generate_text(n * 7 % 90, n)) for n in range(200)] + [
        (n, "the same") for n in range(200, 400)
    ]
    rows += [
        (400, None),
        (401, ""),
        (None, "no id"),
        (402, generate_text(20_000, 0)),
        *[(403, "twice")] * 2,
    ]
    pieces_df = tokenise_into_pieces(
        with_conflicting_columns(table(spark, rows), "start"),
        tokenizer_file(),
        length,
        9,
    )
    placed_df = place_pieces(
        with_conflicting_columns(pieces_df, "units", "Offset"), length
    )
    assert preserves_conflicting_columns(actual := placed_df.collect())
    assert max(get_validated_sequence_lengths(actual)) <= length
    assert (
        len(get_validated_sequence_lengths(actual))
        <= 1.02 * sum(get_validated_sequence_lengths(actual)) / length + 1
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert unpack_token_ids(placed_df, length) == {
        n: [*encode_token_ids(tokenizer, text), 9] * count
        for (n, text), count in Counter(rows).items()
    }


@pytest.mark.parametrize("length, max_padding", [(1024, 0.01), (64, 0), (5003, 0.01)])
def test_splits_pieces_to_meet_padding_limit(spark, length, max_padding):
    rng = random.Random(length)
    length_ratios = (
        [0.6] * 150 + [rng.uniform(0.5, 1) for _ in range(100)] + [0, 0.1, 0.1, 2.7]
    )
    rows = [
        (n, " a b c" * int(ratio * length / 3)) for n, ratio in enumerate(length_ratios)
    ]
    pieces_df = tokenise_into_pieces(table(spark, rows), tokenizer_file(), length, 9)
    placed_df = place_pieces(
        with_conflicting_columns(pieces_df, "run", "low"), length, max_padding
    )
    assert preserves_conflicting_columns(actual := placed_df.collect())
    assert max(get_validated_sequence_lengths(actual)) <= length
    assert len(get_validated_sequence_lengths(actual)) <= math.ceil(
        sum(get_validated_sequence_lengths(actual)) / length / (1 - max_padding)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert unpack_token_ids(placed_df, length) == {
        n: [*encode_token_ids(tokenizer, text), 9] for n, text in rows
    }


def test_does_not_split_pieces_without_padding_limit(spark):
    pieces_df = spark.range(30).selectExpr(
        "id as doc_id", "0L as start", "40L as length"
    )
    assert (
        get_validated_sequence_lengths(place_pieces(pieces_df, 64).collect())
        == [40] * 30
    )
    with pytest.raises(ValueError, match="share"):
        place_pieces(pieces_df, 64, max_padding=5)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    empty_df = place_pieces(
        tokenise_into_pieces(table(spark, []), tokenizer_file(), 64, 0), 64
    )
    assert assemble_sequences(empty_df, 64, 0).collect() == []
    pieces_df = table(
        spark, [(1, 0, 65), (2, 0, None)], "doc_id bigint, start bigint, length bigint"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(pieces_df, 64)


def test_packs_sample_corpus_with_low_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for row in read_corpus(spark, sample_dir).collect():
        ids = np.array([*encode_token_ids(tokenizer, row.text), 0], "<u4")
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append(
                (row.doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            )
    actual = packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert max(get_validated_sequence_lengths(actual)) == 1024
    assert len(get_validated_sequence_lengths(actual)) <= math.ceil(
        1.01 * sum(get_validated_sequence_lengths(actual)) / 1024
    )
