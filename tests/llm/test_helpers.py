"""Tests for the word hashing, ranking, sampling and tiling helpers."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from saldora.llm.frames import bounded_sample, rank_within
from saldora.llm.tiles import LEFT, RIGHT, into_tiles, map_tiles
from saldora.llm.words import Words, normalise_whitespace, word_count
from tests.llm.support import table, split_words
from tests.support import running

TEXTS = st.lists(
    st.none() | st.text("ab\0é😀 \t\n\r\x0b\xa0\x1f", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_regex_split_and_hash_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "x" * position + "y" + "x" * (299 - position) for position in range(300)
    ]
    assert len(set(Words(pa.array(variants)).hashes)) == 300


def test_spark_word_splitting_matches_reference(spark):
    texts = [None, "", " \n", " a\x0bb\xa0c\r\n d ", "\x1fa\x1f"]
    result_df = table(spark, enumerate(texts)).select(
        "doc_id", word_count("text"), normalise_whitespace("text")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, len(split_words(text)), " ".join(split_words(text)))
        for n, text in enumerate(texts)
    ]


def test_hot_key_is_ranked_across_tasks_without_gaps(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id < 2900, 0, id % 3) as key", "id div 2 as id"
    )
    with running.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = rank_within(skewed_df, "key", ["id"], "rank")
        assert running.largest_task_share(ranked_df) < 0.5
    key_counts = Counter(row.key for row in skewed_df.collect())
    expected = [
        (key, rank)
        for key, count in sorted(key_counts.items())
        for rank in range(count)
    ]
    assert sorted((row.key, row["rank"]) for row in ranked_df.collect()) == expected


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n), ["id"], 40).collect() for n in (1, 7)
    )
    assert first == second and len(first) == 40
    assert bounded_sample(spark.range(30), ["id"], 40).count() == 30


def test_tiles_are_bounded_and_yield_each_pair_once(spark):
    group_sizes = {1: (90, 70), 2: (1, 2), 3: (4, 0), 4: (0, 50)}
    rows = [
        (group, side, n, 0.05)
        for group, sizes in group_sizes.items()
        for side in (LEFT, RIGHT)
        for n in range(sizes[side])
    ]

    def emit_pairs(tiles):
        for left, right in tiles.pairs():
            yield tiles["group"][left], tiles["id"][left], tiles["id"][right], np.full(
                len(left), len(tiles.rows)
            )

    tiled_df = into_tiles(
        table(spark, rows, "group bigint, side int, id bigint, load double")
    )
    with running.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs = map_tiles(
            tiled_df, emit_pairs, "group bigint, one bigint, other bigint, held bigint"
        ).collect()
    expected = [
        (group, *pair)
        for group, sizes in group_sizes.items()
        for pair in product(*map(range, sizes))
    ]
    assert sorted(row[:3] for row in pairs) == expected
    assert max(row.held for row in pairs) < 100
