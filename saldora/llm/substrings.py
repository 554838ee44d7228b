"""Cross-document passage deduplication using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences cover every residue modulo a
period. Whatever the offset between two copies of a passage, within one period they reach a word
whose position is in the cover for both. It is therefore enough to hash short n-grams (*anchors*) at
those positions: any window shared by two documents contains a shared anchor. Shared anchors are
expanded to the windows that contain them, and each window is kept in the document with the lowest id.

Texts are shuffled once, into blocks of a few megabytes. A block emits each distinct hash once, in
packed arrays, so even a passage in a third of all documents costs only one entry per block, and
documents are never compared pairwise.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from saldora.llm.batches import (
    arrow_schema,
    counts_to_offsets,
    from_blobs,
    prepare_workers,
    concat_ranges,
    run_start_mask,
    to_blobs,
)
from saldora.llm.frames import carried, column
from saldora.llm.words import Words, sequence_hashes

# Perfect difference sets keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would match by chance.
MIN_ANCHOR_WORDS = 7
BLOCK_BYTES = 4 << 20

ANCHOR_SCHEMA = "bucket int, block int, keys binary"
CANDIDATE_SCHEMA = (
    "bucket int, block int, hashes binary, checks binary, owners binary, starts binary"
)
MATCH_SCHEMA = "block int, are_echoes boolean, starts binary"
RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<first_word: bigint, words: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Returns ``docs`` with the deduplicated text, the original word count ``n_words``, ``n_removed``
    and ``removed_spans``; existing columns with those names are overwritten. Each span is removed
    with its trailing whitespace, and the rest of the text is unchanged. Windows are matched on the
    original input using 96-bit fingerprints.

    Repeats within a document, or between rows with the same id, are kept. Null ids sort last. Null
    text stays null and, like empty text, has no words. Long texts are searched in full within a
    single block. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = docs.sparkSession
    prepare_workers(spark)
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    rows = docs.select(
        carried(docs.withColumn(text_column, lit("")), without=result_schema.names[1:]),
        coalesce(column(id_column).cast("long"), lit(2**63 - 1)).alias("id"),
        column(text_column).alias("text"),
    ).withColumn("version", xxhash64("id", "text"))
    total_bytes = (
        rows.select(expr("sum(nvl(octet_length(text), 0) + 64L)")).first()[0] or 0
    )
    search = _PassageSearch(
        window, max(total_bytes // block_bytes, spark.sparkContext.defaultParallelism)
    )
    blocks = rows.withColumn("block", pmod("version", lit(search.blocks)).cast("int"))

    def cogroup_with_blocks(
        df: DataFrame, func: Callable, schema: StructType
    ) -> DataFrame:
        pa_schema = to_arrow_schema(schema)
        cogrouped = blocks.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda texts, group: pa.table(
                func(_Block(search, texts), group), schema=pa_schema
            ),
            schema,
        )

    def map_groups(key: str, df: DataFrame, func: Callable, ddl: str) -> DataFrame:
        pa_schema = arrow_schema(ddl)
        return df.groupBy(key).applyInArrow(
            lambda group: pa.table(func(group), schema=pa_schema), ddl
        )

    anchors = map_groups(
        "block",
        blocks,
        lambda texts: _Block(search, texts).distinct_anchors(),
        ANCHOR_SCHEMA,
    )
    shared_anchors = map_groups("bucket", anchors, _find_shared_anchors, ANCHOR_SCHEMA)
    candidates = cogroup_with_blocks(
        shared_anchors, _Block.claims, StructType.fromDDL(CANDIDATE_SCHEMA)
    )
    matches = map_groups("bucket", candidates, _resolve_duplicates, MATCH_SCHEMA)
    deduped = cogroup_with_blocks(
        matches, _Block.cut, StructType([rows.schema["row"], *result_schema])
    )
    updated_row = col("row").withField(f"`{text_column}`", col("text"))
    return deduped.withColumn("row", updated_row).select(
        "row.*", *result_schema.names[1:]
    )


@dataclass(frozen=True)
class _PassageSearch:
    window: int
    blocks: int

    @property
    def period(self) -> int:
        return max(
            p
            for p in DIFFERENCE_COVERS
            if p == 1 or self.window - p + 1 >= MIN_ANCHOR_WORDS
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def bucket_and_key(self, hashes: np.ndarray) -> np.ndarray:
        """Replace each hash's upper 32 bits with a bucket id, using as many buckets as blocks."""
        return ((hashes >> 32) * np.uint64(self.blocks) >> 32 << 32) | (
            hashes & 0xFFFFFFFF
        )


class _Block:
    """One block's documents, sorted deterministically so word indices are stable across passes."""

    def __init__(self, search: _PassageSearch, texts: pa.Table):
        self.search = search
        self.rows = texts.sort_by([("id", "ascending"), ("version", "ascending")])
        self.number = texts["block"][0].as_py()
        self.words = Words(self.rows["text"])

    @cached_property
    def owners(self) -> np.ndarray:
        return self.words.per_word(self.rows["id"].to_numpy())

    def distinct_anchors(self) -> list:
        anchors = np.sort(self._anchors()[1])
        anchors = anchors[run_start_mask(anchors)]
        return self._by_bucket(anchors >> 32, anchors.astype(np.uint32))

    def claims(self, shared_anchors: pa.Table) -> list:
        """Expand anchors repeated within or across blocks into candidate duplicate windows.

        Only a window's first occurrence in the block becomes a candidate. Later occurrences (local
        duplicates) are packed into one row in a negative bucket reserved for this block, which
        ``_resolve_duplicates`` passes through without decoding.
        """
        starts = self._windows_around(self._repeated_anchors(shared_anchors))
        hashes, checksums = (
            sequence_hashes(self.words.hashes, starts, self.search.window, seed)
            for seed in (1, 2)
        )
        checksums = self.search.bucket_and_key(checksums)
        order = np.lexsort((hashes, checksums))
        starts, hashes, checksums = (
            starts[order].astype(np.uint32),
            hashes[order],
            checksums[order],
        )
        is_first = run_start_mask(checksums, hashes)
        local_duplicates = np.column_stack(
            [starts, starts[is_first][np.cumsum(is_first) - 1]]
        )[~is_first]
        starts, hashes, checksums = (
            starts[is_first],
            hashes[is_first],
            checksums[is_first],
        )
        candidates = self._by_bucket(
            checksums >> 32,
            hashes,
            checksums.astype(np.uint32),
            self.owners[starts],
            starts,
        )
        passthrough_row = [
            -1 - self.number,
            self.number,
            None,
            None,
            None,
            local_duplicates.tobytes(),
        ]
        return [
            pa.concat_arrays([c, pa.array([v], c.type)])
            for c, v in zip(candidates, passthrough_row)
        ]

    def cut(self, matches: pa.Table) -> list:
        """Remove all copies of windows that occur in a lower-id document, in this or another block."""
        cross_block_starts, _ = from_blobs(
            matches.filter(~pc.field("are_echoes"))["starts"], np.uint32
        )
        local_duplicates, _ = from_blobs(
            matches.filter(pc.field("are_echoes"))["starts"], np.uint32
        )
        copies, originals = local_duplicates.reshape(-1, 2).T
        remove_mask = np.zeros(len(self.words), bool)
        remove_mask[cross_block_starts] = True
        remove_mask[copies] = remove_mask[originals] | (
            self.owners[copies] > self.owners[originals]
        )
        return self._without(*self._spans(np.flatnonzero(remove_mask)))

    def _anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all anchors."""
        search, words = self.search, self.words
        counts = np.maximum(words.counts - search.anchor_words + 1, 0)
        in_cover = np.isin(np.arange(search.period), DIFFERENCE_COVERS[search.period])
        starts = concat_ranges(words.bounds[:-1], counts)[
            in_cover[concat_ranges(0, counts) % search.period]
        ]
        hashes = sequence_hashes(words.hashes, starts, search.anchor_words)
        return starts, search.bucket_and_key(hashes)

    def _repeated_anchors(self, shared_anchors: pa.Table) -> np.ndarray:
        keys, offsets = from_blobs(shared_anchors["keys"], np.uint32)
        buckets = np.repeat(
            shared_anchors["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        starts, anchors = self._anchors()
        return starts[
            _duplicate_mask(np.append(anchors, buckets << 32 | keys))[: len(starts)]
        ]

    def _windows_around(self, anchor_starts: np.ndarray) -> np.ndarray:
        """Return the start positions of all full windows that contain one of the given anchors."""
        words, period = self.words, self.search.period
        has_anchor = np.zeros(len(words) + period, bool)
        for shift in range(period):
            has_anchor[anchor_starts - shift] = True
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.search.window + 1, 0)
        )
        return window_starts[has_anchor[window_starts]]

    def _by_bucket(self, buckets: np.ndarray, *columns: np.ndarray) -> list:
        """Build one row per run of equal ``buckets``, packing each column's values into a blob."""
        offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
        bucket_ids = buckets[offsets[:-1]].astype(np.int32)
        key_columns = [
            pa.array(bucket_ids),
            pa.array(np.full_like(bucket_ids, self.number)),
        ]
        return key_columns + [to_blobs(values, offsets) for values in columns]

    def _spans(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent windows into spans of (document index, start, end)."""
        doc_idx = np.searchsorted(self.words.bounds, starts, "right") - 1
        is_new_span = run_start_mask(doc_idx)
        is_new_span[1:] |= np.diff(starts) > self.search.window
        return (
            doc_idx[is_new_span],
            starts[is_new_span],
            starts[np.roll(is_new_span, -1)] + self.search.window,
        )

    def _without(
        self, doc_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list:
        words = self.words
        byte_starts = words.starts[starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends], words.offsets[doc_idx + 1]
        )
        boundaries = np.r_[
            0, np.column_stack([byte_starts, byte_ends]).ravel(), len(words.data)
        ]
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(words.offsets)))
        texts = to_blobs(
            words.data[keep_mask],
            words.offsets - counts_to_offsets(byte_ends - byte_starts)[span_offsets],
        )
        spans = pa.StructArray.from_arrays(
            [starts - words.bounds[doc_idx], ends - starts], ["first_word", "words"]
        )
        return [
            self.rows["row"],
            pc.if_else(self.rows["text"].is_valid(), texts.view(pa.string()), None),
            words.counts,
            np.diff(counts_to_offsets(ends - starts)[span_offsets]),
            pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        ]


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_first = run_start_mask(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~(is_first & np.roll(is_first, -1))
    return is_duplicate


def _find_shared_anchors(bucket: pa.Table) -> list:
    """Return each block's anchors that also occur in another block."""
    keys, offsets = from_blobs(bucket["keys"], np.uint32)
    is_shared = _duplicate_mask(keys)
    return [
        bucket["bucket"],
        bucket["block"],
        to_blobs(keys[is_shared], counts_to_offsets(is_shared)[offsets]),
    ]


def _resolve_duplicates(bucket: pa.Table) -> list:
    """Return each block's candidate windows that also occur in a document with a lower id."""
    if bucket["bucket"][0].as_py() < 0:
        return [bucket["block"], [True], bucket["starts"]]
    starts, offsets = from_blobs(bucket["starts"], np.uint32)
    hashes, checksums, doc_ids = (
        from_blobs(bucket[name], dtype)[0]
        for name, dtype in (
            ("hashes", np.uint64),
            ("checks", np.uint32),
            ("owners", np.int64),
        )
    )
    order = np.lexsort((checksums, hashes))
    is_first = run_start_mask(hashes[order], checksums[order])
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_first))
    remove_mask = np.empty(len(order), bool)
    remove_mask[order] = doc_ids[order] > min_doc_ids[np.cumsum(is_first) - 1]
    return [
        bucket["block"],
        [False] * len(bucket),
        to_blobs(starts[remove_mask], counts_to_offsets(remove_mask)[offsets]),
    ]
