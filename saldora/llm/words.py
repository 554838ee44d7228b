"""Word splitting and n-gram hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from saldora.llm.batches import from_blobs, concat_ranges

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), WHITE_SPACE, " "))


def is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every bit affects all others."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


class Words:
    """The words in a batch of texts, indexed consecutively. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and at
    word ``bounds[t]``. ``fold_case`` lowercases A-Z.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, fold_case: bool = False):
        data, self.offsets = from_blobs(texts, np.uint8)
        if fold_case:
            data = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        self.data = data
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        return np.repeat(text_values, self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        sums = mix64(blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = concat_ranges(1, tail_counts) * 8
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(sums, word_idx, mix64(mix64(tail_blocks) + offsets.view(np.uint64)))
        return mix64(sums + lengths.view(np.uint64) * GOLDEN_RATIO_64)


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0):
    """Return a 64-bit hash of the ``length``-word n-gram at each of ``starts``.

    Different seeds give independent hashes.
    """
    positions = np.arange(1, length + 1, dtype=np.uint64) + np.uint64(seed << 32)
    total = np.zeros(len(starts), np.uint64)
    for offset, factor in enumerate(mix64(positions * GOLDEN_RATIO_64) | 1):
        total += hashes[offset:].take(starts) * factor
    return mix64(total)
