"""Shingle sets and their SetSketches (Ertl, 2021).

Each element generates an exponentially distributed value per register. A register stores the
minimum, quantised to a level on a geometric scale. The sketch of a union is the elementwise maximum
of the levels, and the fraction of matching registers approximates the Jaccard similarity. Where
registers differ, knowing which one is greater improves the estimate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from saldora.llm.batches import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    run_ranges,
)
from saldora.llm.words import GOLDEN_RATIO_64, Words, mix64, sequence_hashes

# These parameters let 16-bit registers support sets of up to 10^18 elements.
BASE, RATE, TOP_LEVEL = 1.001, 20.0, 0xFFFF

POINTS_PER_BATCH = 1 << 16
BISECTION_STEPS = 12


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes for a batch of texts; set ``i`` starts at ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> ShingleSets:
        """Build a shingle set for each text, ignoring ASCII case.

        A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
        """
        words = Words(texts, fold_case=True)
        padding = shingle_words - 1
        padded_offsets = words.bounds + padding * np.arange(len(words.bounds))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
        counts = np.maximum(words.counts - padding, words.counts > 0)
        hashes = sequence_hashes(
            padded_hashes, concat_ranges(padded_offsets[:-1], counts), shingle_words
        )
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], counts_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set for equality checks."""
        spans = pairwise(self.bounds.tolist())
        return [xxhash.xxh3_128_digest(self.hashes[start:end]) for start, end in spans]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return exact intersection sizes for pairs of non-empty sets, pre-grouped by ``left``."""
        unique_hashes, element_ids = np.unique(self.hashes, return_inverse=True)
        in_left = np.zeros(len(unique_hashes), bool)
        sizes = self.sizes
        overlaps = np.zeros_like(left)
        for start, end in run_ranges(left):
            left_elements = element_ids[
                self.bounds[left[start]] : self.bounds[left[start] + 1]
            ]
            right_sets = right[start:end]
            in_left[left_elements] = True
            matches = in_left[
                element_ids[concat_ranges(self.bounds[right_sets], sizes[right_sets])]
            ]
            overlaps[start:end] = np.add.reduceat(
                matches, counts_to_offsets(sizes[right_sets])[:-1], dtype=np.int64
            )
            in_left[left_elements] = False
        return overlaps


def sketch(sets: ShingleSets, num_registers: int) -> np.ndarray:
    """Compute one row of register levels per set. An empty set produces all zeros.

    Each element seeds an ascending sequence of exponentially spaced points, each assigned to a
    random register. The sequence stops once it reaches the set's largest register minimum, so a
    large set needs little more than one point per element.
    """
    minima = np.full((len(sets.sizes), num_registers), np.inf)
    set_ids = np.repeat(np.arange(len(minima)), sets.sizes)
    seeds = sets.hashes
    last_points = np.zeros(len(set_ids))
    num_drawn = 0
    while len(seeds):
        batch_size = min(max(POINTS_PER_BATCH // len(seeds), 1), 2 * num_drawn + 1)
        increments = (
            np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        bits = mix64(increments[:, None] + seeds)
        points = -np.log((bits.astype(np.uint32) + 0.5) / 2**32)
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register_idx = ((bits >> 32) * np.uint64(num_registers) >> 32).view(
            np.int64
        ) + set_ids * num_registers
        np.minimum.at(minima.reshape(-1), register_idx.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        seeds = seeds[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        num_drawn += batch_size
    levels = 1 - np.log(minima / (RATE * num_registers)) / np.log(BASE)
    return np.clip(levels, 0, TOP_LEVEL).astype(np.uint16)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of the two underlying sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood of sketch pairs as a function of Jaccard similarity, given their set sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        size: np.ndarray,
        other_size: np.ndarray,
    ):
        num_greater = np.count_nonzero(left > right, axis=1)
        num_less = np.count_nonzero(left < right, axis=1)
        self._counts = np.array(
            [num_greater, num_less, left.shape[1] - num_greater - num_less]
        )
        self._shares = np.array([size, other_size]) / (size + other_size)

    def estimate(self) -> np.ndarray:
        """Estimate Jaccard similarity by bisecting for the maximum of the concave log-likelihood."""
        step = self._shares.min(axis=0) / self._shares.max(axis=0) / 2
        similarity = step.copy()
        for _ in range(BISECTION_STEPS):
            step /= 2
            similarity += step * np.sign(self._slope(similarity))
        return similarity

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        return (self._counts * np.log(self._chances(self._rests(similarity)))).sum(
            axis=0
        )

    def _slope(self, similarity: np.ndarray) -> np.ndarray:
        """Return the derivative of the log-likelihood, up to a positive factor."""
        complements = self._rests(similarity)
        ratios = self._counts / self._chances(complements)
        return ((ratios[2] - ratios[:2]) * self._shares[::-1] / complements).sum(axis=0)

    def _rests(self, similarity: np.ndarray | float) -> np.ndarray:
        return 1 - (self._shares - self._shares[::-1] * similarity) * (1 - 1 / BASE)

    @staticmethod
    def _chances(complements: np.ndarray) -> np.ndarray:
        """Return P(left > right), P(left < right) and P(left == right) for a single register."""
        unequal_probs = -np.log(complements) / np.log(BASE)
        return np.maximum(
            np.vstack([unequal_probs, 1 - unequal_probs.sum(axis=0)]), 1e-12
        )
