"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of piece lengths. A pattern is a multiset of lengths that fits within the
capacity. A linear program chooses how often to use each pattern, and a knapsack over its dual
prices finds improving patterns. The running time is bounded by the capacity, regardless of the
number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# Pricing stops at this optimality gap, or at an iteration limit that scales with the number of
# sequences. Every basis covers all pieces, so stopping early only increases padding.
RELATIVE_GAP = 2e-4
LEAST_PRICINGS = 150
SEQUENCES_PER_PRICING = 1000
MOST_PRICINGS = 20_000
PRICINGS_PER_INVERSION = 200
COLUMNS_PER_PRICING = 40
EPSILON = 1e-7

Pattern = tuple[int, ...]


def plan_patterns(demand: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return pattern counts that exactly meet the demand for every length.

    The LP solution is rounded down, then up where pieces remain. Any remaining demand is packed
    greedily.
    """
    remaining, plan = Counter(demand), Counter()

    def add_pattern(pattern: Pattern, repeats: float) -> None:
        required = Counter(pattern)
        repeats = int(
            min(
                repeats,
                *(remaining[length] // count for length, count in required.items()),
            )
        )
        remaining.subtract(
            {length: repeats * count for length, count in required.items()}
        )
        plan[pattern] += repeats

    solution = sorted(
        solve_relaxation(demand, capacity), key=lambda column: -(column[1] % 1)
    )
    for pattern, repeats in solution:
        add_pattern(pattern, repeats + EPSILON)
    for pattern, repeats in solution:
        add_pattern(pattern, round(repeats % 1))
    lengths = sorted(+remaining)
    while lengths:
        add_pattern(_greedy_pattern(lengths, capacity, remaining), np.inf)
        lengths = [length for length in lengths if remaining[length]]
    return +plan


def solve_relaxation(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, float]]:
    """Solve the LP relaxation and return each pattern with its fractional count."""
    if not demand:
        return []
    master = _RestrictedMaster(demand, capacity)
    lower_bound = sum(length * count for length, count in demand.items()) / capacity
    max_iterations = min(
        LEAST_PRICINGS + int(lower_bound) // SEQUENCES_PER_PRICING, MOST_PRICINGS
    )
    for iteration in range(max_iterations):
        if iteration % PRICINGS_PER_INVERSION == 0:
            master.invert()
        best_value, patterns = _solve_pricing_problem(
            master.lengths, master.prices, capacity
        )
        objective = master.times.sum()
        lower_bound = max(lower_bound, objective / best_value)
        if objective - lower_bound <= max(RELATIVE_GAP * objective, 0.5):
            break
        for pattern in patterns:
            master.offer(pattern)
    return list(zip(master.patterns, master.times.tolist()))


class _RestrictedMaster:
    """The restricted master problem, stored as a revised simplex basis."""

    def __init__(self, demand: Mapping[int, int], capacity: int):
        self.lengths = np.array(sorted(demand))
        self.patterns, repeats = map(list, zip(*_greedy_basis(demand, capacity)))
        self.times = np.array(repeats)
        self._inverse = self.prices = None

    def invert(self) -> None:
        """Recompute the basis inverse and dual prices to clear accumulated rounding error."""
        columns = [
            np.bincount(self._rows(p), minlength=len(self.lengths))
            for p in self.patterns
        ]
        self._inverse = np.linalg.inv(np.column_stack(columns))
        self.prices = self._inverse.sum(axis=0)

    def offer(self, pattern: Pattern) -> None:
        """Pivot ``pattern`` into the basis if it has a negative reduced cost."""
        rows = self._rows(pattern)
        gain = self.prices[rows].sum() - 1
        if gain <= EPSILON:
            return
        direction = self._inverse[:, rows].sum(axis=1)
        candidates = np.flatnonzero(direction > EPSILON)
        leaving = candidates[
            np.argmin((self.times[candidates] + EPSILON) / direction[candidates])
        ]
        step = self.times[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving].copy()
        pivot_row /= direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > EPSILON**2)
        self._inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        self.times = np.maximum(self.times - step * direction, 0)
        self._inverse[leaving] = pivot_row
        self.times[leaving], self.patterns[leaving] = step, pattern
        self.prices -= gain * pivot_row

    def _rows(self, pattern: Pattern) -> np.ndarray:
        return np.searchsorted(self.lengths, pattern)


def _solve_pricing_problem(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, list[Pattern]]:
    """Return the unbounded knapsack optimum and the best patterns for several starting pieces."""
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_piece = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        options = best_value[:size] + price_by_length[size:0:-1]
        remainder = int(options.argmax())
        best_value[size], last_piece[size] = options[remainder], size - remainder

    def build_pattern(first_piece: int) -> Pattern:
        pieces = [first_piece]
        remaining = capacity - first_piece
        while remaining:
            if price_by_length[last_piece[remaining]] > 0:
                pieces.append(last_piece[remaining])
            remaining -= last_piece[remaining]
        return tuple(sorted(pieces, reverse=True))

    top_indices = np.argsort(-(prices + best_value[capacity - lengths]))[
        :COLUMNS_PER_PRICING
    ]
    return best_value[capacity], [
        build_pattern(int(length)) for length in lengths[top_indices]
    ]


def _greedy_basis(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[Pattern, float]]:
    """Yield an initial basis. Each pattern exhausts a length, so they are linearly independent."""
    remaining = {length: float(count) for length, count in demand.items()}
    lengths = sorted(demand)
    while lengths:
        pattern = _greedy_pattern(lengths, capacity, demand)
        required = Counter(pattern)
        repeats, exhausted = min(
            (remaining[length] / count, length) for length, count in required.items()
        )
        for length, count in required.items():
            remaining[length] = max(remaining[length] - repeats * count, 0)
        lengths.remove(exhausted)
        yield pattern, repeats


def _greedy_pattern(
    lengths: list[int], free_space: int, available: Mapping[int, int]
) -> Pattern:
    """Build a pattern from the longest pieces that fit. ``lengths`` must be sorted ascending."""
    pattern, end = [], len(lengths)
    while end := bisect_right(lengths, free_space, hi=end):
        end -= 1
        count = min(free_space // lengths[end], available[lengths[end]])
        pattern += [lengths[end]] * count
        free_space -= lengths[end] * count
    return tuple(pattern)
