"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

There are at most `capacity` distinct lengths, and each pattern is repeated until one of its lengths
is exhausted. Runtime and plan size therefore depend on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from math import comb
from typing import NamedTuple

import numpy as np

_MAX_PARTS = 3


class Pattern(NamedTuple):
    """A combination of piece `lengths` that is used for `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that use each length, from 1 to `capacity`, exactly `counts[length]` times.

    Pairs of pieces that sum to `capacity` are packed first, which is always optimal. Each further
    sequence starts with the longest remaining piece, and its free space is looked up among the sums
    of one, two and three available lengths. Until there is a match, the longest piece that fits is
    added. Pieces whose sequence cannot be filled exactly fall back to best-fit packing.

    Exact fills can exhaust the short pieces and leave many of about half the capacity. If that
    takes more sequences, best fit is used for everything that remains after pairing instead.
    """
    stock = _Stock(counts, capacity)
    short_lengths = range(1, capacity // 2 + 1)
    pairs = [stock.use_up((capacity - length, length)) for length in short_lengths]
    remaining = {
        length: int(count) for length, count in enumerate(stock.counts) if count
    }
    plans = _pack_exact_then_best_fit(stock, capacity), best_fit(remaining, capacity)
    best_plan = min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))
    return [pair for pair in pairs if pair.repeats] + best_plan


def _pack_exact_then_best_fit(stock: "_Stock", capacity: int) -> list[Pattern]:
    exact_patterns, residual = [], {}
    while longest := stock.longest(capacity):
        if lengths := stock.exact_fill(capacity):
            exact_patterns.append(stock.use_up(lengths))
        else:
            residual[longest] = int(stock.counts[longest])
            stock.consume(longest, residual[longest])
    return exact_patterns + best_fit(residual, capacity)


class _Stock:
    """Counts of unassigned pieces by length, with an index of the sums of up to three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        # `_ways[k, total]` counts the ordered k-tuples of available lengths that sum to `total`.
        self._ways = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            if count:
                self.counts[length] = count
                self._reindex(length, +1)

    def longest(self, gap: int) -> int:
        """Return the longest available length that fits in `gap`, or 0 if there is none."""
        candidates = np.flatnonzero(self.counts[: gap + 1] > 0)
        return int(candidates[-1]) if len(candidates) else 0

    def exact_fill(self, gap: int) -> tuple[int, ...] | None:
        """Find available lengths that sum to `gap`, starting with the longest that fits."""
        selected, complement = [], None
        while complement is None and (length := self.longest(gap)):
            selected.append(length)
            self.counts[length] -= 1
            gap -= length
            options = (
                self._complement(gap, n_parts) for n_parts in range(_MAX_PARTS + 1)
            )
            complement = next(
                (option for option in options if option is not None), None
            )
        np.add.at(self.counts, selected, 1)
        return None if complement is None else (*selected, *complement)

    def use_up(self, lengths: tuple[int, ...]) -> Pattern:
        """Consume this combination of lengths as many times as possible and return its pattern."""
        required = Counter(lengths)
        repeats = min(
            int(self.counts[length]) // count for length, count in required.items()
        )
        for length, count in required.items() if repeats else ():
            self.consume(length, count * repeats)
        return Pattern(lengths, repeats)

    def consume(self, length: int, count: int) -> None:
        """Permanently remove `count` pieces of the given length."""
        self.counts[length] -= count
        if not self.counts[length]:
            self._reindex(length, -1)

    def _complement(self, gap: int, n_parts: int) -> tuple[int, ...] | None:
        """Find `n_parts` lengths that sum to `gap`. Prefer even splits to conserve short pieces."""
        if not self._ways[n_parts, gap]:
            return None
        if not n_parts:
            return ()
        min_length = -(-gap // n_parts)
        feasible = self._ways[n_parts - 1, gap - min_length :: -1] > 0
        for length in min_length + np.flatnonzero(
            feasible & (self.counts[min_length : gap + 1] > 0)
        ):
            self.counts[length] -= 1
            rest = self._complement(gap - length, n_parts - 1)
            self.counts[length] += 1
            if rest is not None:
                return (int(length), *rest)
        return None

    def _reindex(self, length: int, sign: int) -> None:
        """Add `length` to the sum index (+1) or remove it (-1), using the binomial theorem."""
        size = len(self.counts)
        for n_parts in range(_MAX_PARTS, 0, -1):
            for uses in range(1, min(n_parts, (size - 1) // length) + 1):
                rest_ways = self._ways[n_parts - uses, : size - uses * length]
                self._ways[n_parts, uses * length :] += (
                    sign**uses * comb(n_parts, uses) * rest_ways
                )


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces using best-fit decreasing, filling identical bins in bulk."""
    bins: list[tuple[int, tuple[int, ...], int]] = [
        (capacity, (), sum(counts.values()))
    ]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, lengths, repeats = bins.pop(bisect_left(bins, (length,)))
            per_bin = min(gap // length, remaining)
            n_filled = min(repeats, remaining // per_bin)
            insort(
                bins, (gap - per_bin * length, lengths + (length,) * per_bin, n_filled)
            )
            if n_filled < repeats:
                insort(bins, (gap, lengths, repeats - n_filled))
            remaining -= per_bin * n_filled
    return [Pattern(lengths, repeats) for _, lengths, repeats in bins if lengths]
