"""Suffix array for a single shard, built by prefix doubling."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from stemline.llm.blocks import run_start_mask

SEPARATOR = 0
NOT_FOUND = -1


class SuffixArray:
    """Suffix array whose ``order`` is lexicographic on the first ``depth`` symbols of each suffix.

    Symbols are positive integers, and every text in the shard must end with a SEPARATOR.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size = len(symbols)
        rank_bits = size.bit_length()
        self._symbols = symbols
        self._symbol_bits = max(int(symbols.max()).bit_length(), 1)
        self._gram_width = width = max((63 - rank_bits) // self._symbol_bits, 1)
        self._grams = keys = _pack_ngrams(symbols, width, self._symbol_bits)
        # Each level is (width, rank); suffixes share a rank if their first `width` symbols match.
        self._levels: list[tuple[int, np.ndarray]] = []
        self.order = np.empty(size, np.int64)

        rank = np.zeros(size + 1, np.int32)
        tied_suffixes = slots = np.arange(size)
        while True:
            permutation, keys = _stable_sort(keys)
            self.order[slots] = tied_suffixes = tied_suffixes[permutation]
            is_run_start = run_start_mask(keys)
            sorted_ranks = np.maximum.accumulate(slots * is_run_start) + 1
            rank[tied_suffixes] = sorted_ranks
            self._levels.append((width, rank))
            # Re-sort only the suffixes whose ranks are still tied.
            tied_indices = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
            if width >= depth or not len(tied_indices):
                break
            tied_suffixes = tied_suffixes[tied_indices]
            slots = slots[tied_indices]
            keys = sorted_ranks[tied_indices] << rank_bits | rank.take(
                tied_suffixes + width, mode="clip"
            )
            width, rank = 2 * width, rank.copy()

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes.

        Lengths are exact up to ``depth`` and the end of the text.
        """
        pairs, matches_by_level = np.arange(len(left)), []
        for width, rank in self._levels:
            pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
            matches_by_level.append((width, rank, pairs))
        left_pos, right_pos = left.copy(), right.copy()
        for width, rank, pairs in reversed(matches_by_level):
            same_rank = rank.take(left_pos[pairs], mode="clip") == rank.take(
                right_pos[pairs], mode="clip"
            )
            pairs = pairs[same_rank]
            left_pos[pairs] += width
            right_pos[pairs] += width
        diff_bits = self._grams.take(left_pos, mode="clip") ^ self._grams.take(
            right_pos, mode="clip"
        )
        place_values = 1 << self._symbol_bits * np.arange(self._gram_width)
        return (
            left_pos
            - left
            + self._gram_width
            - np.searchsorted(place_values, diff_bits, side="right")
        )

    def longest_previous_factors(
        self, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source position of the longest earlier match at each position.

        Only positions selected by ``mask`` are considered, and matches never cross a separator. The
        best match is the nearest earlier-starting suffix on either side in suffix order.
        """
        order = self.order[mask[self.order]]
        lengths = np.zeros(len(mask), np.int64)
        sources = np.full(len(mask), NOT_FOUND)
        for suffixes in (order, order[::-1]):
            nearest = _previous_smaller_indices(suffixes)
            found = np.flatnonzero(nearest != NOT_FOUND)
            later = suffixes[found]
            earlier = suffixes[nearest[found]]
            lcp = self.common_prefixes(later, earlier)
            improved = np.flatnonzero(lcp > lengths[later])
            lengths[later[improved]], sources[later[improved]] = (
                lcp[improved],
                earlier[improved],
            )
        ends = np.flatnonzero(self._symbols == SEPARATOR)
        remaining = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(mask))
        return np.minimum(lengths, remaining), sources

    def search(
        self, query: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Run a vectorised binary search for the longest match of every suffix of ``query``.

        Yields ``(length, starts, low, high)`` for length = 1, 2, ...: the query positions matching
        that many symbols, and their matching ranges in :attr:`order`. Every text in the query must
        end with NOT_FOUND and be no longer than ``depth``.
        """
        starts = np.flatnonzero(query != NOT_FOUND)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for n_matched in count():
            targets = query[starts + n_matched]
            low = self._first_at_least(targets, n_matched, low, high)
            high = self._first_at_least(targets + 1, n_matched, low, high)
            found = np.flatnonzero(low < high)
            if not len(found):
                return
            starts = starts[found]
            low = low[found]
            high = high[found]
            yield n_matched + 1, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            symbols = self._symbols.take(
                self.order.take(middle, mode="clip") + offset, mode="clip"
            )
            below_target = (symbols < targets) & (low < high)
            low = np.where(below_target, middle + 1, low)
            high = np.where(below_target, high, middle)
        return low


def _pack_ngrams(symbols: np.ndarray, width: int, symbol_bits: int) -> np.ndarray:
    """Bit-pack the ``width`` symbols starting at each position into one integer."""
    ngrams = np.zeros(len(symbols), np.int64)
    for offset in range(width):
        shifted = symbols[offset:]
        ngrams <<= symbol_bits
        ngrams[: len(shifted)] |= shifted
    return ngrams


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort permutation and the sorted keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        permutation = np.argsort(keys, kind="stable")
        return permutation, keys[permutation]
    # Packing the index into each key and sorting directly is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller value to the left of each value, or NOT_FOUND."""
    values = values.astype(np.int32)
    sparse_table = [np.concatenate([np.array([-1], np.int32), values])]
    while (span := 1 << (len(sparse_table) - 1)) < len(values):
        next_level = sparse_table[-1].copy()
        np.minimum(next_level[span:], sparse_table[-1][:-span], out=next_level[span:])
        sparse_table.append(next_level)
    nearest = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        nearest -= (sparse_table[level][nearest] > values) * (1 << level)
    return nearest - 1
