"""Suffix array and capped longest common prefix (LCP) array construction for one text shard.

Text is treated as cyclic, so every position starts a suffix of any length and no sentinel is needed.
"""

from __future__ import annotations

import numpy as np

from martkit.llm.spans import run_starts

# Rank queries for one symbol at both ends of an interval cost as much as scanning this many entries.
_RANK_COST = 3


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first ``depth`` bytes, using prefix doubling."""
    size = len(text)
    # Eight-byte prefixes sort lexicographically when read as big-endian integers.
    keys = np.ndarray(size, ">u8", np.resize(text, size + 7), strides=(1,)).astype(
        np.uint64
    )
    order, prefix_length = np.argsort(keys), 8
    sorted_keys = keys[order]
    while prefix_length < depth:
        ranks = np.zeros(size, np.int64)
        ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        order, sorted_keys = _sort_rank_pairs(ranks, np.roll(ranks, -prefix_length))
        prefix_length *= 2
    return order


def _sort_rank_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rank pairs and the sorted pairs packed into integer keys."""
    bits = len(first).bit_length()
    pairs = first << bits | second
    if 3 * bits >= 64:
        order = np.argsort(pairs)
        return order, pairs[order]
    # Packing the index into each key and sorting directly is several times faster than argsort.
    indexed_pairs = np.sort(pairs << bits | np.arange(len(pairs)))
    return indexed_pairs & 2**bits - 1, indexed_pairs >> bits


def build_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return each sorted suffix's LCP in bytes with its predecessor, capped at ``threshold``.

    ``bwt`` is the Burrows-Wheeler transform: the byte before each sorted suffix. Suffixes with a
    common prefix form an interval, and the first interval to end at an index determines its LCP.
    Intervals are extended backwards breadth-first, so values are found in increasing order.
    Intervals that yield no new value are pruned, and entries still unset at the threshold are at
    least that long (Beller, Gog, Ohlebusch and Schnattinger, 2013).
    """
    size = len(bwt)
    search = _BackwardSearch(bwt)
    lcp = np.full(size + 1, threshold, np.min_scalar_type(threshold))
    lcp[[0, size]] = 0
    next_lcp = lcp[1:]
    # Most intervals quickly shrink to a single suffix, so track those separately by index alone.
    lows = np.array([0])
    highs = np.array([size])
    singletons = np.zeros(0, np.intp)
    for length in range(threshold):
        lows, highs = search.extend(lows, highs)
        singletons = search.step_back[singletons]
        singletons = singletons.compress(next_lcp[singletons] == threshold)
        is_unset = lcp[highs] == threshold
        has_multiple = highs - lows > 1
        singletons = np.concatenate(
            [singletons, lows.compress(is_unset & ~has_multiple)]
        )
        active = np.flatnonzero(is_unset & has_multiple)
        lows, highs = lows[active], highs[active]
        if not len(highs) and not len(singletons):
            break
        lcp[highs] = next_lcp[singletons] = length
    return lcp[:-1]


class _BackwardSearch:
    """Backward search over a Burrows-Wheeler transform.

    ``step_back`` is the LF mapping, from a suffix's rank to that of the suffix one byte longer.
    """

    def __init__(self, bwt: np.ndarray) -> None:
        size = len(bwt)
        order = np.argsort(bwt, kind="stable")
        symbols = bwt[order].astype(np.intp)
        symbol_starts = run_starts(symbols)
        self._occurrences = symbols * size + order
        self._symbols = symbols[symbol_starts, None] * size
        self.step_back = np.empty(size, np.intp)
        self.step_back[order] = np.arange(size)
        previous, following = (
            np.roll(order.astype(np.int32), shift) for shift in (1, -1)
        )
        previous[symbol_starts], following[symbol_starts - 1] = -1, size
        self._previous_same, self._next_same = (
            previous[self.step_back],
            following[self.step_back],
        )

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals for all one-byte left extensions of the given intervals."""
        use_ranks = _RANK_COST * len(lows) * len(self._symbols) <= np.sum(highs - lows)
        return (
            self._by_ranks(lows, highs) if use_ranks else self._by_members(lows, highs)
        )

    def _by_ranks(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend using rank queries for every symbol at both bounds; best for a few wide intervals."""
        lows, highs = self._occurrences.searchsorted(
            [self._symbols + lows, self._symbols + highs]
        )
        return lows[lows < highs], highs[lows < highs]

    def _by_members(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend by LF-mapping each symbol's first and last occurrence in an interval to new bounds.

        Intervals of equal-length strings don't overlap, so sorting aligns the lower and upper bounds.
        """
        end_offsets = np.cumsum(highs - lows)
        start_flags = np.zeros(end_offsets[-1], np.intp)
        start_flags[end_offsets[:-1]] = 1
        interval_ids = np.cumsum(start_flags, out=start_flags)
        indices = (highs - end_offsets)[interval_ids]
        indices += np.arange(len(indices))
        first_indices = indices.compress(
            self._previous_same[indices] < lows.astype(np.int32)[interval_ids]
        )
        last_indices = indices.compress(
            self._next_same[indices] >= highs.astype(np.int32)[interval_ids]
        )
        return self._stepped_back(first_indices), self._stepped_back(last_indices) + 1

    def _stepped_back(self, places: np.ndarray) -> np.ndarray:
        return np.sort(self.step_back[places].astype(np.int32)).astype(np.intp)
