"""A hierarchical index of 64-bit fingerprints for Hamming search (Tang et al., 2015).

Fingerprints adjacent in Gray code order share many bits. Each node groups a few adjacent children
and factors out their common bits as a mask and a bit pattern. A query accumulates the Hamming
distance over each node's masked bits as it descends, and prunes a subtree as soon as the distance
exceeds the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.llm.spans import sizes_to_offsets, concat_ranges

_FANOUT = 4


def gray_rank(bits: Column) -> Column:
    """Return the rank of a 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


@dataclass
class _TreeLevel:
    """One tree level. Node ``n`` has children ``[children[n], children[n + 1])`` in the level below."""

    masks: np.ndarray
    patterns: np.ndarray
    children: np.ndarray


class GrayIndex:
    """An index over concatenated, non-empty pages of Gray-ordered fingerprints, one tree per page."""

    def __init__(self, fingerprints: np.ndarray, page_sizes: np.ndarray) -> None:
        count = len(fingerprints)
        level = _TreeLevel(
            ~np.zeros(count, np.uint64), fingerprints, np.arange(count + 1)
        )
        self._levels, sizes = [level], page_sizes
        while sizes.max() > 1:
            child_starts = np.flatnonzero(
                concat_ranges(np.zeros_like(sizes), sizes) % _FANOUT == 0
            )
            common_ones = np.bitwise_and.reduceat(
                level.patterns & level.masks, child_starts
            )
            common_zeros = np.bitwise_and.reduceat(
                ~level.patterns & level.masks, child_starts
            )
            child_counts = np.diff(child_starts, append=len(level.masks))
            parent_level = _TreeLevel(
                common_ones | common_zeros, common_ones, sizes_to_offsets(child_counts)
            )
            level.masks &= ~np.repeat(parent_level.masks, child_counts)
            self._levels.append(parent_level)
            level, sizes = parent_level, -(-sizes // _FANOUT)

    def search(
        self, queries: np.ndarray, pages: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with the fingerprints in its page within Hamming distance ``max_distance``."""
        nodes = pages
        distances = np.zeros(len(queries), np.uint8)
        for level in reversed(self._levels):
            distances += np.bitwise_count(
                (queries ^ level.patterns[nodes]) & level.masks[nodes]
            )
            candidates = np.flatnonzero(distances <= max_distance)
            starts = level.children[nodes[candidates]]
            ends = level.children[nodes[candidates] + 1]
            nodes = concat_ranges(starts, ends)
            candidates = np.repeat(candidates, ends - starts)
            queries = queries[candidates]
            distances = distances[candidates]
        return queries, self._levels[0].patterns[nodes]
