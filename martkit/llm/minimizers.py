"""Minimizer keys for fixed-length substrings, where adjacent substrings usually share a key.

The key is the hash of a long k-mer selected by the substring's content alone (the mod-minimizer
of Groot Koerkamp and Pibiri, 2024). Equal substrings have equal keys regardless of position, and
for 50-byte substrings the key changes only about once every 11 positions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from martkit.llm.hashing import MULTIPLIER, combine_hashes
from martkit.llm.spans import sizes_to_offsets, concat_ranges

MIN_LENGTH = 10
# Runs are split at multiples of 2 ** 12, bounding their length even for a single repeated byte.
_STRETCH_BITS = 12
_CHUNK_SIZE = 2**15


def find_minimizer_runs(texts: Sequence[bytes], length: int) -> pd.DataFrame:
    """Group each text's ``length``-byte substrings into consecutive runs with the same ``hash``.

    A run's substrings begin at offsets in ``[start, end)`` of the concatenated texts. They all
    belong to the text at index ``owner``, and to a single block of it, numbered by ``stretch``.
    """
    offsets = sizes_to_offsets([len(text) for text in texts])
    valid_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    total_bytes = int(offsets[-1])
    is_boundary = np.zeros(total_bytes + 1, bool)
    is_boundary[offsets] = is_boundary[valid_ends] = is_boundary[
        :: 2**_STRETCH_BITS
    ] = True
    data = b"".join([*texts, bytes(length)])

    starts, hashes = [], [np.zeros(0, np.uint64)]
    for chunk_offset in range(0, total_bytes, _CHUNK_SIZE):
        count = min(_CHUNK_SIZE, total_bytes - chunk_offset)
        words = np.ndarray(
            count + length - 8, "<u8", data, offset=chunk_offset, strides=(1,)
        ).copy()
        chunk_starts, chunk_hashes = _find_runs(
            words, length, is_boundary[chunk_offset : chunk_offset + count]
        )
        starts.append((chunk_offset + chunk_starts).astype(np.int32))
        hashes.append(chunk_hashes)
    bounds = np.concatenate([*starts, [total_bytes]], dtype=np.int32)
    start_indices, end_indices = np.searchsorted(
        bounds, np.array([offsets[:-1], valid_ends], np.int32)
    )
    valid_indices = concat_ranges(start_indices, end_indices)
    runs = {"hash": np.concatenate(hashes), "start": bounds[:-1], "end": bounds[1:]}
    runs = {name: values[valid_indices] for name, values in runs.items()}
    runs["owner"] = np.repeat(
        np.arange(len(texts), dtype=np.int32), end_indices - start_indices
    )
    runs["stretch"] = runs["owner"] + (runs["start"] >> _STRETCH_BITS)
    return pd.DataFrame(runs, copy=False)


def _find_runs(
    words: np.ndarray, length: int, is_boundary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start offset and key. A run starts at a key change or a boundary.

    ``words`` holds the 8-byte word at each position. Within a substring, the leftmost word with
    the minimum hash selects which of the first ``num_candidates`` positions the k-mer starts at.
    """
    count = len(is_boundary)
    num_candidates = (length - 7) // 3
    positions = np.arange(len(words), dtype=np.uint32)
    position_mask = np.uint32(2 ** len(words).bit_length() - 1)
    word_hashes = (words * MULTIPLIER >> 32).astype(np.uint32) & ~position_mask
    min_positions = (
        _sliding_min(word_hashes | positions, 3 * num_candidates)[:count]
        & position_mask
    )
    kmer_starts = (
        min_positions
        - (min_positions - positions[:count]) // num_candidates * num_candidates
    )
    run_starts = _find_run_boundaries(kmer_starts, is_boundary)
    selected = kmer_starts[run_starts].astype(np.intp)
    hashes = combine_hashes(
        *(
            words[offset:][selected]
            for offset in [*range(0, 2 * num_candidates, 8), 2 * num_candidates]
        )
    )
    change_indices = _find_run_boundaries(hashes, is_boundary[run_starts])
    return run_starts[change_indices], hashes[change_indices]


def _find_run_boundaries(values: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    is_run_start = is_boundary.copy()
    is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
