"""Vectorized hash functions; one Python call per word would be twenty times slower."""

from __future__ import annotations

import numpy as np
import xxhash

# Matches the seed of Spark's xxhash64, so that SQL can reproduce the hash of any string.
SEED = 42
# 2 ** 64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The five primes from the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32
_CHUNK_SIZE = 2**14


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integer arrays element-wise into 64-bit hashes that depend on argument order."""
    state = np.ones(1, np.uint64)
    for part in parts:
        state = (
            state * MULTIPLIER ^ np.asarray(part).astype(np.uint64, copy=False)
        ) * MULTIPLIER
        state ^= state >> 32
    return state


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each ``data[start:end]``, seeded with `SEED`."""
    lanes = np.frombuffer(data + bytes(16 - len(data) % 8), "<u8")
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE)
        hashes[chunk] = _xxh64_short(lanes, starts[chunk], ends[chunk] - starts[chunk])
    for row in np.flatnonzero(ends - starts >= 2 * _STRIPE_BYTES):
        hashes[row] = xxhash.xxh64_intdigest(data[starts[row] : ends[row]], SEED)
    return hashes


def _xxh64_short(
    lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    state = np.full(len(starts), SEED + _P5, np.uint64)
    stripe_rows = np.flatnonzero(sizes & _STRIPE_BYTES)
    if len(stripe_rows):
        state[stripe_rows] = _hash_stripe(lanes, starts[stripe_rows])
    state += sizes.view(np.uint64)
    starts = starts + (sizes & _STRIPE_BYTES)
    sizes = sizes & (_STRIPE_BYTES - 1)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(sizes >= offset + 8)
        mixed = state[rows] ^ _xxh64_round(0, _load(lanes, starts[rows] + offset))
        state[rows] = _rotate_left(mixed, 27) * _P1 + _P4

    tail = _load(lanes, starts + (sizes & ~7))
    state = np.where(
        sizes & 4,
        _rotate_left(state ^ (tail & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3,
        state,
    )
    tail >>= 8 * (sizes & 4).view(np.uint64)
    for offset in range(3):
        mixed = state ^ (tail >> 8 * offset & 0xFF) * _P5
        state = np.where(sizes & 3 > offset, _rotate_left(mixed, 11) * _P1, state)

    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _hash_stripe(lanes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    seeds = (SEED + _P1 + _P2, SEED + _P2, SEED, SEED - _P1)
    accumulators = [
        _xxh64_round(seed % 2**64, _load(lanes, starts + 8 * i))
        for i, seed in enumerate(seeds)
    ]
    state = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
    for acc in accumulators:
        state = (state ^ _xxh64_round(0, acc)) * _P1 + _P4
    return state


def _load(lanes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Load eight bytes at each byte offset by combining two aligned reads."""
    lane_indices = offsets >> 3
    shifts = 8 * (offsets & 7).view(np.uint64)
    return lanes[lane_indices] >> shifts | lanes[lane_indices + 1] << 64 - shifts


def _xxh64_round(state: int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(lane * _P2 + state, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
