"""Tokenize a batch of UTF-8 texts into words and hash word n-grams.

Word boundaries are defined by a ``bytes.translate`` table that maps separators to spaces.
The tables leave non-ASCII bytes unchanged, so those are always part of a word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from martkit.llm.hashing import combine_hashes, xxh64
from martkit.llm.spans import Spans, sizes_to_offsets

SPACE = ord(" ")
# Small enough for a batch's word hashes and sums to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**13


def ascii_table(transform: Callable[[bytes], bytes]) -> bytes:
    """Build a translation table that applies ``transform`` to each ASCII character."""
    return b"".join(transform(bytes([code])) for code in range(128)) + bytes(
        range(128, 256)
    )


PRESERVE_CASE = ascii_table(lambda char: b" " if char.isspace() else char)
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_ALPHANUMERIC = ascii_table(lambda char: char.lower() if char.isalnum() else b" ")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``data`` holds each word followed by one space. Word ``w`` starts at ``offsets[w]``, and text
    ``t`` spans words ``firsts[t]`` up to ``firsts[t + 1]``. ``written_firsts`` and ``written_ends``
    are the text start and word end offsets in the original texts joined by spaces.
    """

    texts: Sequence[bytes]
    data: bytes
    offsets: np.ndarray
    firsts: np.ndarray
    written_firsts: np.ndarray
    written_ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], table: bytes) -> TokenizedTexts:
        translated = np.frombuffer(b" ".join([*texts, b""]).translate(table), np.uint8)
        in_word = translated != SPACE
        after_word = np.roll(in_word, 1) & ~in_word
        data = translated[in_word | after_word]
        offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        word_ends = np.flatnonzero(after_word)
        first_word_indices = np.searchsorted(word_ends, text_starts)
        return cls(
            texts, data.tobytes(), offsets, first_word_indices, text_starts, word_ends
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The XXH64 hash of each word."""
        return xxh64(self.data, self.offsets[:-1], self.offsets[1:] - 1)

    def joined_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the XXH64 hash of each ``[start, end)`` word range, joined by single spaces."""
        return xxh64(self.data, self.offsets[starts], self.offsets[ends] - 1)

    def window_hashes(
        self, starts: np.ndarray, length: int, width: int = 1
    ) -> np.ndarray:
        """Return ``width`` rows of independent multilinear hashes of ``length`` words per start."""
        sums = np.zeros((width, len(starts)), np.uint64)
        factors = combine_hashes(np.arange(length)[:, None], np.arange(width)) | 1
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            for offset in range(length):
                sums[:, batch] += (
                    factors[offset, :, None] * self.hashes[offset:][starts[batch]]
                )
        return sums

    def without(self, spans: Spans) -> list[bytes]:
        """Return the original texts with the given word spans removed."""
        first_word_lengths = (
            self.offsets[spans.starts + 1] - self.offsets[spans.starts] - 1
        )
        starts = self.written_ends[spans.starts] - first_word_lengths
        ends = self.written_ends[spans.ends - 1]
        return Spans(self.written_firsts, spans.owners, starts, ends).cut_from(
            self.texts
        )
