"""Half-open byte or word ranges over a batch of concatenated texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class Spans:
    """Sorted, non-overlapping ranges. Text ``i`` starts at offset ``firsts[i]``."""

    firsts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merged(
        cls, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Spans:
        """Merge overlapping or adjacent ranges per text. Ranges must not cross text boundaries."""
        order = np.argsort(starts)
        starts = starts[order].astype(np.int64)
        max_ends = np.maximum.accumulate(ends[order]).astype(np.int64)
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(
            text_offsets,
            text_indices[is_span_start],
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)],
        )

    def covered(self) -> np.ndarray:
        """Return the total span length for each text."""
        totals = np.bincount(self.owners, self.ends - self.starts, len(self.firsts) - 1)
        return totals.astype(np.int64)

    def within_texts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets relative to each span's own text."""
        return (
            self.starts - self.firsts[self.owners],
            self.ends - self.firsts[self.owners],
        )

    def by_text(self) -> pa.Array:
        """Return an Arrow array with one `SPANS_TYPE` value per text."""
        offsets = np.searchsorted(self.owners, np.arange(len(self.firsts))).astype(
            np.int32
        )
        spans = pa.StructArray.from_arrays(self.within_texts(), ["start", "end"])
        return pa.ListArray.from_arrays(offsets, spans)

    def cut_from(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return ``texts`` with these byte ranges removed."""
        cleaned_texts = list(texts)
        for text_index, spans in groupby(
            zip(self.owners, *self.within_texts()), itemgetter(0)
        ):
            _, starts, ends = zip(*spans)
            gaps = zip((0, *ends), (*starts, None))
            cleaned_texts[text_index] = b"".join(
                texts[text_index][start:end] for start, end in gaps
            )
        return cleaned_texts
