"""Removal of long duplicate word sequences, using difference-cover anchors.

A difference cover is a set of residues whose differences include every value modulo a period. For
any two identical windows, some shift smaller than the period therefore moves both starts onto the
cover. It is enough to hash one anchor (an n-gram about one period shorter than a window) at each
cover position (5 of every 21 words for 35-word windows) and extend only the duplicate anchors.

Occurrences are never compared pairwise. Each anchor is extended to every full window containing it,
and identical windows are grouped by their 128-bit hash. Each block emits a hash only once, so even
a passage found in a third of all documents adds just one record per block to its group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from martkit.llm.blocks import BLOCK_BYTES, Block, PartitionedCorpus
from martkit.llm.corpus import unpack_row
from martkit.llm.spans import SPANS_TYPE, Spans, concat_ranges, run_starts
from martkit.llm.words import PRESERVE_CASE, TokenizedTexts

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


def remove_repeated_windows(
    documents: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed,
    including the first, both within and across documents, so duplicate rows lose all their windows.
    ``doc_id`` is used only for partitioning and may be null or duplicated.

    Returns every row with the remaining ``text`` (formatting preserved), ``n_words``, ``n_removed``
    and ``removed`` (the removed word index ranges). Null text is returned as an empty string.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    search = _DuplicateSearch(window)
    corpus = PartitionedCorpus.deal(documents, block_bytes)
    anchors = corpus.scan(search.tally_anchors, "key int, twice boolean")
    shared_anchors = corpus.gather(_shared_anchors, "key int", anchors)
    windows = corpus.scan(
        search.extend,
        "high bigint, low bigint, start int, sure boolean",
        shared_anchors,
    )
    duplicates = corpus.gather(_find_duplicate_windows, "start int", windows)
    output_schema = (
        f"kept binary, n_words bigint, n_removed bigint, removed {SPANS_TYPE}"
    )
    deduplicated_df = corpus.finish(search.cut, output_schema, duplicates)
    decoded_df = deduplicated_df.withColumn("text", deduplicated_df.kept.cast("string"))
    return unpack_row(decoded_df, "text", "n_words", "n_removed", "removed")


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three per-block passes: count anchors, extend them to windows and remove duplicates."""

    window: int

    @property
    def period(self) -> int:
        """The largest period that keeps anchors at least 2/5 of a window, to avoid chance matches."""
        return max(
            (p for p in DIFFERENCE_COVERS if 5 * p <= 3 * self.window), default=1
        )

    def _anchors(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        anchor_length = self.window - self.period + 1
        counts = np.where(
            words.counts >= self.window, words.counts - anchor_length + 1, 0
        )
        local_positions = concat_ranges(np.zeros_like(counts), counts)
        in_cover = np.isin(
            local_positions % self.period, DIFFERENCE_COVERS[self.period]
        )
        positions = (local_positions + np.repeat(words.firsts[:-1], counts))[in_cover]
        return positions, words.window_hashes(positions, anchor_length)[0]

    def tally_anchors(self, block: Block) -> pd.DataFrame:
        _, hashes = self._anchors(TokenizedTexts.of(block.texts, PRESERVE_CASE))
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        return block.addressed(unique_hashes, twice=counts > 1)

    def extend(self, block: Block, shared_anchors: pd.DataFrame) -> pd.DataFrame:
        """Extend shared anchors to windows, flagging duplicates within the block as ``sure``."""
        words = TokenizedTexts.of(block.texts, PRESERVE_CASE)
        positions, hashes = self._anchors(words)
        positions = positions[block.answered(hashes, shared_anchors) >= 0]
        text_indices = words.owners[positions]
        min_starts = np.maximum(positions - self.period + 1, words.firsts[text_indices])
        max_starts = np.minimum(positions, words.firsts[text_indices + 1] - self.window)
        start_ranges = Spans.merged(words.firsts, min_starts, max_starts + 1)
        starts = concat_ranges(start_ranges.starts, start_ranges.ends)

        high, low = words.window_hashes(starts, self.window, width=2).view(np.int64)
        order = np.argsort(high)
        high = high[order]
        low = low[order]
        starts = starts[order].astype(np.int32)
        run_offsets = run_starts(high, low)
        counts = np.diff(run_offsets, append=len(starts))
        candidates = pd.DataFrame(
            {
                "high": high[run_offsets],
                "low": low[run_offsets],
                "start": starts[run_offsets],
            }
        )
        local_duplicates = pd.DataFrame(
            {"start": np.sort(starts[np.repeat(counts > 1, counts)])}
        )
        return pd.concat(
            [
                candidates.assign(
                    to=(high[run_offsets] >> 32) % block.count, sure=False
                ),
                local_duplicates.assign(to=block.number, high=0, low=0, sure=True),
            ]
        )

    def cut(self, block: Block, duplicates: pd.DataFrame) -> dict:
        words = TokenizedTexts.of(block.texts, PRESERVE_CASE)
        starts = duplicates.start.to_numpy()
        spans = Spans.merged(words.firsts, starts, starts + self.window)
        return {
            "kept": words.without(spans),
            "n_words": words.counts,
            "n_removed": spans.covered(),
            "removed": spans.by_text(),
        }


def _shared_anchors(anchors: pd.DataFrame) -> pd.DataFrame:
    shared = anchors[anchors.twice | anchors.key.duplicated(keep=False)]
    return shared.assign(to=shared.sender)


def _find_duplicate_windows(windows: pd.DataFrame) -> pd.DataFrame:
    duplicates = windows[windows.sure | windows.duplicated(["high", "low"], keep=False)]
    return duplicates.assign(to=duplicates.sender)
