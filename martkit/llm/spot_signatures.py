"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

Articles and auxiliary verbs are frequent in running text and rare in menus and advertisements. Each
serves as an anchor that forms a signature with the next few content words. A fingerprint is the set
of a text's signatures, and fingerprints are compared by Jaccard similarity.

Similar sets must have similar lengths, so sets are partitioned by length and compared only within
the same or adjacent partitions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.corpus import make_text_udf
from martkit.llm.hashing import combine_hashes
from martkit.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts

# Articles and common auxiliary verbs of English, French, German and Spanish.
ANCHORS = """
    a an the is are was were be been has have had can will does did
    le la les un une des est sont ont
    der die das den dem ein eine ist sind war hat wird
    el los las una es son fue
"""
# The most common remaining function words in the same languages.
STOP_WORDS = """
    and or but of to in on at by for with from as that this it not
    et ou de du en dans pour par sur au que qui il ne pas se ce
    und oder von zu im mit auf für als auch nicht sich
    y o del al con por para su lo no
"""
# Floating-point tolerance, so a product such as 0.8 * 35 doesn't cross an integer boundary.
EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatures:
    """Extracts signatures of an anchor plus ``chain`` content words at a stride of ``distance``."""

    chain: int = 4
    distance: int = 1
    anchors: str = ANCHORS
    stop_words: str = STOP_WORDS

    def of(self, text: Column | str) -> Column:
        """Compute a text's fingerprint: the sorted, distinct 64-bit hashes of its signatures.

        Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Chains are
        truncated at the end of the text. The first word is always an anchor, and if a text has no
        anchor words, every word is used. Only null texts and texts with no words have no signature.
        """
        return make_text_udf(self._sets, "signatures array<bigint>")(text).signatures

    def _sets(self, texts: list[bytes]) -> dict:
        words = TokenizedTexts.of(texts, LOWER_ALPHANUMERIC)
        is_anchor = _is_in_word_list(words, self.anchors)
        is_content = ~is_anchor & ~_is_in_word_list(words, self.stop_words)
        has_anchor = np.bincount(words.owners[is_anchor], minlength=len(texts)) > 0
        is_anchor |= ~has_anchor[words.owners]
        is_anchor[words.firsts[:-1][words.counts > 0]] = True

        anchor_positions = np.flatnonzero(is_anchor)
        content_positions = np.append(np.flatnonzero(is_content), len(is_content))
        content_offsets = np.cumsum(is_content)[anchor_positions]
        text_ends = words.firsts[1:][words.owners[anchor_positions]]
        chain_hashes = [words.hashes[anchor_positions]]
        for step in range(1, self.chain + 1):
            positions = content_positions.take(
                content_offsets + step * self.distance - 1, mode="clip"
            )
            chain_hashes.append(
                np.where(
                    positions < text_ends, words.hashes.take(positions, mode="clip"), 0
                )
            )
        signatures = combine_hashes(*chain_hashes).view(np.int64)
        bounds = pairwise(np.searchsorted(anchor_positions, words.firsts).tolist())
        return {
            "signatures": [np.unique(signatures[start:end]) for start, end in bounds]
        }


def _is_in_word_list(words: TokenizedTexts, word_list: str) -> np.ndarray:
    lookup_hashes = pa.array(
        TokenizedTexts.of([word_list.encode()], LOWER_ALPHANUMERIC).hashes
    )
    return np.array(pc.is_in(words.hashes, lookup_hashes))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with 16 digits per signature."""
    hex_signatures = F.transform(
        fingerprint, lambda signature: F.lpad(F.hex(signature), 16, "0")
    )
    return F.lower(F.array_join(hex_signatures, ""))


def length_partition(length: Column, threshold: float) -> Column:
    """Map a set's length to a partition number.

    Sets with a similarity of at least ``threshold`` fall in the same or adjacent partitions.
    """
    log_growth = math.log((1 + EPSILON**0.5) / threshold) if threshold else math.inf
    return F.floor(F.log(F.greatest(length, F.lit(1))) / log_growth)


def jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or null if it is below ``threshold``.

    Skips the intersection if partitions or lengths rule out a match. Two empty sets score 1.
    """
    min_size, max_size = (
        func(F.size(left), F.size(right)) for func in (F.least, F.greatest)
    )
    partition_gap = length_partition(max_size, threshold) - length_partition(
        min_size, threshold
    )
    is_candidate = (partition_gap <= 1) & (min_size >= threshold * max_size - EPSILON)

    def compute_similarity(overlap_size: Column) -> Column:
        similarity = F.coalesce(
            F.try_divide(overlap_size, min_size + max_size - overlap_size), F.lit(1.0)
        )
        return F.when(similarity >= threshold, similarity)

    # Bind the overlap to a lambda argument so the intersection is computed only once.
    overlap = F.array(F.size(F.array_intersect(left, right)))
    return F.when(is_candidate, F.transform(overlap, compute_similarity)[0])


def compare_texts(
    df: DataFrame,
    *other_cols: str,
    threshold: float = 0.8,
    signatures: SpotSignatures = SpotSignatures(),
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with the texts in ``other_cols``.

    Adds ``fingerprint`` and, for each other column ``c``: ``c_fingerprint``, ``near_c`` (the
    `jaccard_similarity`) and ``matches_c`` (whether the similarity is at least ``threshold``).
    """
    fingerprint_cols = {"text": "fingerprint"} | {
        other_col: f"{other_col}_fingerprint" for other_col in other_cols
    }
    result_df = df.withColumns(
        {name: signatures.of(text_col) for text_col, name in fingerprint_cols.items()}
    )
    for other_col in other_cols:
        pair = "fingerprint", fingerprint_cols[other_col]
        similarity = jaccard_similarity(*pair)
        is_match = jaccard_similarity(*pair, threshold).isNotNull()
        result_df = result_df.withColumns(
            {f"near_{other_col}": similarity, f"matches_{other_col}": is_match}
        )
    return result_df
