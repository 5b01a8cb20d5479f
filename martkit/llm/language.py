"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into phrases, each the longest match in a language's reference text.
A suffix automaton finds these matches in one transition per byte. Encoding a phrase costs about
log2(reference size) bits, so the total phrase cost per byte estimates the cross-entropy. The
language with the lowest cross-entropy is the prediction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.automaton import ROOT, SuffixAutomaton
from martkit.llm.corpus import (
    as_bytes,
    expand_struct,
    make_text_udf,
    unpack_row,
    pack_row,
)
from martkit.llm.spans import sizes_to_offsets
from martkit.llm.words import TokenizedTexts, ascii_table
from martkit.storage import materialize

UNDETERMINED = "und"
# Texts are split into segments so that parsing can be vectorised. Phrases never span segments.
SEGMENT_BYTES = 256
_PASSAGE_CHARACTERS = 256
_SLICE_BYTES = 8 * 2**20
# Per-phrase cost on top of the reference offset: the match length, or an unmatched literal byte.
_PHRASE_BITS = 8
_LETTERS = ascii_table(lambda char: char if char.isalpha() else b" ")
_LANGUAGE_SCHEMA = "name string, size bigint, sources array<int>, symbols array<int>, targets array<int>"


def normalise(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase texts and surround words with spaces. ASCII non-letters act as word separators."""
    lowered = pc.utf8_lower(pa.array(texts, pa.large_string())).cast(pa.large_binary())
    words = TokenizedTexts.of(lowered.to_pylist(), _LETTERS)
    return [
        b" " + words.data[start:end]
        for start, end in pairwise(words.offsets[words.firsts])
    ]


@dataclass(frozen=True)
class LanguageAutomaton:
    """A suffix automaton built from ``size`` bytes of reference text, stored as an edge list."""

    name: str
    size: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, name: str, passages: Sequence[bytes]) -> LanguageAutomaton:
        automaton = SuffixAutomaton()
        for passage in passages:
            automaton.add(passage)
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(automaton.edges)
            for edge in outgoing.items()
        ]
        return cls(name, sum(map(len, passages)), *np.array(edges, np.int32).T.copy())

    @property
    def phrase_bits(self) -> float:
        return math.log2(self.size) + _PHRASE_BITS

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of ``segments``. Zero bytes are padding."""
        codes, table = self._parsing_table()
        width = table.shape[1]
        transitions = table.ravel()
        states = np.full(segments.shape[1], (width + ROOT) * width, np.int32)
        phrase_counts = np.zeros(len(states), np.int16)
        for symbols in segments:
            states = transitions.take(states + codes.take(symbols))
            phrase_counts += states < width * width
        return phrase_counts

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a byte-to-column lookup and a transition table of next-row offsets.

        Row ``c`` represents a new phrase starting with symbol ``c``, and is the fallback for a
        missing edge. The automaton's states follow these rows. Padding leads to the root state,
        which has only fallback transitions.
        """
        alphabet = np.unique(self.symbols)
        width = len(alphabet) + 2
        codes = np.ones(256, np.int32)
        codes[0], codes[alphabet] = 0, np.arange(2, width)
        fallback_row = np.array([width + ROOT, *range(1, width)], np.int32) * width
        table = np.tile(fallback_row, (width + self.targets.max() + 1, 1))
        table[width + self.sources, codes[self.symbols]] = (
            width + self.targets
        ) * width
        is_root_edge = self.sources == ROOT
        table[codes[self.symbols[is_root_edge]]] = table[
            width + self.targets[is_root_edge]
        ]
        table[width + ROOT] = fallback_row
        return codes, table


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose ``languages`` are sorted by descending training text count."""

    languages: tuple[LanguageAutomaton, ...]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, passages: int = 256, max_languages: int = 256
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Each language's reference text is a sample of at most ``passages`` passages of up to 256
        characters. Sampling is by text hash, so duplicates and row order don't affect it. The model
        takes about 2 MB per language and is sent to every task, so more than ``max_languages``
        distinct labels raise a ``ValueError``.
        """
        texts_df = labelled_df.filter(
            F.col("lang").isNotNull() & _has_letter("text")
        ).select(
            "lang",
            F.make_valid_utf8("text").alias("text"),
            F.xxhash64("text").alias("draw"),
        )
        text_hashes = materialize(texts_df.select("lang", "draw").distinct())
        counts = dict(text_hashes.frame.groupBy("lang").count().take(max_languages + 1))
        if len(counts) > max_languages:
            raise ValueError(f"there are more than {max_languages} languages")

        sampled_keys_df = F.broadcast(_sample_per_language(text_hashes.frame, passages))
        sampled_texts_df = texts_df.join(
            sampled_keys_df, ["lang", "draw"], "semi"
        ).distinct()
        chunks = F.regexp_extract_all(
            "text", F.lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}"), 0
        )
        passages_df = sampled_texts_df.select(
            "lang", F.explode(chunks).alias("text")
        ).distinct()
        reference_df = _sample_per_language(
            passages_df.withColumn("draw", F.xxhash64("text")), passages
        )
        by_language = reference_df.select(
            "lang", as_bytes("text").alias("text")
        ).groupBy("lang")
        automata_table = by_language.applyInArrow(
            _build_automaton, _LANGUAGE_SCHEMA
        ).toArrow()
        text_hashes.release()
        languages = [
            LanguageAutomaton(
                name.as_py(),
                size.as_py(),
                *(edges.values.to_numpy() for edges in columns),
            )
            for name, size, *columns in zip(*automata_table.columns)
        ]
        return cls(
            tuple(sorted(languages, key=lambda lang: (-counts[lang.name], lang.name)))
        )

    def identify(self, documents_df: DataFrame) -> DataFrame:
        """Classify each full text, adding ``lang_pred``, ``bits_per_byte`` and a 0-1 ``score``.

        The score is the fraction of bits saved relative to the second-best language, or 1 if there
        is only one. Ties go to the language with more training texts. Null texts and texts with no
        letters get ``und`` and a score of 0, as do all texts if the model has no languages.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        valid_text = F.when(_has_letter("text"), F.make_valid_utf8("text"))
        prediction = make_text_udf(
            partial(_predict, self.languages), schema, _SLICE_BYTES
        )(valid_text)
        predictions_df = documents_df.select(pack_row(), expand_struct(prediction))
        return unpack_row(predictions_df, "lang_pred", "score", "bits_per_byte")


def _predict(languages: Sequence[LanguageAutomaton], texts: list[bytes]) -> dict:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    entropies = np.full(len(texts), None)
    non_empty_rows = [row for row, text in enumerate(texts) if text]
    if non_empty_rows and languages:
        costs = cross_entropies(
            languages, normalise([texts[row] for row in non_empty_rows])
        )
        best, second_best = np.sort(
            np.vstack([costs, np.full(len(non_empty_rows), np.inf)]), axis=0
        )[:2]
        labels[non_empty_rows] = [
            languages[index].name for index in costs.argmin(axis=0)
        ]
        scores[non_empty_rows], entropies[non_empty_rows] = 1 - best / second_best, best
    return {"lang_pred": labels, "score": scores, "bits_per_byte": entropies}


def cross_entropies(
    languages: Sequence[LanguageAutomaton], texts: Sequence[bytes]
) -> np.ndarray:
    """Estimate bits per byte, with one row per language and one column per normalised text."""
    padded = [text + bytes(-len(text) % SEGMENT_BYTES) for text in texts]
    segments = (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    )
    segment_offsets = sizes_to_offsets([len(text) // SEGMENT_BYTES for text in padded])[
        :-1
    ]
    bits = [
        np.add.reduceat(lang.count_phrases(segments), segment_offsets, dtype=np.int64)
        * lang.phrase_bits
        for lang in languages
    ]
    return np.array(bits) / [len(text) for text in texts]


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _sample_per_language(df: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` rows per language. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        df.withColumn("place", row_number).filter(F.col("place") <= limit).drop("place")
    )


def _build_automaton(passages: pa.Table) -> pa.Table:
    automaton = LanguageAutomaton.of(
        passages["lang"][0].as_py(), normalise(passages["text"].to_pylist())
    )
    return pa.table({name: [value] for name, value in vars(automaton).items()})
