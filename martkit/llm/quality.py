"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are n-grams of lowercased words and of word shapes (``Price:`` becomes ``Aa:``), which
generalise to words unseen in training. Follow-the-regularised-leader (McMahan et al., 2013) uses
per-feature learning rates and sets the weights of uninformative features to exactly zero.

All labelled texts are used. They are split into partitions of bounded size, one learner per
partition trains in parallel, and Spark averages their weights. The model has ``2 ** bits`` weights
regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.corpus import (
    as_bytes,
    expand_struct,
    slice_by_bytes,
    make_text_udf,
    unpack_row,
    pack_row,
)
from martkit.llm.hashing import combine_hashes
from martkit.llm.spans import run_starts
from martkit.llm.words import PRESERVE_CASE, LOWER_CASE, TokenizedTexts, ascii_table

_INTERCEPT_INDEX = 0
_ROW_BYTES = 64


def _char_shape(char: bytes) -> bytes:
    return (
        b"a"
        if char.islower()
        else b"A" if char.isupper() else b"0" if char.isdigit() else char
    )


_SHAPES = ascii_table(_char_shape)[:128] + b"a" * 128


@dataclass(frozen=True)
class CsrMatrix:
    """A sparse matrix. Row ``i`` spans ``firsts[i]:firsts[i + 1]`` of ``columns`` and ``values``."""

    firsts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns] * self.values, self.firsts[:-1])

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [
            (self.columns[start:end], self.values[start:end])
            for start, end in pairwise(self.firsts.tolist())
        ]


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of up to ``longest`` words or shapes, hashed into ``2 ** bits`` columns."""

    longest: int = 2
    bits: int = 18

    def of(self, texts: Sequence[bytes]) -> CsrMatrix:
        """Vectorise texts as sqrt(feature count / word count) to normalise for text length."""
        words = TokenizedTexts.of(texts, LOWER_CASE)
        text_indices = words.owners
        flat_indices = [np.arange(len(texts)) << self.bits | _INTERCEPT_INDEX]
        for tokens in (words.hashes, _shape_hashes(words)):
            ngrams = tokens
            for offset in range(self.longest):
                if offset:
                    ngrams = combine_hashes(ngrams[:-1], tokens[offset:])
                columns = np.maximum(
                    (ngrams >> 64 - self.bits).view(np.int64), _INTERCEPT_INDEX + 1
                )
                in_same_text = text_indices[: len(ngrams)] == text_indices[offset:]
                flat_indices.append(
                    (text_indices[offset:] << self.bits | columns)[in_same_text]
                )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows = flat_indices >> self.bits
        values = np.sqrt(counts / np.maximum(words.counts, 1)[rows], dtype=np.float32)
        row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        values[row_offsets[:-1]] = 1
        return CsrMatrix(
            row_offsets, (flat_indices & 2**self.bits - 1).astype(np.int32), values
        )


def _shape_hashes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's sequence of character classes and whether it repeats the previous word."""
    char_classes = np.frombuffer(b" ".join(words.texts).translate(_SHAPES), np.uint8)
    shapes = TokenizedTexts.of(
        [char_classes[run_starts(char_classes)].tobytes()], PRESERVE_CASE
    )
    is_run_start = np.zeros(len(words.owners), bool)
    is_run_start[run_starts(words.hashes, words.owners)] = True
    return combine_hashes(shapes.hashes, is_run_start)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate, regularisation and number of epochs."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1
    epochs: int = 3

    def learn(
        self, examples: Sequence[tuple], labels: Sequence[int], num_features: int
    ) -> np.ndarray:
        """Fit ``num_features`` weights to sparse examples of (unique column indices, values)."""
        z_sums = np.zeros(num_features)
        squared_grad_sums = np.zeros(num_features)
        for _ in range(self.epochs):
            for (columns, values), label in zip(examples, labels):
                z, n = z_sums[columns], squared_grad_sums[columns]
                weights = self._leader(z, n)
                gradient = (_sigmoid(weights @ values) - label) * values
                squared_grad_sums[columns] = updated_n = n + gradient**2
                sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
                z_sums[columns] = z + gradient - sigma * weights
        return self._leader(z_sums, squared_grad_sums)

    def _leader(self, z_sums: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus regularisation."""
        soft_thresholded = z_sums - np.clip(z_sums, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class QualityModel:
    features: NgramFeatures
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label_col: str = "quality",
        features: NgramFeatures = NgramFeatures(),
        learner: FtrlConfig = FtrlConfig(),
        learner_bytes: int = 16 * 2**20,
    ) -> QualityModel:
        """Train on ``text`` and ``label_col``, ignoring rows whose label is not 0 or 1.

        Examples are deduplicated by text and label, then partitioned and sorted by hash, so
        duplicates and input partitioning don't affect the model. Each learner receives about
        ``learner_bytes`` of text. With no training examples, every text scores 0.5.
        """
        examples_df = labelled_df.select(
            as_bytes("text").alias("text"), F.col(label_col).cast("double")
        )
        examples_df = examples_df.toDF("text", "label").filter("label IN (0, 1)")
        hashed_df = examples_df.withColumn("draw", F.xxhash64("text", "label"))
        sizes_df = hashed_df.select(
            "draw", (F.length("text") + _ROW_BYTES).alias("size")
        ).distinct()
        total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 1
        num_learners = math.ceil(total_bytes / learner_bytes)
        num_features = 2**features.bits

        def train_partition(table: pa.Table) -> pa.Table:
            table = table.sort_by([("draw", "ascending")])
            batches = (
                features.of(table["text"][rows].to_pylist())
                for rows in slice_by_bytes(table["text"])
            )
            vectors = [vector for batch in batches for vector in batch.split()]
            weights = learner.learn(vectors, table["label"].to_pylist(), num_features)
            return pa.table(
                {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
            )

        assigned_df = hashed_df.distinct().withColumn(
            "learner", F.pmod("draw", F.lit(num_learners)).cast("int")
        )
        by_learner = assigned_df.repartitionById(num_learners, "learner").groupBy(
            "learner"
        )
        weights_df = by_learner.applyInArrow(
            train_partition, "feature bigint, weight double"
        )
        # Sum as decimals so that the result doesn't depend on the order of addition.
        total_weight = F.sum(F.col("weight").cast("decimal(18, 9)")).cast("double")
        feature_indices, weight_sums = (
            weights_df.groupBy("feature").agg(total_weight).toArrow().columns
        )
        weights = np.zeros(num_features, np.float32)
        weights[feature_indices.to_numpy()] = weight_sums.to_numpy() / num_learners
        return cls(features, weights)

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 given the full text. Null is treated as empty."""
        return unpack_row(documents_df.select(pack_row(), self._score()), "score")

    def keep_good(self, documents_df: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score at least ``threshold``, unchanged."""
        scored_df = documents_df.select(pack_row(), self._score())
        return unpack_row(scored_df.filter(F.col("score") >= threshold))

    def _score(self) -> Column:
        def score_batch(texts: list[bytes]) -> dict:
            return {
                "score": _sigmoid(
                    self.features.of(texts).dot(self.weights).astype(float)
                )
            }

        return expand_struct(make_text_udf(score_batch, "score double")("text"))
