"""Per-block training updates for topic models and word embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martkit.ml.table_models import Vectors, sum_by_index

_INFERENCE_STEPS = 8
_CONTEXT_WORDS = 5
_NEGATIVE_SAMPLES = 5
_PAIRS_PER_STEP = 512
# If a word occurs more often in a mini-batch, its update is scaled down to that of this many pairs.
_PAIRS_PER_WORD = 16
# A power of two, so mapping a uniform sample to its grid cell has no rounding error.
_SAMPLING_GRID_SIZE = 2**17


@dataclass(frozen=True)
class _Tokens:
    """In-vocabulary tokens, each stored as a model row index and a line index."""

    line_ids: pa.Array
    words: np.ndarray
    lines: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, model: Vectors) -> _Tokens:
        words = model.rows_of(pc.list_flatten(rows["words"]))
        lines = np.repeat(
            np.arange(rows.num_rows), pc.list_value_length(rows["words"]).to_numpy()
        )
        nonempty_lines, lines = np.unique(lines[words >= 0], return_inverse=True)
        return cls(
            rows["line_id"].take(nonempty_lines).combine_chunks(),
            words[words >= 0],
            lines,
        )

    def by_line(self, values: np.ndarray) -> np.ndarray:
        return sum_by_index(self.lines, values, len(self.line_ids))


@dataclass(frozen=True)
class TopicInference:
    """Latent Dirichlet allocation with CVB0 variational inference (Asuncion et al., 2009).

    The model holds each word's expected count per topic; ``totals`` sums these over all words.
    """

    totals: np.ndarray
    vocabulary_size: int
    line_prior: float = 0.1
    word_prior: float = 0.01

    def word_counts(self, rows: pa.Table, model: Vectors) -> Vectors:
        tokens, topic_probs = self._assign(rows, model)
        return Vectors(
            model.ids, sum_by_index(tokens.words, topic_probs, len(model.ids))
        )

    def line_shares(self, rows: pa.Table, model: Vectors) -> Vectors:
        tokens, topic_probs = self._assign(rows, model)
        return Vectors(
            tokens.line_ids,
            _normalise_rows(tokens.by_line(topic_probs) + self.line_prior),
        )

    def _assign(self, rows: pa.Table, model: Vectors) -> tuple[_Tokens, np.ndarray]:
        """Return the tokens and the inferred topic probabilities of each."""
        tokens = _Tokens.of(rows, model)
        smoothed_totals = self.totals + self.vocabulary_size * self.word_prior
        likelihoods = (model.values[tokens.words] + self.word_prior) / smoothed_totals
        topic_probs = _normalise_rows(likelihoods)
        for _ in range(_INFERENCE_STEPS):
            leave_one_out_counts = (
                tokens.by_line(topic_probs)[tokens.lines] - topic_probs
            )
            topic_probs = _normalise_rows(
                likelihoods * (leave_one_out_counts + self.line_prior)
            )
        return tokens, topic_probs


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def line_sums(rows: pa.Table, model: Vectors) -> Vectors:
    """Sum the word vectors of each line."""
    tokens = _Tokens.of(rows, model)
    return Vectors(tokens.line_ids, tokens.by_line(model.values[tokens.words]))


def skip_gram_pass(rate: float, seed: int, rows: pa.Table, model: Vectors) -> Vectors:
    """Run one epoch of skip-gram with negative sampling (Mikolov et al., 2013).

    Each model row concatenates a word embedding and its context embedding. Returned rows are
    multiplied by the word's count, with the count appended, for weighted averaging across blocks.
    """
    tokens = _Tokens.of(rows.sort_by("line_id"), model)
    rng = np.random.default_rng(seed)
    counts = np.bincount(tokens.words, minlength=len(model.ids))
    word_weights, context_weights = map(_Weights, np.hsplit(model.values, 2))
    pairs = _context_pairs(tokens)
    pairs = pairs.take(rng.permutation(len(pairs)), axis=0)
    negatives = _weighted_choices(
        counts**0.75, rng.random((len(pairs), _NEGATIVE_SAMPLES))
    )
    all_words = pairs[:, :1].copy()
    all_targets = np.column_stack([pairs[:, 1], negatives])
    for offset in range(0, len(pairs), _PAIRS_PER_STEP):
        batch = slice(offset, offset + _PAIRS_PER_STEP)
        words = all_words[batch]
        targets = all_targets[batch]
        word_vecs = word_weights.read(words)[:, 0]
        context_vecs = context_weights.read(targets)
        errors = -0.5 - 0.5 * np.tanh(
            0.5 * (context_vecs @ word_vecs[:, :, None])[:, :, 0]
        )
        errors[:, 0] += 1
        errors *= rate
        word_updates = (errors * _damping_factors(words))[:, None] @ context_vecs
        np.einsum(
            "pt,pv->ptv",
            errors * _damping_factors(targets),
            word_vecs,
            out=context_vecs,
        )
        word_weights.add(words, word_updates)
        context_weights.add(targets, context_vecs)
    embeddings = np.column_stack(
        [word_weights.values, context_weights.values, np.ones(len(counts))]
    )
    return Vectors(model.ids, embeddings * counts[:, None])


def _context_pairs(tokens: _Tokens) -> np.ndarray:
    pairs = []
    for offset in range(1, _CONTEXT_WORDS + 1):
        offset_pairs = np.column_stack([tokens.words[:-offset], tokens.words[offset:]])
        offset_pairs = offset_pairs[tokens.lines[:-offset] == tokens.lines[offset:]]
        pairs += [offset_pairs, offset_pairs[:, ::-1]]
    return np.concatenate(pairs)


def _weighted_choices(weights: np.ndarray, uniform_samples: np.ndarray) -> np.ndarray:
    """Sample row indices in proportion to ``weights`` by inverse transform sampling.

    A lookup table resolves most samples; the rest fall back to binary search.
    """
    cum_weights = np.cumsum(weights)
    grid = cum_weights.searchsorted(
        cum_weights[-1] * np.linspace(0, 1, _SAMPLING_GRID_SIZE + 1)
    )
    lookup = np.where(grid[:-1] == grid[1:], grid[1:], -1)
    rows = lookup.take((uniform_samples * _SAMPLING_GRID_SIZE).astype(np.intp))
    unresolved = rows < 0
    rows[unresolved] = cum_weights.searchsorted(
        cum_weights[-1] * uniform_samples[unresolved]
    )
    return rows


def _damping_factors(rows: np.ndarray) -> np.ndarray:
    return np.minimum(1, _PAIRS_PER_WORD / np.bincount(rows.ravel()).take(rows))


class _Weights:
    """An embedding matrix that reuses preallocated buffers for mini-batch reads and updates."""

    def __init__(self, start: np.ndarray) -> None:
        self.values = start.copy()
        # Scatter-add cost scales with element count; a complex view packs two floats per element.
        self._cells = self.values.view(float if start.shape[1] % 2 else complex)
        self._places = np.arange(self._cells.size).reshape(self._cells.shape)
        max_rows = _PAIRS_PER_STEP * (1 + _NEGATIVE_SAMPLES)
        self._read = np.empty((max_rows, start.shape[1]))
        self._written = np.empty((max_rows, self._cells.shape[1]), np.intp)

    def read(self, rows: np.ndarray) -> np.ndarray:
        """Return the vectors at ``rows`` in a shared buffer that the next call overwrites."""
        vectors = self.values.take(rows.ravel(), 0, self._read[: rows.size], "clip")
        return vectors.reshape(*rows.shape, -1)

    def add(self, rows: np.ndarray, updates: np.ndarray) -> None:
        indices = self._places.take(rows.ravel(), 0, self._written[: rows.size], "clip")
        np.add.at(
            self._cells.ravel(),
            indices.ravel(),
            updates.ravel().view(self._cells.dtype),
        )
