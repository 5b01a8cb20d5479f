"""Test a skip-gram training pass against a reference implementation on synthetic data."""

import time

import numpy as np
import pyarrow as pa
import pytest

from martkit.ml.table_models import Vectors
from martkit.ml.word_learning import skip_gram_pass


def reference_skip_gram_pass(learning_rate, seed, lines, weights):
    rng = np.random.default_rng(seed)
    counts = np.bincount(lines.ravel(), minlength=len(weights))
    word_emb, context_emb = (half.copy() for half in np.hsplit(weights, 2))
    noise_cumsum = np.cumsum(counts**0.75)
    dim = word_emb.shape[1]
    pairs = []
    for offset in range(1, 6):
        offset_pairs = np.column_stack(
            [lines[:, :-offset].ravel(), lines[:, offset:].ravel()]
        )
        pairs += [offset_pairs, offset_pairs[:, ::-1]]
    pairs = rng.permutation(np.concatenate(pairs))

    def apply_updates(vectors, rows, updates):
        _, inverse, row_counts = np.unique(
            rows, return_inverse=True, return_counts=True
        )
        damped = (
            updates.reshape(-1, dim) * np.minimum(1, 16 / row_counts)[inverse, None]
        )
        np.add.at(
            vectors.ravel(),
            (rows[:, None] * dim + np.arange(dim)).ravel(),
            damped.ravel(),
        )

    for batch_start in range(0, len(pairs), 512):
        words, contexts = pairs[batch_start : batch_start + 512].T
        negative_samples = noise_cumsum.searchsorted(
            noise_cumsum[-1] * rng.random((len(words), 5))
        )
        targets = np.column_stack([contexts, negative_samples])
        v_in = word_emb[words]
        v_out = context_emb[targets]
        err = np.eye(6)[0] - 1 / (1 + np.exp(-np.einsum("pv,ptv->pt", v_in, v_out)))
        apply_updates(
            word_emb, words, learning_rate * np.einsum("pt,ptv->pv", err, v_out)
        )
        apply_updates(
            context_emb,
            targets.ravel(),
            learning_rate * err[:, :, None] * v_in[:, None],
        )
    return (
        np.column_stack([word_emb, context_emb, np.ones(len(weights))])
        * counts[:, None]
    )


def make_skip_gram_runners(size):
    rng = np.random.default_rng(1)
    lines = (3000 * rng.random((700, 9)) ** 4).astype(int)
    initial_weights = (rng.random((3000, 2 * size)) - 0.5) / size**0.5
    table = pa.table({"line_id": np.arange(len(lines)), "words": lines.tolist()})
    model = Vectors(pa.array(range(len(initial_weights))), initial_weights)
    return (
        lambda: skip_gram_pass(0.05, 3, table, model).values,
        lambda: reference_skip_gram_pass(0.05, 3, lines, initial_weights),
    )


@pytest.mark.parametrize("size", [1, 5, 32])
def test_skip_gram_pass_matches_reference(size):
    run_optimized, run_reference = make_skip_gram_runners(size)
    assert np.allclose(run_optimized(), run_reference(), rtol=1e-9, atol=1e-9)


def test_skip_gram_pass_uses_less_cpu_time_than_reference():
    def time_call(func):
        start = time.thread_time()
        func()
        return time.thread_time() - start

    runners = make_skip_gram_runners(32)
    cpu_time, ref_cpu_time = np.min(
        [[time_call(run) for run in runners] for _ in range(7)], axis=0
    )
    assert cpu_time < 0.8 * ref_cpu_time
