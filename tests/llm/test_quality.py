import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm.quality import FtrlConfig, NgramFeatures, QualityModel
from martkit.llm.reports import quality_scores
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    collect_keeping_clashes,
    edge_case_rows,
    generate_text,
    create_documents_df,
    with_clashing_columns,
)
from tests.tables import read_rows, write_tables


def generate_junk_text(seed, num_words):
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, num_words).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, generate_text(i, 60), 1) for i in range(40)] + [
        (i, generate_junk_text(i, 60), 0) for i in range(40, 60)
    ]
    edge_cases = [(None, None, 0), (1, "no label", None), (2, "x", 7)]
    return create_documents_df(spark, rows + edge_cases, "quality int")


def test_two_ftrl_updates_match_hand_computed_values():
    example = np.array([1]), np.array([2.0])
    learner = FtrlConfig(alpha=1.0, beta=1.0, l1=0.25, l2=0.0, epochs=1)
    assert learner.learn([example], [1], 2) == pytest.approx([0, 0.75 / 2])
    gradient = 2 / (1 + math.exp(-0.75))
    sqrt_n = math.sqrt(1 + gradient**2)
    z = -1 + gradient - (sqrt_n - 1) * 0.375
    assert abs(z) < 0.25 and not learner.learn([example] * 2, [1, 0], 2).any()


def test_features_are_independent_of_batching():
    texts = [
        b"",
        b"one",
        b"one one",
        "Ünë 12, x!".encode(),
        b" ",
        generate_text(0, 50).encode(),
    ]
    batched = NgramFeatures(longest=3).of(texts).split()
    for text, (columns, values) in zip(texts, batched):
        unbatched = NgramFeatures(longest=3).of([text])
        assert (unbatched.columns == columns).all() and (
            unbatched.values == values
        ).all()


def test_scores_edge_case_rows(spark, labelled):
    model = QualityModel.fit(with_clashing_columns(labelled))
    rows = collect_keeping_clashes(
        model.score(with_clashing_columns(create_documents_df(spark, edge_case_rows())))
    )
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert len({row["score"] for row in rows if not row["text"]}) == 1


def test_multi_learner_model_is_independent_of_partitioning_and_scores_full_texts(
    spark, labelled
):
    model = QualityModel.fit(labelled, learner_bytes=12_000)
    refit_model = QualityModel.fit(
        labelled.union(labelled.limit(9)).repartition(5), learner_bytes=12_000
    )
    assert (model.weights == refit_model.weights).all()
    rows = [
        (1, generate_text(90, 80)),
        (2, generate_junk_text(91, 80)),
        (3, f"{generate_text(92, 900)} {generate_junk_text(93, 40_000)}"),
    ]
    filtered_df = model.keep_good(
        create_documents_df(spark, rows).withColumn("score", F.lit("mine")), 0.5
    )
    assert_rows_equal(filtered_df, [(*rows[0], "mine")])


def test_empty_tables(spark):
    model = QualityModel.fit(create_documents_df(spark, [], "quality int"))
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert_rows_equal(
        model.score(create_documents_df(spark, [(1, "word")])), [(1, "word", 0.5)]
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_dir, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(larger_dir, "labels")}
    scores = quality_scores(spark, larger_dir).collect()
    held_out = {
        row.doc_id: row.predicted
        for row in scores
        if row.held_out and row.doc_id in labels
    }
    assert held_out.keys() == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    for label in (0, 1):
        correct = [
            prediction == label
            for doc_id, prediction in held_out.items()
            if labels[doc_id] == label
        ]
        assert sum(correct) / len(correct) >= 0.85

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    flipped_dir = write_tables(
        tmp_path, documents=read_rows(larger_dir, "documents"), labels=flipped_labels
    )
    assert_rows_equal(quality_scores(spark, flipped_dir), scores)
