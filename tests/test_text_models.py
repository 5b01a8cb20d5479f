"""Tests for text features and models. The chat lines are synthetic test data."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from martkit.ml import chat_models, text_models
from martkit.ml.text_features import hashed_features
from martkit.session import ROWS_PER_TASK_SETTING, temporary_settings
from tests.compare import assert_rows_equal, to_pandas, rows_of
from tests.tables import read_rows, split_tokens, write_tables

TOPICS = [
    {"rain", "snow", "wind", "fog", "hail"},
    {"bus", "tram", "ferry", "cab", "bike"},
]


@pytest.fixture
def two_subjects(tmp_path):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(sorted(TOPICS[i % 2]), k=8)) for i in range(1000)]
    lines = [
        {"line_id": i, "line": text}
        for i, text in enumerate([None, "", "the 42", *texts])
    ]
    return write_tables(tmp_path, chat_lines=lines)


def test_hashed_features(spark, tmp_path):
    lines = [
        ("b A\ta", None),
        ("a  B a", None),
        (None, 7),
        ("7", None),
        ("7", 7),
        (" ", None),
    ]
    rows = [(i, None, account, line) for i, (line, account) in enumerate(lines)]
    result = hashed_features(spark, write_tables(tmp_path, chat_lines=rows))
    first, reordered, account, token, both, blank = (
        row[1:] for row in sorted(rows_of(result))
    )
    assert first == reordered and sorted(first[1]) == [1, 2] and first[2] == 3
    assert both == (sorted(account[0] + token[0]), [1, 1], 2)
    assert blank == ([], [], 0)


@pytest.mark.parametrize("common_weights", [40, 2**18])
def test_naive_bayes_matches_reference(spark, odd_dir, monkeypatch, common_weights):
    monkeypatch.setattr(text_models, "_COMMON_WEIGHTS", common_weights)
    documents = read_rows(odd_dir, "documents")
    doc_counts = Counter()
    term_freqs = defaultdict(Counter)
    for row in documents:
        if row["doc_id"] % 10 < 6 and row["lang"] is not None:
            doc_counts[row["lang"]] += 1
            term_freqs[row["lang"]].update(split_tokens(row["text"]))
    vocabulary = set().union(*term_freqs.values())
    totals = {lang: term_freqs[lang].total() + len(vocabulary) for lang in doc_counts}

    def predict(text):
        tokens = [token for token in split_tokens(text) if token in vocabulary]

        def score(lang):
            log_likelihood = sum(
                math.log((term_freqs[lang][t] + 1) / totals[lang]) for t in tokens
            )
            return math.log(doc_counts[lang]) + log_likelihood

        return max(sorted(doc_counts), key=score)

    result = text_models.naive_bayes_documents(spark, odd_dir).select(
        "doc_id", "prediction"
    )
    assert_rows_equal(
        result, [(row["doc_id"], predict(row["text"])) for row in documents]
    )


def test_language_classifier_accuracy_on_held_out_documents(spark, larger_dir):
    documents = read_rows(larger_dir, "documents")
    held_out = Counter(
        row["lang"] for row in documents if row["doc_id"] % 10 >= 6 and row["lang"]
    )
    result = to_pandas(text_models.language_class_metrics(spark, larger_dir))
    assert dict(zip(result.label, result.actual)) == held_out
    assert result.correct.sum() >= 0.85 * held_out.total()


def test_tuned_text_classifier(spark, larger_dir, folder, reported):
    scored = text_models.text_classifier_cross_validated(
        spark, larger_dir, output_dir=folder.uri
    )
    result = to_pandas(scored)
    assert len(result) == len(read_rows(larger_dir, "documents"))
    pos, neg = (
        result.probability[result.quality == label].to_numpy() for label in (1, 0)
    )
    assert (pos[:, None] > neg).mean() >= 0.7
    cv_results = reported()["text classifier setting"]
    best = max(cv_results, key=lambda cv_result: cv_result["auc_roc"])
    assert len(cv_results) == 6
    assert set(zip(result.slots, result.penalty)) == {(best["slots"], best["penalty"])}
    assert len(PipelineModel.load(folder.uri).stages) == 3


def test_topic_model_recovers_known_topics(spark, two_subjects):
    result = to_pandas(
        chat_models.chat_topics(spark, two_subjects, topics=2, top_words=5)
    )
    topics = [set(words) for words in result[result.kind == "topic"].top_words]
    assert topics in (TOPICS, TOPICS[::-1])
    lines = result[result.kind == "line"].set_index("line_id").sort_index()
    assert np.allclose(lines.topic_shares.map(sum), 1)
    assert lines.topic.iloc[:3].isna().all()
    assert [topics[int(topic)] for topic in lines.topic.iloc[3:]] == TOPICS * 500


def test_similar_words_belong_to_same_topic(spark, two_subjects):
    result = to_pandas(chat_models.word_embeddings(spark, two_subjects, neighbours=4))
    words = result[result.kind == "word"].set_index("word")
    assert len(words) == 10
    assert all(
        {word, *similar} in TOPICS for word, similar in words.similar_words.items()
    )
    line_vectors = result[result.kind == "line"].set_index("line_id").vector
    last_row = read_rows(two_subjects, "chat_lines")[-1]
    mean_vector = np.mean(
        [words.vector[word] for word in last_row["line"].split()], axis=0
    )
    assert (
        np.allclose(line_vectors[last_row["line_id"]], mean_vector)
        and not line_vectors[0].any()
    )


def test_vocabulary_includes_all_words_meeting_min_count(spark, as_if_large, tmp_path):
    words = ["".join(letters) for letters in product("bcdfghjklm", repeat=3)]
    texts = [" ".join(words[i::100]) for i in range(100)] * 3 + ["twice twice"]
    data_dir = write_tables(
        tmp_path, chat_lines=[(i, None, None, t) for i, t in enumerate(texts)]
    )
    embeddings = chat_models.word_embeddings(
        spark, data_dir, size=2, min_count=3, passes=1
    )
    assert_rows_equal(embeddings.where("kind = 'word'").select("word"), zip(words))
    topics = chat_models.chat_topics(
        spark, data_dir, 2, top_words=2000, passes=2, min_count=3
    )
    assert_rows_equal(
        topics.where("kind = 'topic'").selectExpr("sort_array(top_words)"),
        [[words]] * 2,
    )
    with temporary_settings(spark, {ROWS_PER_TASK_SETTING: "250000"}):
        single_block_topics = chat_models.chat_topics(
            spark, data_dir, 2, passes=2, min_count=3
        )
    share_cols = ["line_id", "topic_shares"]
    assert_rows_equal(
        single_block_topics.select(share_cols), rows_of(topics.select(share_cols))
    )
