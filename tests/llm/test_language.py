import pytest
from pyspark.sql import functions as F

from martkit.llm.language import (
    SEGMENT_BYTES,
    LanguageAutomaton,
    LanguageModel,
    cross_entropies,
    normalise,
)
from martkit.llm.reports import language_predictions
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    collect_keeping_clashes,
    edge_case_rows,
    generate_text,
    create_documents_df,
    with_clashing_columns,
)
from tests.tables import read_rows, write_tables

SYLLABLES = {
    "aa": "ka lo mi nu pe ra so tü vé 語",
    "bb": "sch ung ein ber ö",
    "cc": "да ни ко жу",
}


def reference_phrase_count(text, passages):
    count = 0
    for start in range(0, len(text), SEGMENT_BYTES):
        remaining = text[start : start + SEGMENT_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and any(
                remaining[: length + 1] in passage for passage in passages
            ):
                length += 1
            remaining, count = remaining[length:], count + 1
    return count


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(i, 90, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(9)
    ]
    invalid_rows = [
        (None, None, "aa"),
        (1, "1 + 1 = 2", "dd"),
        (2, "no language", None),
    ]
    return create_documents_df(
        spark, rows + rows[-1:] * 30 + invalid_rows, "lang string"
    )


def test_phrase_counts_match_greedy_parse():
    passages = normalise([generate_text(seed, 40).encode() for seed in range(3)])
    automaton = LanguageAutomaton.of("aa", passages)
    texts = [
        *normalise([generate_text(9, 300).encode(), b"Xyz, QQ!", "KALOTÜ".encode()]),
        passages[0],
    ]
    expected = [reference_phrase_count(text, passages) / len(text) for text in texts]
    assert cross_entropies([automaton], texts)[
        0
    ] / automaton.phrase_bits == pytest.approx(expected)


def test_edge_case_rows(spark, labelled):
    model = LanguageModel.fit(with_clashing_columns(labelled))
    assert [language.name for language in model.languages] == ["aa", "bb", "cc"]
    documents = with_clashing_columns(
        create_documents_df(spark, edge_case_rows())
    ).withColumn("score", F.lit("old"))
    rows = collect_keeping_clashes(model.identify(documents))
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == has_letter
        assert 0 <= row["score"] <= has_letter
        assert row["lang_pred"] == "aa" or "kalo" not in (row["text"] or "")


def test_prediction_uses_full_text(spark, labelled):
    mostly_cc = f"{generate_text(50, 2000, SYLLABLES['bb'])} {generate_text(51, 9000, SYLLABLES['cc'])}"
    predictions = LanguageModel.fit(labelled, passages=4).identify(
        create_documents_df(spark, [(1, mostly_cc)])
    )
    assert predictions.first().lang_pred == "cc"


def test_fit_rejects_too_many_languages(labelled):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(labelled, max_languages=2)


def test_empty_tables(spark):
    model = LanguageModel.fit(create_documents_df(spark, [], "lang string"))
    assert model.identify(create_documents_df(spark, [])).collect() == []
    assert_rows_equal(
        model.identify(create_documents_df(spark, [(1, "word")])),
        [(1, "word", "und", 0.0, None)],
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_dir, tmp_path
):
    documents = {row["doc_id"]: row for row in read_rows(larger_dir, "documents")}
    predictions = language_predictions(spark, larger_dir).collect()
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.98

    for row in predictions:
        if row.held_out:
            documents[row.doc_id]["lang"] = "leaked"
    relabelled_dir = write_tables(tmp_path, documents=reversed(documents.values()))
    assert_rows_equal(language_predictions(spark, relabelled_dir), predictions)
