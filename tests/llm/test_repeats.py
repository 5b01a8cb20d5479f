"""Test word-window and substring deduplication against brute-force reference implementations."""

import hashlib
import math
from collections import Counter

import pytest

from martkit.jobs import read_reference_sql
from martkit.llm.reports import substring_dedup_report, repeated_windows
from martkit.llm.substrings import remove_repeated_windows
from martkit.llm.suffix_arrays import remove_earlier_strings
from martkit.session import temporary_settings
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    collect_keeping_clashes,
    edge_case_rows,
    split_words,
    consecutive_ranges,
    same_rows,
    create_documents_df,
    with_clashing_columns,
)
from tests.tables import read_rows

SMALL_BLOCK_SIZE = 80_000


def reference_window_dedup(rows, window):
    tokenized = [split_words(text) for _, text in rows]
    windows = [
        [" ".join(t[i : i + window]) for i in range(len(t) - window + 1)]
        for t in tokenized
    ]
    counts = Counter(ngram for doc_windows in windows for ngram in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        starts = (start for start, ngram in enumerate(doc_windows) if counts[ngram] > 1)
        removed = set().union(*(range(start, start + window) for start in starts))
        retained_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(words), len(removed), consecutive_ranges(
            removed
        ), retained_words


def reference_substring_dedup(rows, length):
    texts = [(math.inf if i is None else i, (text or "").encode()) for i, text in rows]
    min_rank = {}
    for rank, data in sorted(texts, reverse=True):
        min_rank.update(
            {data[i : i + length]: rank for i in range(len(data) - length + 1)}
        )
    for (doc_id, _), (rank, data) in zip(rows, texts):
        starts = (
            i
            for i in range(len(data) - length + 1)
            if min_rank[data[i : i + length]] < rank
        )
        removed = set().union(*(range(start, start + length) for start in starts))
        retained_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        yield doc_id, len(data), len(removed), consecutive_ranges(
            removed
        ), retained_bytes


@pytest.mark.parametrize("window", [1, 6, 35])
def test_window_dedup_matches_reference_on_edge_cases(spark, window):
    documents = with_clashing_columns(create_documents_df(spark, edge_case_rows()))
    result = remove_repeated_windows(documents, window, SMALL_BLOCK_SIZE)
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            row["removed"],
            split_words(row["text"]),
        )
        for row in collect_keeping_clashes(result)
    ]
    assert same_rows(actual, reference_window_dedup(edge_case_rows(), window))


def test_window_dedup_removes_only_full_windows_at_every_offset_pair(spark):
    rows, expected = [], []
    for offset_a, offset_b, size in (
        (a, b, n) for a in range(21) for b in range(21) for n in (34, 35)
    ):
        shared_words = [f"{offset_a}-{offset_b}-{size}-{i}" for i in range(size)]
        for offset in (offset_a, offset_b):
            unique_prefix = [f"own{len(rows)}-{i}" for i in range(offset)]
            expected.append((len(rows), 35 if size == 35 else 0))
            rows.append((len(rows), " ".join(unique_prefix + shared_words)))
    result = remove_repeated_windows(
        create_documents_df(spark, rows), block_bytes=300_000
    )
    assert_rows_equal(result.select("doc_id", "n_removed"), expected)


def test_window_dedup_handles_multiple_blocks_per_task(spark):
    documents = create_documents_df(
        spark, [(i, f"own{i} shared{i // 2} end") for i in range(101)]
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result = remove_repeated_windows(documents, window=2, block_bytes=400)
        assert_rows_equal(
            result.select("doc_id", "n_removed"),
            [(i, 2 * (i < 100)) for i in range(101)],
        )


def test_window_dedup_preserves_whitespace_in_retained_text(spark):
    documents = create_documents_df(
        spark, [(1, "Top\n\na b c\tend."), (2, "a  b\nc"), (3, " as\tit was ")]
    )
    result = remove_repeated_windows(documents, window=3).select("doc_id", "text")
    assert_rows_equal(result, [(1, "Top\n\n\tend."), (2, ""), (3, " as\tit was ")])


@pytest.mark.parametrize(("length", "copies_per_shard"), [(50, 256), (50, 2), (17, 1)])
def test_substring_dedup_matches_reference_on_edge_cases(
    spark, length, copies_per_shard
):
    documents = with_clashing_columns(create_documents_df(spark, edge_case_rows()))
    result = remove_earlier_strings(
        documents, length, SMALL_BLOCK_SIZE, copies_per_shard
    )
    columns = ("doc_id", "n_bytes", "n_removed", "removed", "kept")
    actual = [
        tuple(row[name] for name in columns) for row in collect_keeping_clashes(result)
    ]
    assert same_rows(actual, reference_substring_dedup(edge_case_rows(), length))


def test_substring_match_requires_min_length_within_one_document(spark):
    rows = enumerate(
        ["0123456789é", "abcde", "012345678", "56789éabcde", "123456789è"], 1
    )
    result = remove_earlier_strings(create_documents_df(spark, rows), min_length=10)
    assert_rows_equal(
        result.filter("n_removed > 0").select("doc_id", "kept", "text"),
        [(5, b"\xa8", "�")],
    )


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_earlier_strings])
def test_empty_table(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


def test_window_report_matches_reference_sql(spark, sample_dir):
    report = repeated_windows(spark, sample_dir)
    assert_matches_sql(report, sample_dir, read_reference_sql(repeated_windows))


def test_substring_report_shuffles_texts_once(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (*counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in reference_substring_dedup(rows, 50)
    ]
    report = substring_dedup_report(spark, sample_dir)
    assert same_rows(map(tuple, report.collect()), expected)
    assert (
        get_physical_plan(report).split("Initial Plan")[0].count("ReusedExchange") == 2
    )
