import re
from collections import defaultdict

import pytest

from martkit.jobs import read_reference_sql
from martkit.llm.decontamination import PART_BYTES, decontaminate, find_contamination
from martkit.llm.reports import benchmark_contamination
from martkit.reporting import create_local_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    collect_keeping_clashes,
    collect_with_max_task_rows,
    edge_case_rows,
    generate_text,
    consecutive_ranges,
    same_rows,
    create_documents_df,
    with_clashing_columns,
)


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def edge_case_items():
    """Return overlapping, duplicate, short, empty and null-id benchmark items."""
    original = generate_text(1, 300).split()
    passage = generate_text(2, 60).split()
    excerpts = [
        original[20:45],
        original[30:70],
        original[33:36],
        passage[:10],
        passage[-9:],
    ]
    return [
        *((8 + i, ", ".join(words)) for i, words in enumerate(excerpts)),
        (100, " ".join(passage[:10])),
        (100, " ".join(original[200:209] + ["other"] + original[210:219])),
        (None, " ".join(original[100:112])),
        *((1, "HA " * 12), (2, "One"), (3, "?!"), (4, None), (2, "One")),
    ]


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_contamination(rows, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), len(hit_positions), consecutive_ranges(
            hit_positions
        ), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    ("window", "part_bytes"), [(10, PART_BYTES), (10, 400), (2, PART_BYTES)]
)
def test_edge_case_rows(spark, as_if_large, window, part_bytes):
    documents = with_clashing_columns(create_documents_df(spark, edge_case_rows()))
    result = find_contamination(
        documents, create_benchmark_df(spark, edge_case_items()), window, part_bytes
    )
    columns = ("doc_id", "n_words", "n_hit", "hits", "item_ids")
    actual = [
        tuple(row[name] for name in columns) for row in collect_keeping_clashes(result)
    ]
    assert same_rows(
        actual, reference_contamination(edge_case_rows(), edge_case_items(), window)
    )


def test_removes_matched_spans_and_drops_documents_over_max_coverage(spark):
    benchmark = create_benchmark_df(spark, [(1, "a b c d e")])
    documents = create_documents_df(
        spark, [(1, "x y: A b, C d! z w"), (2, "x b c d"), (3, "a b"), (4, None)]
    )
    cleaned = decontaminate(documents, benchmark, window=3, max_coverage=0.5)
    assert_rows_equal(cleaned, [(1, "x y: ! z w"), (3, "a b"), (4, None)])
    longest_matches = find_contamination(documents, benchmark, window=3).select(
        "doc_id", "longest_match"
    )
    assert_rows_equal(longest_matches, [(1, 4), (2, 3), (3, 0), (4, 0)])


def test_empty_tables(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert_rows_equal(
        decontaminate(
            create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
        ),
        [(1, "a")],
    )


def test_report_matches_reference_sql(spark, sample_dir):
    report = benchmark_contamination(spark, sample_dir)
    assert_matches_sql(report, sample_dir, read_reference_sql(benchmark_contamination))
    assert not report.filter("contaminated").isEmpty()


def test_duplicate_texts_do_not_cause_skew_with_multipart_benchmark(spark):
    documents = create_documents_df(
        spark, [(i, ["a b c d", None, f"own{i}"][i % 3]) for i in range(600)]
    )
    benchmark = create_benchmark_df(spark, list(enumerate("abcd")))
    rows, max_task_rows = collect_with_max_task_rows(
        lambda: find_contamination(documents, benchmark, part_bytes=6), spark
    )
    assert max_task_rows < 100
    assert sorted((row.doc_id, row.n_hit) for row in rows) == [
        (i, 0 if i % 3 else 4) for i in range(600)
    ]
