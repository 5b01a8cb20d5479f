"""End-to-end pipeline tests on synthetic documents with junk, duplicates and benchmark items."""

import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from martkit.reporting import create_local_df
from martkit.storage import materialize
from tests.llm.corpus import (
    collect_keeping_clashes,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.tables import write_tables

BENCHMARK_ITEM = generate_text(600, 25)
CLEAN_DOCS = {2000 + seed: generate_text(2000 + seed, 200) for seed in range(60)}
JUNK_DOCS = {
    3000 + seed: generate_text(seed, 90).replace(" ", "### ") for seed in range(20)
}
DUPLICATE_DOCS = {
    4000: CLEAN_DOCS[2001],
    4001: CLEAN_DOCS[2002].replace(" ", "\n"),
    4002: CLEAN_DOCS[2003] + " ka",
}
CONTAMINATED_DOCS = {
    5000: f"{generate_text(5000, 300)} {BENCHMARK_ITEM} {generate_text(5001, 300)}"
}


def write_corpus(spark, folder, documents, labels, benchmark_items):
    benchmark = create_local_df(spark, benchmark_items, "item_id bigint, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return write_tables(folder, documents=documents, labels=labels)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rows = [
        *(CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        *edge_case_rows(),
    ]
    documents = [
        (*row, None, ["web", "web", "books", None][i % 4]) for i, row in enumerate(rows)
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | JUNK_DOCS
        if doc_id % 2
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents,
        labels,
        [(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_targeted_documents_and_keeps_clean_rows(spark, corpus_dir):
    docs = with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    columns, ids_by_stage = docs.columns, []
    for _, stage in PIPELINE_STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir)).frame
        ids_by_stage.append([row["doc_id"] for row in collect_keeping_clashes(docs)])
    seeded_ids = (CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).keys()
    assert seeded_ids & ids_by_stage[0] == seeded_ids - JUNK_DOCS
    assert (
        seeded_ids & ids_by_stage[1] == seeded_ids - JUNK_DOCS - DUPLICATE_DOCS.keys()
    )
    assert seeded_ids & ids_by_stage[2] == CLEAN_DOCS.keys()
    assert set(ids_by_stage[3]) < set(ids_by_stage[2]) and len(ids_by_stage[3]) > len(
        set(ids_by_stage[3])
    )
    assert sorted(ids_by_stage[4], key=str) == sorted(ids_by_stage[3], key=str)
    assert docs.columns == [*columns, "shard", "slot"]


def test_empty_tables(spark, tmp_path):
    result = run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert result.collect() == []
