import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import xxhash

from martkit.llm.reports import shard_assignment
from martkit.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.llm.corpus import (
    collect_keeping_clashes,
    collect_with_max_task_rows,
    edge_case_rows,
    create_documents_df,
    with_clashing_columns,
)
from tests.tables import read_rows


def reference_shard(doc_id, num_shards):
    key = xxhash.xxh64_intdigest("" if doc_id is None else str(doc_id), 42)
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_stays_balanced_and_moves_keys_only_to_new_shard():
    keys = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    before = jump_hash(keys, 40)
    after = jump_hash(keys, 41)
    assert set(after[before != after]) == {40}
    assert np.allclose(np.bincount(after) / len(keys), 1 / 41, rtol=0.06)
    assert not jump_hash(keys, 1).any()


def test_assigns_shards_and_contiguous_slots_on_edge_cases(spark, as_if_large):
    documents = with_clashing_columns(create_documents_df(spark, edge_case_rows()))
    rows = collect_keeping_clashes(
        assign_shards(documents.withColumn("Shard", documents.text), 3)
    )
    assert len(rows) == len(edge_case_rows())
    assert all(row["shard"] == reference_shard(row["doc_id"], 3) for row in rows)
    assert_contiguous_slots(rows)


def test_report_matches_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    rows = shard_assignment(spark, sample_dir).collect()
    assert_contiguous_slots(rows)
    assert {
        row.doc_id: (row.size, row.text_crc32, row.shard, row.grown_shard)
        for row in rows
    } == {
        key: (
            len(text) + 16,
            zlib.crc32(text),
            reference_shard(key, 40),
            reference_shard(key, 41),
        )
        for key, text in texts.items()
    }


def test_reassigned_rows_belong_to_new_shards(spark):
    reassigned = find_reassigned_rows(spark.range(500), 4, 6, key="id").collect()
    assert {row.id for row in reassigned} == {
        key for key in range(500) if reference_shard(key, 6) >= 4
    }


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    written_df = write_shards(
        assign_shards(spark.range(300), 2, key="id"), str(tmp_path / "shards")
    )
    assert written_df.count() == 300
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots and slots == list(range(len(slots)))


def test_empty_table(spark):
    assert assign_shards(create_documents_df(spark, []), 5).collect() == []


def test_hot_key_slot_assignment_is_split_across_tasks(spark):
    documents = spark.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS source"
    )
    rows, max_task_rows = collect_with_max_task_rows(
        lambda: assign_shards(documents, 4, "source"), spark
    )
    assert max_task_rows < 200
    assert all(row.shard == reference_shard(row.source, 4) for row in rows)
    assert_contiguous_slots(rows)
