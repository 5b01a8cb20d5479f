import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from martkit.llm.gray_index import gray_rank
from martkit.llm.reports import simhash_components
from martkit.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from martkit.reporting import create_local_df
from martkit.storage import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    collect_keeping_clashes,
    connected_components,
    edge_case_rows,
    split_words,
    min_component_ids,
    create_documents_df,
    with_clashing_columns,
)
from tests.tables import read_rows, write_tables


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def test_gray_rank_inverts_gray_code(spark):
    ranks = spark.range(100).select(F.xxhash64("id").alias("rank"))
    gray_code = F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1))
    assert ranks.filter(gray_rank(gray_code) != F.col("rank")).isEmpty()


def test_report_matches_reference_on_edge_case_and_sample_rows(
    spark, as_if_large, sample_dir, tmp_path
):
    rows = edge_case_rows() + [
        (r["doc_id"], r["text"]) for r in read_rows(sample_dir, "documents")
    ]
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        min_component_ids(ids, fingerprints, within_hamming_distance(4)),
    )
    assert_rows_equal(
        simhash_components(spark, write_tables(tmp_path, documents=rows)), expected
    )


@pytest.mark.parametrize(("distance", "page_size"), [(4, 1024), (4, 7), (9, 2), (0, 5)])
def test_spanning_edges_preserve_components_of_chains_and_dense_clusters(
    spark, distance, page_size
):
    rng, values = random.Random(distance), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(15):
            flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
            value ^= sum(1 << bit for bit in flipped_bits)
            values.add(value - 2**63)
    values |= {sum(1 << bit for bit in rng.sample(range(24), 4)) for _ in range(150)}
    distinct_df = materialize(
        create_local_df(spark, [[value] for value in values], "fingerprint bigint")
    )
    edges = {
        frozenset(row)
        for row in find_spanning_edges(distinct_df, distance, page_size).collect()
    }
    actual = connected_components(values, lambda *pair: frozenset(pair) in edges)
    assert actual == connected_components(values, within_hamming_distance(distance))


def test_dedup_keeps_only_min_id_per_group(spark, as_if_large):
    ids, texts = zip(*edge_case_rows())
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = connected_components(fingerprints, within_hamming_distance(4))
    fingerprint_by_text = dict(zip(texts, fingerprints))
    expected = dict(
        zip(
            (groups[fp] for fp in fingerprints),
            min_component_ids(ids, fingerprints, within_hamming_distance(4)),
        )
    )
    documents = with_clashing_columns(create_documents_df(spark, edge_case_rows()))
    result = drop_near_duplicates(documents)
    retained_rows = collect_keeping_clashes(result)
    assert result.columns == documents.columns and len(retained_rows) == len(expected)
    assert {
        groups[fingerprint_by_text[row["text"]]]: row["doc_id"] for row in retained_rows
    } == expected


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
