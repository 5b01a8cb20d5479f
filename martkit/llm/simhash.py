"""Near-duplicate document clustering with SimHash (Charikar, 2002) and exact Hamming search.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are bucketed so
that any two within the distance threshold share a bucket, sorted by Gray rank, and split into
pages. A page is an upper node of a `GrayIndex`: Spark prunes page pairs using each page's common
bits, and a task searches the lower nodes. Most buckets fit in one page, while skewed buckets are
spread across tasks. Each task returns a spanning forest of its matches instead of every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.graph.paths import local_connected_components, label_components
from martkit.llm.corpus import make_text_udf, unpack_row, pack_row
from martkit.llm.gray_index import GrayIndex, gray_rank
from martkit.llm.spans import concat_ranges
from martkit.llm.words import LOWER_CASE, TokenizedTexts
from martkit.operators.joins import salted_join
from martkit.session import estimate_task_count
from martkit.storage import MaterializedTable, materialize

PAGE_SIZE = 1024
_QUERY_BATCH_SIZE = 2048
# Cost of searching for one fingerprint, relative to aggregating one row.
_SEARCH_COST = 4
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """Compute a text's SimHash: a bit is set if over half of the shingles' XXH64 hashes set it.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle`` words joined
    by spaces, or all words if there are fewer. Repeated shingles count each time they occur.
    Returns 0 for null text or text with no words.
    """
    if shingle < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: list[bytes]) -> dict:
        words = TokenizedTexts.of(texts, LOWER_CASE)
        shingle_counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
        text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        starts = concat_ranges(words.firsts[:-1], words.firsts[:-1] + shingle_counts)
        hashes = words.joined_hashes(
            starts, np.minimum(starts + shingle, words.firsts[1:][text_indices])
        )
        bit_counts = [
            np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
        return {"bits": np.packbits(majority_bits).view(np.int64)}

    return make_text_udf(compute_fingerprints, "bits bigint")(text).bits


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the `simhash` ``fingerprint`` and ``component_id`` for each document.

    Fingerprints, including 0, are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum ID in the connected component. IDs may be null or duplicated;
    ``component_id`` is null only if every ID in the component is null.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash("text", shingle).alias("fingerprint"))
    )
    groups = _group_fingerprints(fingerprints, max_distance)
    min_ids_df = groups.frame.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    components = materialize(
        salted_join(groups, min_ids_df, "group").select("fingerprint", "component_id")
    )
    labelled_df = salted_join(fingerprints, components.frame, "fingerprint")
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per `near_duplicate_groups` group, choosing the smallest ID.

    Null IDs sort last, and ties are broken by a hash of the text.
    """
    # Match the materialized key's nullability so the window can reuse the join's text shuffle.
    key_fields = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    row_key = key_fields.cast("struct<no_id: boolean, id: bigint, text: bigint>").alias(
        "identity"
    )
    fingerprints = materialize(
        documents.select(row_key, simhash("text", shingle).alias("fingerprint"))
    )
    groups_df = _group_fingerprints(fingerprints, max_distance, "identity").frame
    canonical_keys_df = groups_df.groupBy("group").agg(
        F.min("identity").alias("identity")
    )
    canonical_df = documents.select(pack_row(), row_key).join(
        canonical_keys_df, "identity", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    return unpack_row(
        canonical_df.withColumn("repeat", row_number).filter("repeat = 1")
    )


def _group_fingerprints(
    fingerprints: MaterializedTable, max_distance: int, id_col: str = "doc_id"
) -> MaterializedTable:
    """Return each distinct ``fingerprint`` with its minimum ``id_col`` and its ``group`` label."""
    distinct = materialize(
        fingerprints.frame.groupBy("fingerprint").agg(F.min(id_col).alias(id_col))
    )
    edges = materialize(find_spanning_edges(distinct, max_distance))
    labels_df = label_components(edges.frame).selectExpr(
        "id AS fingerprint", "component_id AS group"
    )
    labelled_df = distinct.frame.join(labels_df, "fingerprint", "left")
    return materialize(
        labelled_df.withColumn("group", F.coalesce("group", "fingerprint"))
    )


def find_spanning_edges(
    distinct: MaterializedTable, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (``src``, ``dst``) spanning each component of similar ``fingerprint`` values."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    masks = _bucket_masks(distinct.rows / page_size, max_distance)
    num_partitions = estimate_task_count(
        distinct.frame.sparkSession, distinct.rows * len(masks), _SEARCH_COST
    )
    pages_df = materialize(
        _build_pages(distinct.frame, masks, page_size, num_partitions)
    ).frame

    headers_df = pages_df.select("bucket", "page", "mask", "pattern")
    query_headers_df = headers_df.toDF(
        "bucket", "query_page", "query_mask", "query_pattern"
    )
    min_distance = F.expr("bit_count((pattern ^ query_pattern) & mask & query_mask)")
    candidates_df = (
        headers_df.join(query_headers_df, "bucket")
        .filter("page < query_page")
        .filter(min_distance <= max_distance)
    )
    members_df = pages_df.select("page", "members")
    cross_page_df = candidates_df.join(members_df, "page").join(
        members_df.toDF("query_page", "queries"), "query_page"
    )
    same_page_df = pages_df.filter("size(members) > 1").selectExpr(
        "members", "members AS queries"
    )
    searches_df = same_page_df.unionByName(
        cross_page_df.select("members", "queries")
    ).repartition(num_partitions)
    return searches_df.mapInArrow(
        partial(_search_pages, max_distance), "src bigint, dst bigint"
    )


def _bucket_masks(num_buckets: float, max_distance: int) -> list[int]:
    """Build bit masks that each yield about ``num_buckets`` buckets.

    The bits are split into blocks. Matching fingerprints differ in at most ``max_distance`` blocks,
    so at least one mask excludes all of their differing bits.
    """
    num_blocks, required_bits = max_distance + 1, math.log2(max(num_buckets, 1))
    while 64 * (num_blocks - max_distance) / num_blocks < required_bits:
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [
        sum(selected)
        for selected in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_pages(
    distinct_df: DataFrame, masks: list[int], page_size: int, num_partitions: int
) -> DataFrame:
    """Split buckets into Gray-ordered pages, with common bits given by ``mask`` and ``pattern``."""
    fingerprint = F.col("fingerprint")
    ranked_df = distinct_df.select(fingerprint, gray_rank(fingerprint).alias("rank"))
    masked_df = ranked_df.withColumn("mask", F.explode(F.lit(masks)))
    bucket = F.xxhash64("mask", fingerprint.bitwiseAND(F.col("mask"))).alias("bucket")
    entries_df = masked_df.select(bucket, "rank", fingerprint).repartitionByRange(
        num_partitions, "bucket", "rank"
    )
    numbered_df = entries_df.sortWithinPartitions("bucket", "rank").withColumn(
        "number", F.monotonically_increasing_id()
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct("rank", fingerprint))
    ).fingerprint
    return numbered_df.groupBy(
        "bucket", F.expr(f"number div {page_size}").alias("run")
    ).agg(
        F.min("number").alias("page"),
        F.expr("~(bit_and(fingerprint) ^ bit_or(fingerprint))").alias("mask"),
        F.bit_and(fingerprint).alias("pattern"),
        sorted_members.alias("members"),
    )


def _search_pages(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, queries = (
            column.flatten().to_numpy().view(np.uint64) for column in batch.columns
        )
        page_sizes, query_counts = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        index = GrayIndex(members, page_sizes)
        page_indices = np.repeat(np.arange(batch.num_rows), query_counts)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            chunk = slice(offset, offset + _QUERY_BATCH_SIZE)
            src, dst = index.search(queries[chunk], page_indices[chunk], max_distance)
            nodes, roots = local_connected_components(src[src != dst], dst[src != dst])
            edges = np.array([nodes, roots])[:, nodes != roots].copy().view(np.int64)
            yield pa.record_batch({"src": edges[0], "dst": edges[1]})
