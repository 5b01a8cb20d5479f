"""Document clustering by spot signature similarity, using an inverted index per length partition.

Signature sets are deduplicated before matching. Prefix filtering indexes each set under just enough
of its rarest signatures that any two similar sets share a posting list. Long posting lists mostly
hold near-duplicates of one text, so members are first compared with a single pivot. A tiled join
then compares only members that are not yet connected. No edge between two components is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.graph.paths import label_components
from martkit.llm.spot_signatures import (
    EPSILON,
    SpotSignatures,
    length_partition,
    jaccard_similarity,
)
from martkit.operators.joins import salted_join, tiled_join
from martkit.storage import MaterializedTable, materialize


def spot_signature_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    signatures: SpotSignatures = SpotSignatures(),
) -> DataFrame:
    """Return ``doc_id``, ``n_signatures`` and ``component_id`` for each document.

    Fingerprints are connected if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the minimum ID in the connected component. Null texts and texts with no
    words form a single group. IDs may be null or duplicated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    signatures_df = documents.select(
        "doc_id", signatures.of("text").alias("signatures")
    )
    fingerprints = materialize(
        signatures_df.withColumn(
            "digest", F.unhex(F.md5(F.col("signatures").cast("string")))
        )
    )
    distinct_df = fingerprints.frame.groupBy("digest", "signatures").agg(
        F.min("doc_id").alias("doc_id")
    )
    sets_df = materialize(
        distinct_df.withColumn("id", F.monotonically_increasing_id())
    ).frame

    postings = materialize(_build_inverted_index(sets_df, threshold))
    pivots_df = postings.frame.groupBy("list").agg(F.min("id").alias("dst"))
    pivot_pairs_df = salted_join(postings, pivots_df, "list").withColumnRenamed(
        "id", "src"
    )
    pivot_edges_df = _filter_similar_pairs(pivot_pairs_df, sets_df, threshold)
    remaining_edges_df = _filter_similar_pairs(
        _candidate_pairs(postings.frame, pivot_edges_df), sets_df, threshold
    )

    groups = _with_component_labels(
        sets_df.drop("signatures"), pivot_edges_df.union(remaining_edges_df)
    )
    min_ids_df = groups.frame.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    components = materialize(
        salted_join(groups, min_ids_df, "group").select("digest", "component_id")
    )
    labelled_df = salted_join(fingerprints, components.frame, "digest")
    return labelled_df.select(
        "doc_id", F.size("signatures").alias("n_signatures"), "component_id"
    )


def _build_inverted_index(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return (``id``, ``list``) postings for prefix signatures that occur in more than one set."""
    exploded = materialize(
        sets_df.select("id", F.explode("signatures").alias("signature"))
    )
    frequencies = materialize(
        exploded.frame.groupBy("signature").count().filter("count > 1")
    )
    shared_by_id = salted_join(exploded, frequencies.frame, "signature").groupBy("id")
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "signature")), asc=False
    )
    ordered_df = shared_by_id.agg(by_frequency_desc.signature.alias("shared"))
    with_length_df = ordered_df.join(
        sets_df.select("id", F.size("signatures").alias("length")), "id"
    )

    min_overlap = F.greatest(
        F.ceil(threshold * F.col("length") - EPSILON), F.lit(1)
    ).cast("int")
    prefix_signature = F.explode(F.slice("shared", min_overlap, F.col("length"))).alias(
        "signature"
    )
    prefixes_df = with_length_df.select(
        "id",
        prefix_signature,
        length_partition(F.col("length"), threshold).alias("own"),
    )
    replicated_df = prefixes_df.withColumn(
        "partition", F.explode(F.array("own", F.col("own") + 1))
    )
    return replicated_df.select(
        "id", F.xxhash64("signature", "partition").alias("list")
    )


def _candidate_pairs(postings_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Pair posting list members across groups. A list's largest group appears only as ``dst``."""
    members = _with_component_labels(postings_df, edges_df)
    sizes_by_list = members.frame.groupBy("list", "group").count().groupBy("list")
    list_stats_df = sizes_by_list.agg(
        F.max_by("group", "count").alias("largest"), F.count("*").alias("groups")
    )
    multi_group_df = materialize(
        salted_join(members, list_stats_df.filter("groups > 1"), "list")
    ).frame
    src_df = multi_group_df.filter("group != largest").selectExpr(
        "list", "id AS src", "group AS own"
    )
    dst_df = multi_group_df.selectExpr("list", "id AS dst", "group", "largest")
    return tiled_join(src_df, dst_df, "list").filter("group = largest OR group < own")


def _filter_similar_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    ordered_df = pairs_df.filter("src != dst").selectExpr(
        "least(src, dst) src", "greatest(src, dst) dst"
    )
    signatures_df = sets_df.select("id", "signatures")
    with_src_df = ordered_df.distinct().join(signatures_df.toDF("src", "a"), "src")
    joined_df = with_src_df.join(signatures_df.toDF("dst", "b"), "dst")
    return materialize(
        joined_df.filter(jaccard_similarity("a", "b", threshold).isNotNull()).select(
            "src", "dst"
        )
    ).frame


def _with_component_labels(df: DataFrame, edges_df: DataFrame) -> MaterializedTable:
    """Add a ``group`` column with the connected component of each ``id`` in ``edges_df``."""
    labelled_df = df.join(label_components(edges_df), "id", "left")
    return materialize(
        labelled_df.select(*df.columns, F.coalesce("component_id", "id").alias("group"))
    )
