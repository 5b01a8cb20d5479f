"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

All documents in a source have the same expected copy count, such as 0.4 or 2.5. A cumulative sum
of these counts starts from one random offset per source, and a document is sampled once for each
integer its interval crosses. Its copy count is therefore the expected count rounded up or down.
Summing in size order keeps the sampled word count within the largest document's size of the
source's target.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.draws import uniform
from martkit.llm.corpus import unpack_row, pack_row
from martkit.llm.prefix_sums import (
    add_local_prefix_sums,
    hash_prefix_bucket,
    join_cells,
    prefix_sums,
)
from martkit.operators.joins import null_safe_join
from martkit.reporting import create_local_df
from martkit.storage import materialize

# Sum copy counts as decimals so that the result doesn't depend on the order of addition.
_COPIES_TYPE = "decimal(30, 14)"

Weights = DataFrame | Mapping[str | None, float]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def allocate_source_targets(
    sources_df: DataFrame, fraction: float, max_copies: float
) -> DataFrame:
    """Add a ``target`` size, given one row per source with its ``source_size`` and ``weight``.

    The budget, ``fraction`` of the total size, is allocated by weight. Each source is capped at
    ``max_copies`` times its size, and any excess is redistributed to the rest (water-filling).
    Uncapped sources end up with the same allocation per unit of weight: the maximum obtained by
    capping successive sources in the order they reach their limits.
    """
    limit = max_copies * F.col("source_size").cast("double")
    weight = F.col("weight")
    capacity = F.when(weight > 0, limit).otherwise(0.0)
    saturation_order = Window.partitionBy(F.lit(0)).orderBy(
        F.try_divide(limit, weight), "source"
    )
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)

    def subtract_preceding(total: Column, value: Column) -> Column:
        return total - F.coalesce(F.sum(value).over(preceding_rows), F.lit(0.0))

    remaining_budget = subtract_preceding(
        fraction * F.sum("source_size").over(all_rows), capacity
    )
    remaining_weight = subtract_preceding(F.sum(weight).over(all_rows), weight)
    levels_df = sources_df.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    target = F.least(capacity, weight * F.max("level").over(all_rows))
    return levels_df.withColumn("target", target).drop("level")


def plan_mix(
    documents_df: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix, which may be 0.

    ``weights`` is a dict or DataFrame mapping each ``source`` to its ``weight``; null is treated as
    a regular source. Sources with no positive weight or no words contribute nothing. ``size``
    defaults to `word_count`, and null sizes count as 0. Size ties are broken by a hash of ``seed``
    and ``doc_id``, so results are deterministic. Duplicate rows are counted separately.

    Returns every row, along with its ``size`` and its source's ``source_size`` and ``target``.
    """
    plan_df = _compute_copy_counts(
        documents_df, weights, fraction, max_copies, seed, size
    )
    return unpack_row(plan_df, "size", "source_size", "target", "copies")


def mix_sources(
    documents_df: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return each document unchanged, repeated according to its copy count from `plan_mix`."""
    plan_df = _compute_copy_counts(
        documents_df, weights, fraction, max_copies, seed, size
    )
    return unpack_row(
        plan_df.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _compute_copy_counts(
    documents_df: DataFrame,
    weights: Weights,
    fraction: float,
    max_copies: float,
    seed: int,
    size: Column | None,
) -> DataFrame:
    if fraction < 0 or max_copies < 0:
        raise ValueError("share and max_copies can't be negative")
    spark = documents_df.sparkSession
    if isinstance(weights, Mapping):
        weights = create_local_df(
            spark, weights.items(), "source string, weight double"
        )
    size = (
        word_count("text")
        if size is None
        else F.coalesce(size.cast("bigint"), F.lit(0))
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    packed_df = documents_df.select(
        pack_row(), "source", size.alias("size"), doc_hash.alias("draw")
    )
    packed_df = packed_df.withColumn("slice", hash_prefix_bucket(spark, "draw"))
    cell_keys = ["source", "size", "slice"]
    counts_df = materialize(packed_df.groupBy(cell_keys).count()).frame

    sizes_df = counts_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    positive_weights_df = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources_df = null_safe_join(
        sizes_df, positive_weights_df, ["source"], "left"
    ).fillna(0, "weight")
    expected_copies = F.coalesce(
        F.try_divide("target", "source_size"), F.lit(0.0)
    ).cast("decimal(20, 14)")
    targets_df = materialize(
        allocate_source_targets(sources_df, fraction, max_copies).withColumn(
            "each", expected_copies
        )
    ).frame

    cells_df = null_safe_join(counts_df, targets_df, ["source"])
    cell_copies = (F.col("count").cast("decimal(14, 0)") * F.col("each")).cast(
        _COPIES_TYPE
    )
    offsets_df = prefix_sums(
        cells_df.withColumn("in_cell", cell_copies), "in_cell", "source", cell_keys[1:]
    )
    joined_df = join_cells(packed_df, offsets_df, cell_keys).withColumn(
        "expected", F.col("each").cast(_COPIES_TYPE)
    )
    start = F.col("before") + uniform(seed, "mix offset", "source").cast(_COPIES_TYPE)
    copy_count = F.floor(start + F.col("expected")) - F.floor(start)
    return add_local_prefix_sums(joined_df, "expected", "draw").withColumn(
        "copies", copy_count.cast("int")
    )
