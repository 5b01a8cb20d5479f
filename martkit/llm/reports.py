"""Per-document reports that run each operator on the full input tables with default settings.

Each report takes a Spark session and the input data directory. It returns counts and digests
instead of text, so that runs can be audited and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.corpus import as_bytes, read_corpus_table
from martkit.llm.decontamination import find_contamination
from martkit.llm.language import LanguageModel
from martkit.llm.mixing import plan_mix, word_count
from martkit.llm.quality import QualityModel
from martkit.llm.sharding import assign_shards, shard_for_key
from martkit.llm.simhash import near_duplicate_groups
from martkit.llm.spot_matching import spot_signature_groups
from martkit.llm.substrings import remove_repeated_windows
from martkit.llm.suffix_arrays import remove_earlier_strings
from martkit.llm.warc import read_archives, write_archives
from martkit.sources.tables import repartition_small_scan
from martkit.storage import output_folder, materialize

NUM_SHARDS = 40
QUALITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by CRC32 of ``doc_id``, for portability. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word windows that occur more than once."""
    # Skip single spaces: they need no replacement and are by far the most common separator.
    normalised_text = F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    deduplicated_df = remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = NUM_SHARDS
) -> DataFrame:
    """Report each document's shard and slot, and its shard if one more shard were added."""
    text = as_bytes("text")
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("bigint") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(metadata_df, num_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", num_shards + 1)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    documents_df = read_documents(spark, data_dir).withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = LanguageModel.fit(documents_df.filter("NOT held_out"))
    predictions_df = model.identify(documents_df.select("doc_id", "held_out", "text"))
    return predictions_df.drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in windows matching the benchmark, and summarise matched items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    return remove_earlier_strings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back to report how each page is stored."""
    archive_uri = output_folder(spark, output_dir, "archives").uri
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_uri)
    warc_fields = F.col("fields")
    content_length = F.regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    is_revisit = F.col("record_type") == "revisit"
    return read_archives(spark, archive_uri).select(
        warc_fields["page-id"].cast("bigint").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(warc_fields["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        warc_fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def train_quality_model(
    spark: SparkSession, data_dir: str, max_labels: int = 50_000
) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out a fifth of documents for evaluation.

    Training uses at most ``max_labels`` labels, sampled by a hash of the id and label. The sample
    is broadcast, so only the matching texts are shuffled.
    """
    labels_df = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    train_labels_df = labels_df.filter(F.col("quality").isin(0, 1) & ~_in_fold(0, 5))
    sample_df = train_labels_df.orderBy(F.xxhash64("doc_id", "quality")).limit(
        max_labels
    )
    texts_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return QualityModel.fit(texts_df.join(F.broadcast(sample_df), "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using `train_quality_model` and flag those that meet the threshold."""
    return (
        train_quality_model(spark, data_dir)
        .score(read_documents(spark, data_dir))
        .select(
            "doc_id",
            _in_fold(0, 5).alias("held_out"),
            "score",
            (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def spot_signature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id among documents with similar spot signatures."""
    return spot_signature_groups(read_documents(spark, data_dir))


def cycling_weights(documents_df: DataFrame) -> DataFrame:
    """Assign the default mix weights 1, 2, 3, 1, ... to sources sorted by name, nulls last."""
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    weight = (F.row_number().over(by_name) - 1) % 3 + 1
    return documents_df.select("source").distinct().withColumn("weight", weight)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix defined by `cycling_weights`."""
    size = word_count("text").alias("size")
    sizes_df = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    ).frame
    plan_df = plan_mix(sizes_df, cycling_weights(sizes_df), size=F.col("size"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
