"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output. All but the last preserve the input schema and
leave the retained rows unchanged. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from martkit.llm.corpus import read_corpus_table
from martkit.llm.decontamination import decontaminate
from martkit.llm.mixing import mix_sources
from martkit.llm.reports import (
    QUALITY_THRESHOLD,
    NUM_SHARDS,
    cycling_weights,
    train_quality_model,
)
from martkit.llm.sharding import assign_shards, write_shards
from martkit.llm.simhash import drop_near_duplicates
from martkit.session import build_session
from martkit.sources.tables import repartition_small_scan
from martkit.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on labelled documents. Null text scores as empty."""
    return train_quality_model(spark, sf_dir).keep_good(
        repartition_small_scan(docs), QUALITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(repartition_small_scan(docs), shingle=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share any n-gram with a benchmark item, as the answer may be nearby.

    Documents with null or empty text are kept.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(repartition_small_scan(docs), benchmark, max_coverage=0.0)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights. Null counts as a source."""
    return mix_sources(docs, cycling_weights(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Rows with the same id, including null, share a shard."""
    return assign_shards(docs, NUM_SHARDS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `PIPELINE_STAGES` on ``documents``, writing each result to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in PIPELINE_STAGES:
        materialized = materialize(stage(spark, docs, sf_dir))
        if previous is not None:
            previous.release()
        docs, previous = materialized.frame, materialized
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
