"""Topic modelling and word embeddings for chat lines.

Both models are stored as tables with one row per word, so vocabulary size is unbounded. Every
pass trains on all lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.draws import uniform
from martkit.jobs import job
from martkit.ml.fitting import SEED
from martkit.ml.table_models import TrainingBlocks, block_count
from martkit.ml.text_features import STOP_WORDS
from martkit.ml.word_learning import TopicInference, line_sums, skip_gram_pass
from martkit.operators.bags import union_with_label
from martkit.similarity.matches import find_top_matches
from martkit.sources.tables import read_table, repartition_small_scan
from martkit.storage import MaterializedTable, materialize

# Cost of processing one word in a training pass, relative to aggregating one row.
_WORD_COST = 8
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class _ChatCorpus:
    """Lines tokenized into ``words``, their training blocks, and an ``id``/``count`` vocabulary."""

    lines: DataFrame
    blocks: TrainingBlocks
    vocabulary: MaterializedTable

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, min_count: int) -> _ChatCorpus:
        """Load the chat lines and tokenize them into lowercase letter runs, dropping stop words."""
        lowered = F.lower(F.coalesce("line", F.lit("")))
        tokens = F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}]+"), 0)
        words = F.filter(tokens, lambda word: ~word.isin(*STOP_WORDS)).alias("words")
        lines = materialize(
            repartition_small_scan(read_table(spark, data_dir, "chat_lines")).select(
                "line_id", words
            )
        )
        num_blocks = block_count(
            spark, lines.measure(n=F.sum(F.size("words")))["n"] or 0, _WORD_COST
        )
        blocks = TrainingBlocks(
            lines.frame, F.xxhash64("line_id"), num_blocks, F.col("words")
        )
        word_counts = (
            lines.frame.select(F.explode("words").alias("id")).groupBy("id").count()
        )
        return cls(
            lines.frame,
            blocks,
            materialize(word_counts.filter(F.col("count") >= min_count)),
        )

    def with_vectors(self, line_vectors: DataFrame) -> DataFrame:
        return self.lines.join(
            line_vectors.withColumnRenamed("id", "line_id"), "line_id", "left"
        )


def _random_vector(size: int) -> Column:
    """Return a uniform random vector that is deterministic for each word."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(size)), lambda i: uniform(SEED, "start", "id", i)
    )


def _build_topic_inference(model: MaterializedTable, topics: int) -> TopicInference:
    sums = F.array(*(F.sum(F.col("vector")[topic]) for topic in range(topics)))
    stats = model.measure(totals=sums, words=F.count("*"))
    return TopicInference(np.array(stats["totals"], float), stats["words"])


def _top_words(model: DataFrame, totals: np.ndarray, top_k: int) -> DataFrame:
    weight = F.col("count") / F.lit(totals.tolist())[F.col("topic")]
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("count"), "id")
    )
    return (
        model.select("id", F.posexplode("vector").alias("topic", "count"))
        .withColumn("place", rank)
        .filter(F.col("place") <= top_k)
        .groupBy("topic")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "id", weight.alias("w")))
            ).alias("top")
        )
        .selectExpr("topic", "top.id AS top_words", "top.w AS word_weights")
    )


@job
def chat_topics(
    spark: SparkSession,
    data_dir: str,
    topics: int = 10,
    top_words: int = 10,
    passes: int = 15,
    min_count: int = 2,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) topic model to the chat lines.

    Rows of ``kind`` 'topic' hold a topic's ``top_words`` and their ``word_weights``. Rows of kind
    'line' hold a line's ``topic_shares`` and dominant ``topic``. A line with no word that occurs at
    least ``min_count`` times in the corpus gets uniform shares and a null topic.
    """
    corpus = _ChatCorpus.read(spark, data_dir, min_count)
    # Skew the initial weights, since topics that start out similar take many passes to diverge.
    initial_vector = F.transform(
        _random_vector(topics), lambda x: F.col("count") * x**2
    )
    model = materialize(
        corpus.vocabulary.frame.select("id", initial_vector.alias("vector"))
    )
    for _ in range(passes if corpus.vocabulary.rows else 0):
        prev_model = model
        count_words = _build_topic_inference(model, topics).word_counts
        model = materialize(
            corpus.blocks.sum_parts(prev_model.frame, count_words, topics)
        )
        prev_model.release()

    inference = _build_topic_inference(model, topics)
    shares = F.col("vector")
    inferred_df = corpus.blocks.apply(model.frame, inference.line_shares, "bigint")
    lines_df = corpus.with_vectors(inferred_df).select(
        "line_id",
        (F.array_position(shares, F.array_max(shares)).cast("int") - 1).alias("topic"),
        F.coalesce(shares, F.lit([1 / topics] * topics)).alias("topic_shares"),
    )
    topics_df = _top_words(model.frame, inference.totals, top_words)
    return union_with_label({"topic": topics_df, "line": lines_df}, "kind")


def similar_words(vectors: DataFrame, top_k: int) -> DataFrame:
    """Add each word's ``top_k`` ``similar_words`` by descending cosine similarity of ``vector``."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    words = materialize(
        vectors.withColumns({"id": F.monotonically_increasing_id(), "length": norm})
    )
    normalized = materialize(
        words.frame.selectExpr("id", "transform(vector, x -> x / length) AS vector")
    )
    # Request one extra match, since each word is its own nearest neighbour.
    matches = find_top_matches(normalized.frame, normalized.frame, top_k + 1).filter(
        "id != match_id"
    )
    joined_df = matches.join(
        words.frame.selectExpr("id AS match_id", "word"), "match_id"
    )
    best = F.slice(
        F.sort_array(F.collect_list(F.struct("place", "word", "score"))), 1, top_k
    )
    return words.frame.join(
        joined_df.groupBy("id").agg(best.alias("best")), "id", "left"
    ).selectExpr(
        "word", "vector", "best.word AS similar_words", "best.score AS similarities"
    )


@job
def word_embeddings(
    spark: SparkSession,
    data_dir: str,
    size: int = 32,
    min_count: int = 2,
    passes: int = 4,
    neighbours: int = 5,
) -> DataFrame:
    """Train skip-gram word embeddings on the chat lines.

    Rows of ``kind`` 'word' hold a word's ``vector``, its ``similar_words`` and their cosine
    ``similarities``. Rows of kind 'line' hold the mean vector of a line's words, treating words
    that occur fewer than ``min_count`` times as zero vectors.
    """
    corpus = _ChatCorpus.read(spark, data_dir, min_count)
    initial_vector = F.transform(
        _random_vector(2 * size), lambda x: (x - 0.5) / size**0.5
    )
    model = materialize(
        corpus.vocabulary.frame.select("id", initial_vector.alias("vector"))
    )
    mean_expr = f"transform(slice(vector, 1, {2 * size}), x -> x / vector[{2 * size}]) AS vector"
    for epoch in range(passes if corpus.vocabulary.rows else 0):
        train_block = partial(
            skip_gram_pass, _LEARNING_RATE * (1 - epoch / passes), SEED + epoch
        )
        prev_model = model
        sums = corpus.blocks.sum_parts(model.frame, train_block, 2 * size + 1)
        model = materialize(sums.selectExpr("id", mean_expr))
        prev_model.release()

    vectors = model.frame.withColumn("vector", F.slice("vector", 1, size))
    line_mean = F.transform("vector", lambda total: total / F.size("words"))
    lines_df = corpus.with_vectors(
        corpus.blocks.apply(vectors, line_sums, "bigint")
    ).select(
        "line_id",
        F.coalesce(line_mean, F.array_repeat(F.lit(0.0), size)).alias("vector"),
    )
    words_df = similar_words(vectors.withColumnRenamed("id", "word"), neighbours)
    return union_with_label({"word": words_df, "line": lines_df}, "kind")
