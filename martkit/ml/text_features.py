"""Text feature extraction. Per-document counts are computed within each row to avoid a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import tokens
from martkit.jobs import job
from martkit.operators.joins import skew_aware_lookup_join
from martkit.sources.tables import read_table, repartition_small_scan
from martkit.storage import materialize

STOP_WORDS = ("a", "an", "and", "in", "is", "it", "of", "the", "to")


def term_counts(documents: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term`` with its ``term_count``.

    Counts come from run-length encoding the sorted tokens. A document with no tokens yields one
    row with nulls in both columns.
    """
    run_ends = """filter(transform(_sorted, (x, i) -> if(x <=> get(_sorted, i + 1), 0, i + 1)),
                         x -> x > 0)"""
    runs = """transform(_ends, (x, i) -> struct(
        _sorted[x - 1] AS term, x - coalesce(get(_ends, i - 1), 0) AS term_count))"""
    return (
        documents.withColumn("_sorted", F.sort_array(tokens("text")))
        .withColumn("_ends", F.expr(run_ends))
        .select(*documents.drop("text").columns, F.inline_outer(F.expr(runs)))
    )


def tokenize(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Replace ``text`` with ``token_count``, ``word_count``, ``kept_tokens`` and ``bigrams``."""
    filtered_tokens = F.filter("_tokens", lambda token: ~token.isin(*stop_words))
    bigrams = """transform(slice(kept_tokens, 2, size(kept_tokens)),
                           (token, i) -> concat(kept_tokens[i], ' ', token))"""
    return (
        documents.fillna("", "text")
        .withColumn("_tokens", tokens("text"))
        .select(
            *documents.drop("text").columns,
            F.size("_tokens").alias("token_count"),
            F.regexp_count(F.lower("text"), F.lit(r"\w+")).alias("word_count"),
            filtered_tokens.alias("kept_tokens"),
        )
        .withColumn("bigrams", F.expr(bigrams))
    )


@job
def text_tokens(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return each document's token and word counts, non-stop-word tokens and their bigrams."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize(repartition_small_scan(documents), stop_words)


def compute_tf_idf(documents: DataFrame, min_documents: int) -> DataFrame:
    """Return `term_counts` with a TF-IDF ``weight`` for terms in ``min_documents`` or more.

    The vocabulary stays in a DataFrame, so it needs no size limit.
    """
    postings = materialize(term_counts(documents)).frame.filter("term IS NOT NULL")
    doc_frequencies = postings.groupBy("term").agg(F.count("*").alias("doc_count"))
    vocabulary = materialize(
        doc_frequencies.filter(F.col("doc_count") >= min_documents)
    ).frame
    idf = F.log((documents.count() + 1) / (F.col("doc_count") + 1))
    return skew_aware_lookup_join(postings, vocabulary, ["term"], "doc_count").select(
        *documents.drop("text").columns,
        "term",
        F.col("term_count").cast("bigint"),
        "doc_count",
        (F.col("term_count") * idf).alias("weight"),
    )


@job
def tf_idf(spark: SparkSession, data_dir: str, min_documents: int = 2) -> DataFrame:
    """Compute the TF-IDF weight of each term in each document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return compute_tf_idf(repartition_small_scan(documents), min_documents)


def hash_features(
    df: DataFrame, text_col: str, category_cols: Sequence[str], width: int
) -> DataFrame:
    """Add ``features``, a sparse ML vector counting hashed tokens and non-null category values."""
    # Tokens never contain spaces, so the space distinguishes category terms from tokens.
    category_terms = [
        F.concat(F.lit(f"{name} "), F.col(name).cast("string"))
        for name in category_cols
    ]
    terms = F.concat(tokens(text_col), F.array_compact(F.array(*category_terms)))
    hasher = HashingTF(numFeatures=width, inputCol="_terms", outputCol="features")
    return hasher.transform(df.withColumn("_terms", terms)).drop("_terms")


@job
def hashed_features(
    spark: SparkSession, data_dir: str, width: int = 2**18
) -> DataFrame:
    """Hash each chat line's tokens and account id into a sparse vector of size ``width``."""
    hashed = hash_features(
        read_table(spark, data_dir, "chat_lines"), "line", ["account_id"], width
    )
    return hashed.select(
        "line_id", F.unwrap_udt("features").alias("sparse")
    ).selectExpr(
        "line_id",
        "sparse.indices AS slots",
        "sparse.values AS weights",
        "aggregate(sparse.values, 0D, (total, weight) -> total + weight) AS total_weight",
    )
