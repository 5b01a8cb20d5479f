"""Document classification models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import tokens
from martkit.jobs import job
from martkit.ml.datasets import class_sizes, last_digit_at_least
from martkit.ml.fitting import fit_all
from martkit.ml.metrics import class_metrics
from martkit.reporting import create_empty_df, log_metrics
from martkit.session import MAX_CONCURRENT_JOBS
from martkit.sources.tables import read_table, repartition_small_scan
from martkit.storage import output_folder, materialize

# Limits on the broadcast part of a naive Bayes model: maximum weight count and term length.
_COMMON_WEIGHTS, _COMMON_TERM_LENGTH = 2**18, 32
_SCORED_DOCUMENTS_SCHEMA = """doc_id bigint, quality int, probability double, prediction int, slots int,
    penalty double"""


def naive_bayes(
    train_df: DataFrame, documents: DataFrame, label: str, smoothing: float = 1.0
) -> DataFrame:
    """Fit multinomial naive Bayes and replace ``text`` in ``documents`` with a ``prediction``.

    ``documents`` must be distinct. The model is a DataFrame of per-term counts, so the vocabulary
    is neither capped nor hashed.
    """
    if documents.isEmpty():
        return documents.drop("text").withColumn("prediction", F.col(label))
    docs_per_class = class_sizes(train_df, label)
    classes = list(docs_per_class)
    count_exprs = [F.count_if(F.col(label) == value) for value in classes]
    terms = train_df.select(label, F.explode(tokens("text")).alias("term"))
    term_counts = materialize(
        terms.groupBy("term").agg(F.array(*count_exprs).alias("counts"))
    )
    class_counts = [F.col("counts")[i] for i in range(len(classes))]
    token_totals = term_counts.frame.agg(*map(F.sum, class_counts)).first()
    log_likelihoods = [
        F.log(
            (count + smoothing)
            / max((total or 0) + smoothing * term_counts.rows, smoothing)
        )
        for count, total in zip(class_counts, token_totals)
    ]
    model = term_counts.frame.select(
        "term",
        F.array(*log_likelihoods).alias("weights"),
        sum(class_counts).alias("occurrences"),
    )
    log_priors = map(math.log, docs_per_class.values())
    scores = F.array(
        *[F.col("evidence")[i] + log_prior for i, log_prior in enumerate(log_priors)]
    )
    best_pos = F.array_position(scores, F.array_max(scores)).cast("int")
    scored = _sum_token_weights(documents, model, len(classes))
    return scored.withColumn("prediction", F.element_at(F.lit(classes), best_pos)).drop(
        "evidence"
    )


def _sum_token_weights(documents: DataFrame, model: DataFrame, size: int) -> DataFrame:
    """Replace ``text`` with ``evidence``, the sum of its tokens' ``weights`` in ``model``.

    A few common terms account for most tokens and would skew a shuffle join. They are resolved
    with a broadcast join and aggregated map-side, so only rare terms need the shuffle join.
    """
    group_cols = documents.drop("text").columns
    common_terms = (
        model.filter(F.length("term") <= _COMMON_TERM_LENGTH)
        .orderBy(F.desc("occurrences"), "term")
        .limit(_COMMON_WEIGHTS // size)
    )

    def sum_per_class(template: str) -> Column:
        return F.array(
            *[F.expr(f"coalesce(sum({template.format(i=i)}), 0D)") for i in range(size)]
        )

    # Terms never contain spaces, so this key never matches. A null key would skew one partition.
    salted_sentinel = F.concat(F.lit(" "), F.hash(*group_cols).cast("string"))
    join_key = F.coalesce(F.when(F.isnull("weights"), F.col("term")), salted_sentinel)
    return (
        documents.select(*group_cols, F.explode_outer(tokens("text")).alias("term"))
        .join(F.broadcast(common_terms), "term", "left")
        .groupBy(*group_cols, join_key.alias("term"))
        .agg(F.count("*").alias("n"), sum_per_class("weights[{i}]").alias("known"))
        .join(model, "term", "left")
        .groupBy(group_cols)
        .agg(sum_per_class("coalesce(n * weights[{i}], known[{i}])").alias("evidence"))
    )


@job
def naive_bayes_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out ids that end in 6 to 9 from training."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", last_digit_at_least("doc_id", 6).alias("held_out"), "lang", "text"
    )
    return naive_bayes(
        documents.filter("NOT held_out AND lang IS NOT NULL"), documents, "lang"
    )


@job
def language_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive Bayes precision, recall and F1 per language on held-out documents."""
    predictions = naive_bayes_documents(spark, data_dir).filter(
        "held_out AND lang IS NOT NULL"
    )
    return class_metrics(predictions.withColumnRenamed("lang", "truth"))


def tune_text_classifier(
    train_df: DataFrame,
    slots: Sequence[int],
    penalties: Sequence[float],
    folds: int,
    rounds: int,
) -> PipelineModel:
    """Return the ``text`` to binary ``label`` pipeline with the best cross-validated ROC AUC.

    Texts are tokenized once and hashed once per vector size in ``slots``, then reused across folds
    and penalties. Duplicate texts are assigned to the same fold to prevent data leakage.
    """
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+")
    hashers = {
        f"hashed_{size}": HashingTF(numFeatures=size, inputCol="tokens")
        for size in slots
    }
    hashing_stages = [hasher.setOutputCol(column) for column, hasher in hashers.items()]
    classifier = LogisticRegression(maxIter=rounds)
    param_grid = ParamGridBuilder().addGrid(classifier.featuresCol, list(hashers))
    param_grid = param_grid.addGrid(classifier.regParam, penalties).build()
    validator = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=param_grid,
        evaluator=BinaryClassificationEvaluator(numBins=0),
        numFolds=folds,
        foldCol="fold",
        parallelism=MAX_CONCURRENT_JOBS,
    )
    fold = F.pmod(F.hash("text"), F.lit(folds)).alias("fold")
    hashed = PipelineModel([tokenizer, *hashing_stages]).transform(train_df)
    cv_model = fit_all({"tuned": validator}, hashed.select(*hashers, "label", fold))[
        "tuned"
    ]
    for params, auc in zip(param_grid, cv_model.avgMetrics):
        size = hashers[params[classifier.featuresCol]].getNumFeatures()
        penalty = params[classifier.regParam]
        log_metrics("text classifier setting", slots=size, penalty=penalty, auc_roc=auc)
    best_model = cv_model.bestModel
    return PipelineModel([tokenizer, hashers[best_model.getFeaturesCol()], best_model])


@job
def text_classifier_cross_validated(
    spark: SparkSession,
    data_dir: str,
    slots: Sequence[int] = (10, 100, 1000),
    penalties: Sequence[float] = (0.1, 0.01),
    folds: int = 2,
    rounds: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune and save a document quality classifier, then score with the reloaded model."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    documents = repartition_small_scan(read_table(spark, data_dir, "documents")).fillna(
        "", "text"
    )
    if documents.isEmpty():
        return create_empty_df(spark, _SCORED_DOCUMENTS_SCHEMA)
    labelled = documents.join(labels.filter("quality IN (0, 1)"), "doc_id")
    train_df = labelled.selectExpr("text", "double(quality) AS label")
    folder = output_folder(spark, output_dir, "text-classifier")
    tune_text_classifier(train_df, slots, penalties, folds, rounds).save(folder.uri)
    pipeline = PipelineModel.load(folder.uri)
    _, hasher, classifier = pipeline.stages
    probability = vector_to_array("probability")[1].alias("probability")
    scored = pipeline.transform(documents).select("doc_id", probability)
    return scored.join(labels, "doc_id", "left").select(
        "doc_id",
        "quality",
        "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
        F.lit(hasher.getNumFeatures()).alias("slots"),
        F.lit(classifier.getRegParam()).alias("penalty"),
    )
