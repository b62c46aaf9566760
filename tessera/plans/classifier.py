"""Suggest a product group for multi-country product descriptions the mapping lacks.

The mapped descriptions of the multi-country product sheet are the training labels; the
model sees only the description text (word unigrams and bigrams) and is a multinomial
Naive Bayes from Spark ML, so scoring is a distributed transform over however many
unmapped descriptions the report holds. The hold-out split is a hash of the key with a
fixed seed, so it does not depend on partitioning.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import norm_key
from tessera.plans.feeds import multi_country_derived
from tessera.plans.mappings import Mappings
from tessera.session import checkpoint_root
from tessera.sources.tables import TableSource, overwrite_table

log = logging.getLogger(__name__)

FEED = "Multi-country"
SEED = 42
TRAIN_PERCENT = 80
ALL_TERMS = 2**31 - 1  # no term of the mapping sheet is left out


def training_labels(maps: Mappings) -> DataFrame:
    """One label per mapped key: its most frequent Globs (ties to the smallest), 'OTHERS' excluded."""
    rows = maps.product_for(FEED).filter(F.col("KeyNorm").isNotNull() & F.col("Globs").isNotNull()
                                         & (F.col("Globs") != "OTHERS"))
    counts = rows.groupBy("KeyNorm", "Globs").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("KeyNorm").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("Globs"))).alias("b"))
    return best.select(F.col("KeyNorm").alias("text"), F.col("b.Globs").alias("label"))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^A-Za-z0-9&]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="bigrams"),
        SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__"),
        CountVectorizer(inputCol="terms", outputCol="features", minDF=1.0, vocabSize=ALL_TERMS),
        NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=0.5),
    ])


def _in_training(text_col: str = "text") -> F.Column:
    return (F.abs(F.xxhash64(F.lit(SEED), F.col(text_col))) % 100) < TRAIN_PERCENT


def fit(labels: DataFrame) -> PipelineModel:
    return _pipeline().fit(labels)


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """(ProductKey, PredictedGlobs, Confidence) for a frame with a ``text`` column."""
    indexer = model.stages[0]
    scored = model.transform(texts.withColumn("label", F.lit(indexer.labels[0])))
    to_label = IndexToString(inputCol="prediction", outputCol="PredictedGlobs", labels=indexer.labels)
    named = to_label.transform(scored)
    return named.select(F.col("text").alias("ProductKey"), "PredictedGlobs",
                        F.array_max(vector_to_array("probability")).alias("Confidence"))


def holdout_accuracy(labels: DataFrame) -> float:
    """Accuracy on the held-out 20% of labelled keys after training on the other 80%."""
    train = labels.filter(_in_training())
    test = labels.filter(~_in_training())
    model = fit(train)
    known = set(model.stages[0].labels)
    scored = predict(model, test.select("text")).join(test.select(F.col("text").alias("ProductKey"), "label"),
                                                      "ProductKey")
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("PredictedGlobs") == F.col("label")).alias("ok")).first()
    log.info("hold-out: %s of %s correct (%d classes)", row["ok"], row["n"], len(known))
    return row["ok"] / row["n"] if row["n"] else float("nan")


def unmapped_targets(report: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct normalised risk descriptions of kept report rows that no label key covers."""
    keys = multi_country_derived(report).select(norm_key("risk_description").alias("text")) \
        .filter(F.col("text").isNotNull()).distinct()
    return keys.join(labels.select("text"), "text", "left_anti")


def classify_unmapped(report: DataFrame, maps: Mappings) -> tuple[DataFrame, float]:
    """Predictions for unmapped descriptions (model fit on all labels) and hold-out accuracy."""
    checkpoint_root(report.sparkSession)
    labels = training_labels(maps).checkpoint(eager=True)
    accuracy = holdout_accuracy(labels)
    return predict(fit(labels), unmapped_targets(report, labels)), accuracy


def unmapped_product_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggested product group and confidence for each unmapped multi-country description."""
    source = TableSource(spark, source_dir)
    predictions, accuracy = classify_unmapped(source["premium_report"], Mappings.from_source(source))
    log.info("unmapped product classifier hold-out accuracy: %.3f", accuracy)
    return predictions


def run_unmapped_product_classifier(spark: SparkSession, source_dir: str, target: str, metrics_target: str) -> float:
    """Write predictions and, beside them, a one-row table with the hold-out accuracy."""
    source = TableSource(spark, source_dir)
    predictions, accuracy = classify_unmapped(source["premium_report"], Mappings.from_source(source))
    overwrite_table(predictions, target)
    overwrite_table(spark.createDataFrame([(float(accuracy),)], "HoldoutAccuracy double"), metrics_target)
    return accuracy
