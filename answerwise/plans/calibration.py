"""Scores turned into probabilities that match how often learners answer correctly.

Balanced class weights make a model's scores centre on one half, whatever the success rate.  A non-decreasing
curve from score to success rate, learned on validation rows of earlier folds, undoes that for the last fold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.operators import models
from answerwise.plans import fold_jobs
from answerwise.plans.search import DEFAULT_FAMILY, DEFAULT_PARAMS, SEED, labelled, with_labels
from answerwise.sources import folds, store


def success_curve(scored: DataFrame) -> IsotonicRegressionModel | None:
    """Non-decreasing curve of least squared error through (score, label) rows; none without rows.

    Equal scores are one point.  Between points the curve is straight, beyond the outermost it is level.
    """
    points = scored.groupBy("score").agg(F.avg("label").alias("label"), F.count("label").cast("double").alias("rows"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="rows", predictionCol="probability").fit(points)


def validation_scores(spark: SparkSession, feature_tables: dict, family: str, params: dict, seed: int = SEED) -> DataFrame:
    """(fold, row_id, label, score) of all folds, each scored by the model of its own training rows.

    Folds whose training rows lack either label are left out.
    """
    parts = [spark.createDataFrame([], "fold int, row_id bigint, label int, score double")]
    for fold in sorted({f for f, _ in feature_tables}):
        train = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.TRAIN))
        if train.select("label").distinct().count() == 2:
            valid = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.VALID))
            predicted = models.fit(train, family, params, seed).predict(valid)
            parts.append(with_labels(predicted, valid).select(
                F.lit(fold).alias("fold"), "row_id", "label", F.col("probability").alias("score")))
    return reduce(DataFrame.unionByName, parts)


def calibrated_probabilities(spark: SparkSession, feature_tables: dict, family: str = DEFAULT_FAMILY,
                             params: dict = DEFAULT_PARAMS, seed: int = SEED) -> DataFrame:
    """(fold, row_id, score, probability): the last fold calibrated on all earlier ones.

    Rows of earlier folds taught the curve, so their probability is null.
    """
    version = store.digest(sorted(feature_tables.values()), family, params, seed)
    scored = store.read_once(spark, f"{store.workspace(spark)}/validation_scores/{version}",
                             lambda: validation_scores(spark, feature_tables, family, params, seed))
    last = F.col("fold") == max(fold for fold, _ in feature_tables)
    curve = success_curve(scored.where(~last))
    rows = curve.transform(scored) if curve else scored.withColumn("probability", F.lit(None).cast("double"))
    return rows.select("fold", "row_id", "score", F.when(last, F.col("probability")).alias("probability"))
