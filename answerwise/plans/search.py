"""Cross-validated model search over the supplied time-ordered folds.

Each fold is scored on its own: encoders and model are fitted on the fold's
training split only (never on the complement of its validation split), the
validation rows are scored without their label, and the score is the
ROC-AUC of predicted classes.  Fold features are computed once per fold and
stored, so every trial of every family reads the same tables.
"""

from __future__ import annotations

import random
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerwise.operators import metrics, models
from answerwise.operators.encoders import QUESTION, TAG_GROUP, USER
from answerwise.plans import fold_jobs, scoring, tag_groups
from answerwise.sources import folds, store, tables
from answerwise.sources.interactions import question_events

N_TRIALS = 30
SEED = 42
DEFAULT_FAMILY = "logistic_regression"
DEFAULT_PARAMS = {"c": 1.0, "class_weight": "balanced"}


class Predictor(Protocol):
    def predict(self, rows: DataFrame) -> DataFrame: ...


class Family(Protocol):
    name: str

    def fit(self, train: DataFrame, params: dict, seed: int) -> Predictor: ...


class NoPredictor:
    def predict(self, rows: DataFrame) -> DataFrame:
        return rows.select("row_id", F.lit(None).cast("int").alias("prediction")).limit(0)


@dataclass
class BuiltInFamily:
    """One of the four classifier families, on all six features or on some of them.

    Without training rows it predicts nothing.
    """
    name: str
    features: list[str] = field(default_factory=lambda: models.FEATURES)

    def fit(self, train: DataFrame, params: dict, seed: int) -> Predictor:
        if train.isEmpty():
            return NoPredictor()
        return models.fit(train, self.name, params, seed, self.features)


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isin(0, 1))


def with_labels(predicted: DataFrame, rows: DataFrame) -> DataFrame:
    """Predictions joined to the labels of their rows.

    Both sides have one row per answer.  Labels are small in their files, so Spark would take them for a
    table to broadcast and gather them whole on its driver, for every fold at once; merging avoids that.
    """
    return predicted.join(rows.select("row_id", "label").hint("merge"), on="row_id")


def fold_predictions(spark: SparkSession, feature_tables: dict, family: Family, params: dict,
                     fold: int, seed: int = SEED) -> DataFrame:
    """(fold, row_id, label, prediction) for one fold's labelled validation rows."""
    train = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.TRAIN))
    valid = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.VALID))
    fitted = family.fit(train, params, seed)
    hidden = valid.drop("label")
    preds = fitted.predict(hidden)
    return (with_labels(preds, valid)
            .select(F.lit(fold).alias("fold"), "row_id", "label", "prediction"))


def cross_validate(spark: SparkSession, feature_tables: dict, family: Family, params: dict,
                   seed: int = SEED) -> DataFrame:
    """(fold, score) for every fold, each refitted on its own training split.

    A fold without scored rows keeps its row, with a null score.
    """
    fold_ids = sorted({f for f, _ in feature_tables})
    # Folds are independent fits; submitting them together uses the cluster's
    # idle cores while one fold's job waits on the scheduler.
    with ThreadPoolExecutor(max_workers=len(fold_ids)) as pool:
        parts = list(pool.map(lambda f: fold_predictions(spark, feature_tables, family, params, f, seed),
                              fold_ids))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    every_fold = spark.createDataFrame([(f,) for f in fold_ids], "fold int")
    return every_fold.join(metrics.hard_auc(scored, ["fold"]), on="fold", how="left").select(
        "fold", F.col("auc").alias("score"))


def trial_score(spark: SparkSession, feature_tables: dict, family: Family, params: dict,
                seed: int = SEED) -> DataFrame:
    scores = cross_validate(spark, feature_tables, family, params, seed)
    return (metrics.mean_score(scores.withColumn("family", F.lit(family.name)), ["family"]))


TRIAL_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("trial", T.IntegerType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("score", T.DoubleType()),
])


def run_trials(spark: SparkSession, feature_tables: dict, family: Family, trials: list[dict],
               seed: int = SEED, parallelism: int = 4, store_base: str | None = None) -> list[tuple]:
    """Score trials concurrently; each trial's Spark jobs run on the cluster.

    Trials that drew the same parameters are fitted once and share the score.
    Only the fold scores come back to the driver.  With ``store_base`` every
    score is stored on its own, so a search that stops part-way resumes with
    the parameters still missing.
    """
    def score(params):
        scores = [r["score"] for r in cross_validate(spark, feature_tables, family, params, seed).collect()]
        return None if not scores or any(s is None for s in scores) else sum(scores) / len(scores)

    def stored_score(key_params):
        key, params = key_params
        if store_base is None:
            return key, score(params)
        path = store.build_once(spark, f"{store_base}/family={family.name}/params={key}",
                                lambda: spark.createDataFrame([(score(params),)], "score double").coalesce(1))
        return key, spark.read.parquet(path).first()["score"]

    described = [models.describe(params) for params in trials]
    keys = [store.digest(d) for d in described]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = dict(pool.map(stored_score, dict(zip(keys, trials)).items()))
    return [(family.name, trial, d, scores[k]) for trial, (d, k) in enumerate(zip(described, keys), start=1)]


def learning_search(spark: SparkSession, feature_tables: dict, family: Family,
                    draw: Callable[[list[tuple[dict, float | None]], random.Random], dict],
                    n_trials: int = N_TRIALS, first: int = 10, seed: int = SEED) -> DataFrame:
    """Trial table of any model family and parameter generator, each draw seeing earlier scores.

    ``draw(history, rng)`` returns the next parameters; ``history`` holds (params, score) of the trials
    so far.  The ``first`` trials get an empty history, so they are scored together.
    """
    def drawn(trial, history):
        return draw(history, random.Random(f"{seed}/{trial}"))

    opening = [drawn(t, []) for t in range(1, min(first, n_trials) + 1)]
    rows = run_trials(spark, feature_tables, family, opening, seed)
    history = [(params, row[3]) for params, row in zip(opening, rows)]
    for trial in range(len(rows) + 1, n_trials + 1):
        params = drawn(trial, history)
        (_, _, described, score), = run_trials(spark, feature_tables, family, [params], seed)
        rows.append((family.name, trial, described, score))
        history.append((params, score))
    return spark.createDataFrame(rows, TRIAL_SCHEMA)


def encoder_ablation(spark: SparkSession, feature_tables: dict, family: str = DEFAULT_FAMILY,
                     params: dict = DEFAULT_PARAMS, seed: int = SEED) -> DataFrame:
    """(dropped, score): cross-validated score with all features and without each encoder's pair.

    The scores are null if a fold's training rows lack either label.
    """
    left_out = {"none": ()} | {name: (spec.count_col, spec.mean_col) for name, spec in
                               (("user", USER), ("question", QUESTION), ("tag_group", TAG_GROUP))}
    both = (labelled(fold_jobs.read_fold_features(spark, feature_tables, split=folds.TRAIN))
            .groupBy("fold").agg(F.count_distinct("label").alias("labels")).where("labels = 2").count())
    if both < len({fold for fold, _ in feature_tables}):
        return spark.createDataFrame([(dropped, None) for dropped in left_out], "dropped string, score double")
    scores = []
    for dropped, pair in left_out.items():
        kept = BuiltInFamily(family, [c for c in models.FEATURES if c not in pair])
        scores.append(cross_validate(spark, feature_tables, kept, params, seed).withColumn("dropped", F.lit(dropped)))
    return metrics.mean_score(reduce(DataFrame.unionByName, scores), ["dropped"])


def model_search(spark: SparkSession, log: DataFrame, windows: DataFrame, groups: DataFrame,
                 families: tuple[str, ...] = models.FAMILIES, n_trials: int = N_TRIALS,
                 seed: int = SEED, parallelism: int = 4) -> tuple[DataFrame, DataFrame]:
    """Trial table (family, trial, params, score) and the best trial per family, both stored.

    The tag groups are clustered once per catalogue version and the fold
    features computed once per fold; every trial reads the same stored tables.
    """
    feature_tables = fold_jobs.fold_feature_tables(spark, log, windows, groups)
    key = store.digest(sorted(feature_tables.values()), families, n_trials, seed)
    base = f"{store.workspace(spark)}/model_search/{key}"

    def build():
        rows = []
        for fam in families:
            trials = models.draw_trials(fam, n_trials, seed)
            rows += run_trials(spark, feature_tables, BuiltInFamily(fam), trials, seed, parallelism,
                               store_base=f"{base}/by_params")
        return spark.createDataFrame(rows, TRIAL_SCHEMA)

    trials = store.read_once(spark, f"{base}/trials", build)
    best = store.read_once(spark, f"{base}/best",
                           lambda: metrics.best_per_group(trials, "family", "trial"))
    return trials, best


def best_model_refit(spark: SparkSession, log: DataFrame, windows: DataFrame, groups: DataFrame,
                     trials: DataFrame, out_base: str, seed: int = SEED) -> DataFrame:
    """Refit the best trial on all labelled history and save encoders, groups and model.

    History is every distinct labelled question row from the first training
    day to the end of the last validation window.  Returns (family, trial, rows).
    """
    best = (trials.where(F.col("score").isNotNull())
            .orderBy(F.desc("score"), F.asc("family"), F.asc("trial")).limit(1).collect())
    if not best:
        raise ValueError("no trial has a score")
    row = best[0]
    family, trial, params = row["family"], int(row["trial"]), dict(row["params"])
    windows_list = folds.read_windows(windows)
    last = windows_list[-1]
    history = question_events(log.where(last.span_filter()))
    history = history.where(F.col("answered_correctly").isin(0, 1)).persist()
    n_rows = history.count()
    typed = _typed_params(family, params)
    scoring.save_refit(spark, history, groups.select("content_id", "tag_group"), family, typed, out_base, seed)
    chosen = spark.createDataFrame([(family, trial, models.describe(typed), n_rows)],
                                   "family string, trial int, params map<string,string>, rows bigint")
    chosen.write.parquet(f"{out_base}/chosen")
    history.unpersist()
    return chosen.select("family", "trial", "rows")


def _typed_params(family: str, params: dict[str, str]) -> dict:
    """Parameters read back from the trial table's text map."""
    out = {}
    for k, v in params.items():
        try:
            out[k] = int(v)
        except ValueError:
            try:
                out[k] = float(v)
            except ValueError:
                out[k] = v
    return out


# --- jobs over a folder ----------------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str):
    log = tables.interactions(spark, tables_dir)
    windows = tables.cv_windows(spark, tables_dir)
    groups = tag_groups.question_tag_groups(spark, tables_dir)
    return log, windows, groups


def fit_and_predict_job(spark: SparkSession, tables_dir: str, fold: int = 1,
                        family: str = DEFAULT_FAMILY, params: dict | None = None) -> DataFrame:
    """Predictions for fold ``fold``'s labelled validation rows, written as a table."""
    log, windows, groups = _inputs(spark, tables_dir)
    feature_tables = fold_jobs.fold_feature_tables(spark, log, windows, groups, fold=fold)
    params = params or DEFAULT_PARAMS
    key = store.digest(sorted(feature_tables.values()), family, params, fold, SEED)

    def build():
        train = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.TRAIN))
        valid = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.VALID))
        fitted = BuiltInFamily(family).fit(train, params, SEED)
        return fitted.predict(valid.drop("label")).select("row_id", "prediction")

    return store.read_once(spark, f"{store.workspace(spark)}/predictions/{key}", build)


def cross_validate_job(spark: SparkSession, tables_dir: str, family: str = DEFAULT_FAMILY,
                       params: dict | None = None) -> DataFrame:
    log, windows, groups = _inputs(spark, tables_dir)
    feature_tables = fold_jobs.fold_feature_tables(spark, log, windows, groups)
    return cross_validate(spark, feature_tables, BuiltInFamily(family), params or DEFAULT_PARAMS)


def trial_score_job(spark: SparkSession, tables_dir: str, family: str = DEFAULT_FAMILY,
                    params: dict | None = None) -> DataFrame:
    log, windows, groups = _inputs(spark, tables_dir)
    feature_tables = fold_jobs.fold_feature_tables(spark, log, windows, groups)
    return trial_score(spark, feature_tables, BuiltInFamily(family), params or DEFAULT_PARAMS)


def model_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, windows, groups = _inputs(spark, tables_dir)
    trials, _ = model_search(spark, log, windows, groups)
    return trials


def logistic_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole search of the logistic family alone, whose space holds five parameter sets."""
    log, windows, groups = _inputs(spark, tables_dir)
    trials, _ = model_search(spark, log, windows, groups, families=("logistic_regression",))
    return trials


def best_trial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, windows, groups = _inputs(spark, tables_dir)
    _, best = model_search(spark, log, windows, groups)
    return best


def best_model_refit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, windows, groups = _inputs(spark, tables_dir)
    trials, _ = model_search(spark, log, windows, groups)
    out = f"{store.workspace(spark)}/refits/{uuid.uuid4().hex}"
    return best_model_refit(spark, log, windows, groups, trials, out)


def trial_params_job(spark: SparkSession, tables_dir: str, n_trials: int = N_TRIALS,
                     seed: int = SEED) -> DataFrame:
    """Seeded draws of every family, with the learner settings each implies on every fold.

    The mapping of the logistic family depends on the fold's training
    weight, which is read from the folder's log and fold windows.
    """
    log = tables.interactions(spark, tables_dir)
    windows = tables.cv_windows(spark, tables_dir)
    weights = fold_jobs.balanced_class_weights(log, windows)
    totals = {int(r["fold"]): float(r["w"]) for r in
              weights.groupBy("fold").agg(F.sum(F.col("rows") * F.col("weight")).alias("w")).collect()}
    rows = []
    for fam in models.FAMILIES:
        for i, params in enumerate(models.draw_trials(fam, n_trials, seed), start=1):
            for fold, w in sorted(totals.items()):
                if fam == "gbt_leaf_limited":
                    settings = models.describe(asdict(models.tree_params(params)))
                else:
                    est = models.estimator(fam, params, _FixedWeight(w), seed)
                    settings = {p.name: str(v) for p, v in est.extractParamMap().items()
                                if p.name not in ("featuresCol", "labelCol", "weightCol", "predictionCol",
                                                  "probabilityCol", "rawPredictionCol")}
                rows.append((fam, i, fold, models.describe(params), settings))
    return spark.createDataFrame(rows, "family string, trial int, fold int, params map<string,string>, "
                                       "learner_params map<string,string>")


class _FixedWeight(models.TrainingStats):
    def __init__(self, total: float):
        super().__init__({0: 1, 1: 1})
        self._total = total

    def total_balanced_weight(self) -> float:
        return self._total


# --- single-family fits on one fold ----------------------------------------------

def fold_fit_predict(spark: SparkSession, feature_tables: dict, family: str, params: dict,
                     fold: int = 1, seed: int = SEED) -> DataFrame:
    """Fit ``family`` on a fold's labelled training rows; (row_id, prediction, probability)
    for its labelled validation rows, scored without their label."""
    train = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.TRAIN))
    valid = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.VALID))
    return models.fit(train, family, params, seed).predict(valid.drop("label"))


def fold_tree_table(spark: SparkSession, feature_tables: dict, params: dict, fold: int = 1, seed: int = SEED) -> DataFrame:
    """The leaf-limited family's trees, fitted on a fold's labelled training rows: one row per node.

    The trees are stored, and beside them the predictions that they give for the fold's validation rows.
    """
    path = f"{store.workspace(spark)}/trees/{uuid.uuid4().hex}"
    train = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.TRAIN))
    models.fit(train, "gbt_leaf_limited", params, seed).save(path)
    fitted = models.load(spark, path, "gbt_leaf_limited")
    valid = fold_jobs.read_fold_features(spark, feature_tables, fold, folds.VALID)
    fitted.predict(valid.drop("label")).write.parquet(f"{path}/predictions")
    return fitted.trees


def fold_logistic_coefficients(spark: SparkSession, feature_tables: dict, c: float = 1.0,
                               fold: int = 1, seed: int = SEED) -> DataFrame:
    train = labelled(fold_jobs.read_fold_features(spark, feature_tables, fold, folds.TRAIN))
    fitted = models.fit(train, "logistic_regression", {"c": c}, seed)
    return spark.createDataFrame(models.coefficients(fitted), "term string, coefficient double")


# Settings of the single-fit queries of each family.
RANDOM_FOREST_PARAMS = {"n_estimators": 100, "max_depth": 8, "min_samples_split": 2,
                        "min_samples_leaf": 1}
GBT_DEPTH_PARAMS = {"n_estimators": 150, "max_depth": 5, "learning_rate": 0.1, "subsample": 0.7}
GBT_LEAF_PARAMS = {"n_estimators": 150, "learning_rate": 0.1, "num_leaves": 40, "max_depth": 6,
                   "min_data_in_leaf": 200, "max_bin": 255, "bagging_fraction": 0.8}
TREE_TABLE_PARAMS = GBT_LEAF_PARAMS | {"bagging_fraction": 0.9, "lambda_l1": 5, "lambda_l2": 10, "min_gain_to_split": 1}
