import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerwise import streaming
from answerwise.plans import calibration, erasure, features, fold_jobs, search
from answerwise.sources import catalogue, store, tables
from answerwise.sources.interactions import question_events
from answerwise.streaming.encoder_store import decayed_user_rates
from conftest import data_dir
from oracle import assert_matches, sql_of


def _groups(spark, d):
    return catalogue.catalogue(spark, d).select("content_id", (F.col("content_id") % 3).cast("int").alias("tag_group"))


def test_decayed_user_rates_match_sql(spark, fresh_workspace):
    d = data_dir("odd")
    assert_matches(decayed_user_rates(spark, d), d, sql_of(streaming, "decayed_user_rates"))


def _least_squares_curve(x, y):
    """Non-decreasing fit by merging neighbours that fall, on distinct x."""
    blocks = [[np.mean(y[x == v]), np.sum(x == v), [v]] for v in np.unique(x)]
    k = 1
    while k < len(blocks):
        if blocks[k - 1][0] > blocks[k][0]:
            (a, n, p), (b, m, q) = blocks[k - 1:k + 1]
            blocks[k - 1:k + 1] = [[(a * n + b * m) / (n + m), n + m, p + q]]
            k = max(k - 1, 1)
        else:
            k += 1
    return [v for b in blocks for v in b[2]], [b[0] for b in blocks for _ in b[2]]


def test_success_curve_is_the_least_squares_fit(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.random(400), 2)
    y = (rng.random(400) < x ** 2).astype(int)
    curve = calibration.success_curve(spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "score double, label int"))
    at = np.linspace(-0.2, 1.2, 141)
    got = [r.probability for r in curve.transform(spark.createDataFrame([(v,) for v in at.tolist()], "score double")).collect()]
    assert got == pytest.approx(np.interp(at, *_least_squares_curve(x, y)), abs=1e-9)
    assert calibration.success_curve(spark.createDataFrame([], "score double, label int")) is None


def test_only_the_last_fold_is_calibrated(spark, fresh_workspace):
    d = data_dir("sf0.001")
    stored = fold_jobs.fold_feature_tables(spark, tables.interactions(spark, d), tables.cv_windows(spark, d), _groups(spark, d))
    rows = calibration.calibrated_probabilities(spark, stored).collect()
    assert {r.fold for r in rows if r.probability is not None} == {5}
    last = sorted((r.score, r.probability) for r in rows if r.fold == 5)
    assert all(b[1] >= a[1] - 1e-12 for a, b in zip(last, last[1:]))


def test_erased_accounts_leave_no_trace(spark, fresh_workspace):
    d = data_dir("odd")
    log, groups = tables.interactions(spark, d), _groups(spark, d)
    gone = [r.user_id for r in log.where("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count")).limit(2).collect()]

    def states(rows):
        return sorted(map(tuple, rows.collect()), key=repr)

    erased = states(erasure.erase_accounts(spark, log, groups, gone, f"{fresh_workspace}/a"))
    never_there = log.where(F.col("user_id").isNull() | ~F.col("user_id").isin(gone))
    assert erased == states(erasure.erase_accounts(spark, never_there, groups, [-5], f"{fresh_workspace}/b"))
    stored = spark.read.parquet(store.completed_attempt(spark, f"{fresh_workspace}/a/log"))
    assert stored.where(F.col("user_id").isin(gone)).isEmpty()
    assert stored.where("user_id is null").count() == log.where("user_id is null").select("row_id").distinct().count()
    assert {r[1] for r in erased if r[0] == "user"} == {
        r.user_id for r in features.user_stats(question_events(never_there)).collect()}
