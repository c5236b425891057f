import random

import pytest
from pyspark.sql import functions as F
from answerwise.operators.skew import KeyedLookup
from answerwise.operators.trial_draws import ParzenDraws, Span
from answerwise.plans import features, fold_jobs, scoring, search
from answerwise.sources import catalogue, folds, tables
from answerwise.sources.interactions import question_events
from conftest import data_dir


def _inputs(spark, folder="sf0.001"):
    d = data_dir(folder)
    groups = catalogue.catalogue(spark, d).select(
        "content_id", (F.col("content_id") % 3).cast("int").alias("tag_group"))
    return tables.interactions(spark, d), tables.cv_windows(spark, d), groups


def test_fold_feature_tables_are_reused_and_distinct(spark, fresh_workspace):
    log, windows, groups = _inputs(spark)
    first = fold_jobs.fold_feature_tables(spark, log, windows, groups)
    again = fold_jobs.fold_feature_tables(spark, log, windows, groups)
    assert first == again
    assert len(set(first.values())) == len(first) == 10
    other = groups.withColumn("tag_group", (F.col("content_id") % 5).cast("int"))
    assert set(fold_jobs.fold_feature_tables(spark, log, windows, other).values()).isdisjoint(first.values())


def test_answers_are_joined_once_for_all_folds(spark, fresh_workspace, monkeypatch):
    log, windows, groups = _inputs(spark)
    joins = []
    join = KeyedLookup.join
    monkeypatch.setattr(KeyedLookup, "join", lambda *args: joins.append(args) or join(*args))
    first = fold_jobs.fold_feature_tables(spark, log, windows, groups, fold=2)
    assert sorted(first) == [(2, "train"), (2, "valid")]
    every = fold_jobs.fold_feature_tables(spark, log, windows, groups)
    assert len(joins) == 4 and len(every) == 10 and first.items() <= every.items()
    for fold in (2, 3):                                 # fitted alone, and together with other folds
        train, valid = (question_events(log.where(folds.fold_window(folds.read_windows(windows), fold).split_filter(split)))
                        for split in ("train", "valid"))
        for split, rows in (("train", train), ("valid", valid)):
            names = ["row_id", *features.FEATURE_COLUMNS]
            want = features.feature_union(rows, train, groups).select(*names)
            got = fold_jobs.read_fold_features(spark, every, fold, split).select(*names)
            assert sorted(got.collect()) == sorted(want.collect())


def test_cross_validation_uses_each_folds_own_train_split(spark, fresh_workspace):
    log, windows, groups = _inputs(spark)
    tables_ = fold_jobs.fold_feature_tables(spark, log, windows, groups)
    scores = search.cross_validate(spark, tables_, search.BuiltInFamily("logistic_regression"), {"c": 1.0})
    rows = scores.collect()
    assert sorted(r.fold for r in rows) == [1, 2, 3, 4, 5]
    assert all(r.score is None or 0.0 <= r.score <= 1.0 for r in rows)
    mean = search.trial_score(spark, tables_, search.BuiltInFamily("logistic_regression"), {"c": 1.0}).first()
    vals = [r.score for r in rows]
    if all(v is not None for v in vals):
        assert mean.score == pytest.approx(sum(vals) / len(vals))


def test_answers_are_not_broadcast_to_score_them(spark, fresh_workspace):
    log, windows, groups = _inputs(spark)
    tables_ = fold_jobs.fold_feature_tables(spark, log, windows, groups)
    scored = search.fold_predictions(spark, tables_, search.BuiltInFamily("logistic_regression"), {"c": 1.0}, 1)
    assert scored.count() > 0
    assert "BroadcastExchange" not in scored._jdf.queryExecution().executedPlan().toString()


def test_small_search_and_refit(spark, fresh_workspace):
    log, windows, groups = _inputs(spark)
    trials, best = search.model_search(spark, log, windows, groups, families=("logistic_regression",),
                                       n_trials=2)
    got = trials.collect()
    assert [r.trial for r in sorted(got, key=lambda r: r.trial)] == [1, 2]
    assert all(r.params["c"] in ("100.0", "10.0", "1.0", "0.1", "0.01") for r in got)
    top = max((r.score for r in got if r.score is not None), default=None)
    if top is not None:
        assert best.first().score == pytest.approx(top)
    again, _ = search.model_search(spark, log, windows, groups, families=("logistic_regression",), n_trials=2)
    assert sorted(again.collect()) == sorted(got)
    out = search.best_model_refit(spark, log, windows, groups, trials, f"{fresh_workspace}/refit")
    r = out.first()
    assert r.family == "logistic_regression" and r.rows > 0
    assert spark.read.parquet(f"{fresh_workspace}/refit/user_state").count() > 0


class Threshold:
    """Predicts 1 above a threshold on the learner's success rate; counts its fits."""
    name = "threshold"

    def __init__(self):
        self.fits = 0

    def fit(self, train, params, seed):
        self.fits += 1
        threshold = params["threshold"]

        class Fitted:
            def predict(self, rows):
                return rows.select("row_id", (F.col("user_mean") > threshold).cast("int").alias("prediction"))
        return Fitted()


def _small_folds(spark, base):
    """Feature tables made up for the test: fold 2 has no labelled validation row."""
    out = {}
    for fold in (1, 2):
        for split in ("train", "valid"):
            unknown = fold == 2 and split == "valid"
            rows = [(fold, split, i, None if unknown else i % 2, 3, 0.3 + 0.4 * (i % 2), 1, 0.5, 1, 0.5) for i in range(6)]
            path = f"{base}/made-up/fold={fold}-{split}"
            spark.createDataFrame(rows, "fold int, split string, row_id long, label int, user_count long, user_mean double, "
                                        "question_count long, question_mean double, question_tag_count long, "
                                        "question_tag_mean double").write.parquet(path)
            out[fold, split] = path
    return out


def test_equal_draws_are_fitted_once(spark, fresh_workspace):
    folds_ = {k: v for k, v in _small_folds(spark, fresh_workspace).items() if k[0] == 1}
    family = Threshold()
    rows = search.run_trials(spark, folds_, family, [{"threshold": 0.5}, {"threshold": 0.9}, {"threshold": 0.5}],
                             parallelism=1)
    assert family.fits == 2
    assert [(r[1], r[3]) for r in rows] == [(1, 1.0), (2, 0.5), (3, 1.0)]


def test_search_learns_from_earlier_trials(spark, fresh_workspace):
    folds_ = {k: v for k, v in _small_folds(spark, fresh_workspace).items() if k[0] == 1}
    seen = []

    def draw(history, rng):
        seen.append(len(history))
        return {"threshold": rng.random()}

    trials = search.learning_search(spark, folds_, Threshold(), draw, n_trials=4, first=2).collect()
    assert [r.trial for r in trials] == [1, 2, 3, 4] and seen == [0, 0, 2, 3]


def test_draws_learn_where_good_trials_are():
    space = {"x": Span(1.0, 1000.0, log=True), "y": Span(-1.0, 1.0)}
    draw = ParzenDraws(space)
    assert draw([], random.Random(1)) == draw([], random.Random(1))

    def score(p):
        return -abs(space["x"].share(p["x"]) - 0.7) - abs(p["y"] - 0.3)

    def best(learn, seed):
        history = [({"x": 1.0, "y": 0.0}, None)]
        for trial in range(40):
            params = draw(history if learn and trial >= 10 else [], random.Random(f"{seed}/{trial}"))
            assert 1.0 <= params["x"] <= 1000.0 and -1.0 <= params["y"] <= 1.0
            history.append((params, score(params)))
        return max(s for _, s in history[1:])
    pairs = [(best(True, seed), best(False, seed)) for seed in range(20)]
    assert sum(a > b for a, b in pairs) >= 15
    assert sum(a for a, _ in pairs) / 20 > 0.5 * sum(b for _, b in pairs) / 20


def test_reloaded_refit_scores_new_rows(spark, fresh_workspace):
    log, _, groups = _inputs(spark)
    rows = log.dropDuplicates(["row_id"]).where("answered_correctly in (0, 1)")
    path = f"{fresh_workspace}/refit"
    scoring.save_refit(spark, rows, groups, "logistic_regression", {"c": 1.0}, path)
    new = spark.createDataFrame([(1, None, None), (2, -5, -5)], "row_id long, user_id long, content_id long")
    got = scoring.load_refit(spark, path).score(new.unionByName(rows.select(*new.columns).where("row_id > 2"))).collect()
    assert len(got) == rows.where("row_id > 2").count() + 2
    by_id = {r.row_id: r for r in got}
    assert by_id[1].probability == by_id[2].probability                # both get the defaults of unseen keys
    assert all(r.prediction == int(r.probability > 0.5) for r in got)
