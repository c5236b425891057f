import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from answerwise.operators.predictor import build_pipeline
from answerwise.plans import fold_jobs, search
from answerwise.sources import catalogue, folds, tables
from answerwise.sources.interactions import question_events
from conftest import data_dir


def test_predictor_matches_stored_feature_path(spark, fresh_workspace):
    d = data_dir("sf0.001")
    log, windows = tables.interactions(spark, d), tables.cv_windows(spark, d)
    groups = catalogue.catalogue(spark, d).select("content_id", (F.col("content_id") % 3).cast("int").alias("tag_group"))
    w = folds.fold_window(folds.read_windows(windows), 1)
    train = question_events(log.where(w.train_filter())).where(F.col("answered_correctly").isin(0, 1))
    valid = question_events(log.where(w.valid_filter())).where(F.col("answered_correctly").isin(0, 1))
    model = build_pipeline("logistic_regression", {"c": 1.0}, groups).fit(train)
    a = {r.row_id: r.prediction for r in model.transform(valid.drop("answered_correctly")).collect()}
    tables_ = fold_jobs.fold_feature_tables(spark, log, windows, groups)
    b = {r.row_id: r.prediction for r in
         search.fold_fit_predict(spark, tables_, "logistic_regression", {"c": 1.0}).collect()}
    assert a.keys() == b.keys()
    agree = sum(a[k] == b[k] for k in a) / len(a)
    assert agree > 0.99


@pytest.mark.parametrize("family, params", [
    ("logistic_regression", {"c": 1.0}),
    ("gbt_leaf_limited", {"n_estimators": 5, "learning_rate": 0.1, "num_leaves": 8, "max_depth": 4,
                          "min_data_in_leaf": 5, "max_bin": 32, "bagging_fraction": 1.0})])
def test_saved_pipeline_predicts_the_same_in_a_new_session(spark, fresh_workspace, family, params):
    d = data_dir("sf0.001")
    rows = question_events(tables.interactions(spark, d)).where(F.col("answered_correctly").isin(0, 1))
    groups = catalogue.catalogue(spark, d).select("content_id", (F.col("content_id") % 3).cast("int").alias("tag_group"))
    model = build_pipeline(family, params, groups).fit(rows.where("row_id % 2 = 0"))
    model.save(f"{fresh_workspace}/model")
    new_rows = rows.where("row_id % 2 = 1").drop("answered_correctly")
    want = {r.row_id: r.probability for r in model.transform(new_rows).collect()}
    session = spark.newSession()
    loaded = PipelineModel.load(f"{fresh_workspace}/model")
    got = {r.row_id: r.probability for r in loaded.transform(question_events(tables.interactions(session, d)).where(
        "row_id % 2 = 1 and answered_correctly in (0, 1)").drop("answered_correctly")).collect()}
    assert got == pytest.approx(want)
    assert [stage.uid for stage in loaded.stages] == [stage.uid for stage in model.stages]


def test_catalogue_from_csv(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(d, "questions.csv")
    with open(path, "w") as f:       # a made-up catalogue export
        f.write("question_id,bundle_id,correct_answer,section,tags\n")
        f.write("1,1,0,1,51 131 162\n2,2,3,5,\n2,2,3,5,\n3,3,1,2,10 94\n3,3,2,2,10 94\n")
    q = tables.questions_csv(spark, path)
    clean = {r.content_id: r.tags for r in catalogue.clean_catalogue(q).collect()}
    assert clean == {1: "51 131 162", 2: None}
