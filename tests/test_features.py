import pytest
from pyspark.sql import functions as F
from answerwise.operators import encoders
from answerwise.operators.running import running_totals
from answerwise.plans import features, fold_jobs, learning, state_merge
from conftest import data_dir

JOBS = {
    "user_stats": features.user_stats_job,
    "question_stats": features.question_stats_job,
    "user_features": features.user_features_job,
    "question_features": features.question_features_job,
    "keyed_target_features": features.keyed_target_features_job,
    "attach_questions": features.attach_questions_job,
    "uncatalogued_content": features.uncatalogued_content_job,
    "prior_user_features": features.prior_user_features_job,
    "prior_question_features": features.prior_question_features_job,
    "question_difficulty_drift": learning.question_difficulty_drift_job,
    "lecture_effect": learning.lecture_effect_job,
    "question_discrimination": learning.question_discrimination_job,
    "heavy_account_share": learning.heavy_account_share_job,
    "fold_summary": fold_jobs.fold_summary_job,
    "balanced_class_weights": fold_jobs.balanced_class_weights_job,
    "positive_class_weights": fold_jobs.positive_class_weights_job,
    "logistic_reg_strength": fold_jobs.logistic_reg_strength_job,
}


def _worked_example(spark):
    catalogue = spark.createDataFrame(
        [(10, 0), (11, 0), (12, 1), (13, 2)], "content_id long, tag_group int")
    train = spark.createDataFrame(
        [(1, 1, 10, 1), (2, 1, 11, 0), (3, 1, 12, 1), (4, 2, 10, 1), (5, 2, 10, -1), (6, 2, 99, 0),
         (7, 2, 12, 0), (8, 3, 11, -1)],
        "row_id long, user_id long, content_id long, answered_correctly int")
    apply = spark.createDataFrame([(101, 1, 10, 1), (102, 3, 11, 0), (103, 2, 99, 1), (104, 9, 13, None)],
                                  "row_id long, user_id long, content_id long, answered_correctly int")
    return catalogue, train, apply


def test_six_features_worked_example(spark):
    groups, train, apply = _worked_example(spark)
    got = {r.row_id: r for r in features.feature_union(apply, train, groups).collect()}
    expect = {
        101: (3, 2 / 3, 2, 1.0, 3, 2 / 3),
        102: (0, 0.5, 1, 0.0, 3, 2 / 3),
        103: (3, 1 / 3, 1, 0.0, 0, 0.5),
        104: (0, 0.5, 0, 0.5, 0, 0.5),
    }
    for rid, vals in expect.items():
        r = got[rid]
        assert (r.user_count, r.question_count, r.question_tag_count) == (vals[0], vals[2], vals[4])
        assert r.user_mean == pytest.approx(vals[1])
        assert r.question_mean == pytest.approx(vals[3])
        assert r.question_tag_mean == pytest.approx(vals[5])


def test_features_ignore_apply_labels_and_keep_rows(spark):
    groups, train, apply = _worked_example(spark)
    a = features.feature_union(apply, train, groups).drop("answered_correctly")
    b = features.feature_union(apply.withColumn("answered_correctly", F.lit(0)), train, groups) \
        .drop("answered_correctly")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == apply.count()


def test_null_label_and_null_key(spark):
    rows = spark.createDataFrame([(1, 1, 5, None), (2, None, 5, 1), (3, 1, 5, 1)],
                                 "row_id long, user_id long, content_id long, answered_correctly int")
    st = {r.user_id: r for r in encoders.fit_state(rows, encoders.USER).collect()}
    assert set(st) == {1} and st[1].user_count == 1 and st[1].user_mean == 1.0
    only_null = spark.createDataFrame([(1, 7, 5, None)], "row_id long, user_id long, content_id long, answered_correctly int")
    r = encoders.fit_state(only_null, encoders.USER).collect()[0]
    assert r.user_count == 0 and r.user_mean is None


def test_keyed_encoder_equals_user_features(spark, fresh_workspace):
    d = data_dir("sf0.001")
    a = features.keyed_target_features_job(spark, d, keys=("user_id",))
    b = features.user_features_job(spark, d).select("row_id", F.col("user_count").alias("key_count"),
                                                    F.col("user_mean").alias("key_mean"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_encoder_as_pipeline_stage(spark):
    _, train, apply = _worked_example(spark)
    model = encoders.KeyedTargetEncoder.of(encoders.USER).fit(train)
    out = {r.row_id: r for r in model.transform(apply).collect()}
    assert out[101].user_count == 3 and out[104].user_mean == 0.5


def test_running_totals_with_a_hot_key(spark):
    # one key holds most rows; totals must match a brute-force running sum
    rows = [(i, 0 if i % 10 else 1 + i % 7, i // 3, 1 if i % 4 else 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, key long, t long, v long")
    out = {r.row_id: r.v_before for r in running_totals(df, ["key"], ["t", "row_id"], ["v"], n_slices=7).collect()}
    acc, want = {}, {}
    for rid, key, t, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        want[rid] = acc.get(key, 0)
        acc[key] = acc.get(key, 0) + v
    assert out == want


def test_prior_features_law(spark, fresh_workspace):
    out = features.prior_user_features_job(spark, data_dir("sf0.001")).where("user_id is not null")
    assert out.where("prior_count = 0 and prior_mean <> 0.5").count() == 0


def test_approx_users_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = {r.content_id: r.users for r in features.approx_users_per_question_job(spark, d).collect()}
    from answerwise.sources import tables
    exact = {r.content_id: r.n for r in tables.interactions(spark, d)
             .where(~F.col("answered_correctly").eqNullSafe(-1))
             .groupBy("content_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * max(n, 1)


def test_state_merge_equals_refit_and_is_idempotent(spark, fresh_workspace):
    d = data_dir("odd")
    merged = state_merge.user_state_merge(spark, d)
    again = state_merge.user_state_merge(spark, d)
    full = features.user_stats_job(spark, d)

    def key(r):
        return r.user_id

    a = sorted(merged.collect(), key=key)
    assert a == sorted(again.collect(), key=key)
    b = sorted(full.collect(), key=key)
    assert [(r.user_id, r.user_count) for r in a] == [(r.user_id, r.user_count) for r in b]
    for x, y in zip(a, b):
        assert (x.user_mean is None and y.user_mean is None) or x.user_mean == pytest.approx(y.user_mean)


def test_salted_join_equals_plain_join(spark):
    from answerwise.operators.skew import salted_left_join
    # key 1 holds most rows; key None never matches; key 9 has no state
    rows = spark.createDataFrame([(i, 1 if i % 4 else (None if i % 8 == 0 else 9 if i % 12 == 0 else 2))
                                  for i in range(4000)], "row_id long, k long")
    state = spark.createDataFrame([(1, 3000, 0.5), (2, 10, 0.1), (3, 5, 0.9)], "k long, n long, m double")
    cols = ["row_id", "k", "n", "m"]
    got = sorted(salted_left_join(rows, state, ["k"], "n", salts=8).select(*cols).collect(), key=lambda r: r[0])
    want = sorted(rows.join(state, "k", "left").select(*cols).collect(), key=lambda r: r[0])
    assert got == want


def test_reach_shuffles_ids_and_not_sketches(spark):
    rows = spark.range(4000).selectExpr("id % 100 as content_id", "id % 1000 as user_id", "1 as answered_correctly")
    reach = features.approx_users_per_question(rows, task_rows=50)
    assert reach.rdd.getNumPartitions() == 80
    assert {(r.content_id, round(r.users)) for r in reach.collect()} == {(k, 10) for k in range(100)}


@pytest.mark.parametrize("weight", [0, 5])                    # without hot keys, and with them
def test_encoder_states_are_not_broadcast(spark, weight):
    from answerwise.operators.skew import salted_left_join
    rows = spark.range(20).select(F.col("id").alias("row_id"), (F.col("id") % 4).alias("k"))
    state = spark.createDataFrame([(k, weight) for k in range(3)], "k long, w long")
    joined = salted_left_join(rows, state, ["k"], "w")
    assert joined.where("w is not null").count() == 15
    joined.collect()
    last_join = next(line for line in joined._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line)
    assert "SortMergeJoin" in last_join
