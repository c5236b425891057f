from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from answerwise.operators.running import running_totals
from answerwise.operators.skew import salted_left_join
from answerwise.plans import features
from answerwise.sources import tables
from answerwise.sources.interactions import question_events
from conftest import data_dir

ROWS = st.lists(st.tuples(st.sampled_from([None, 1, 1, 1, 2, 3]), st.integers(0, 5), st.integers(0, 1)),
                min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_running_totals_property(spark, rows):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows) if k is not None]
    if not data:
        return
    df = spark.createDataFrame(data, "row_id long, key long, t long, v long")
    got = {r.row_id: r.v_before for r in running_totals(df, ["key"], ["t", "row_id"], ["v"], n_slices=3).collect()}
    acc, want = {}, {}
    for rid, k, t, v in sorted(data, key=lambda r: (r[1], r[2], r[0])):
        want[rid] = acc.get(k, 0)
        acc[k] = acc.get(k, 0) + v
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_salted_join_property(spark, rows):
    df = spark.createDataFrame([(i, k) for i, (k, _, _) in enumerate(rows)], "row_id long, k long")
    state = df.where("k is not null").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = sorted(salted_left_join(df, state, ["k"], "n", hot_share=0.2, salts=4)
                 .select("row_id", "k", "n").collect(), key=lambda r: r[0])
    want = sorted(df.join(state, "k", "left").select("row_id", "k", "n").collect(), key=lambda r: r[0])
    assert got == want


def test_repartitioning_leaves_results_unchanged(spark):
    log = tables.interactions(spark, data_dir("odd"))
    a = sorted(features.user_stats(question_events(log)).collect())
    b = sorted(features.user_stats(question_events(log.repartition(13, "user_id"))).collect())
    assert a == b
