import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from answerwise.plans import features, state_merge
from answerwise.sources import store, tables
from answerwise.streaming import daily_accuracy, encoder_state
from conftest import data_dir


def _split_log(spark, src_dir, parts=4):
    """Write the log as several files in arrival order, so the stream sees several batches."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = pq.read_table(os.path.join(src_dir, "interactions.parquet")).sort_by("ingested_at")
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(out, f"interactions_{i:02d}.parquet"))
    # a redelivered copy arriving again in a later file
    pq.write_table(t.slice(step - 1, 1), os.path.join(out, f"interactions_{parts:02d}.parquet"))
    return out


def _sorted(df, key):
    return sorted(((r[0], r[1], None if r[2] is None else round(r[2], 9)) for r in df.collect()),
                  key=lambda r: r[0])


def test_stream_equals_batch_state_across_batches(spark, fresh_workspace):
    src = data_dir("sf0.001")
    d = _split_log(spark, src)
    base = f"{fresh_workspace}/s"
    stream = encoder_state.interaction_stream(spark, d, max_files_per_trigger=1)
    path = encoder_state.stream_encoder_state(spark, stream, encoder_state.USER, base)
    got = encoder_state._state_view(spark, path, encoder_state.USER, "user_id bigint")
    want = features.user_stats_job(spark, src)
    assert _sorted(got, 0) == _sorted(want, 0)
    versions = encoder_state._versions(spark, f"{base}/state")
    assert len(versions) >= 4
    # a restart over the same input consumes nothing new and changes nothing
    again = encoder_state.stream_encoder_state(
        spark, encoder_state.interaction_stream(spark, d, max_files_per_trigger=1), encoder_state.USER, base)
    assert again == path


def test_daily_accuracy_late_rows(spark, fresh_workspace):
    # made-up events: day 1 on time, day 1 late (arrives after its allowance), day 2 unlabelled
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ts = dt.datetime(2025, 2, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(1, ts, 1, 5, 0, 0, 1, 1, None, None, ts + dt.timedelta(minutes=1)),
            (2, ts, 1, 5, 0, 1, 1, 0, None, None, ts + dt.timedelta(days=2, hours=11)),
            (3, ts, 2, 5, 0, 0, 1, 1, None, None, ts + dt.timedelta(days=2, hours=13)),
            (4, ts + dt.timedelta(days=1), 2, 5, 1, 1, -1, -1, None, None, ts + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, tables.schemas.INTERACTIONS)
    df.write.parquet(os.path.join(d, "interactions.parquet"))
    out = daily_accuracy.streaming_daily_accuracy(spark, d).collect()
    assert len(out) == 1
    r = out[0]
    assert (str(r.day), r.attempts, r.correct, r.late_dropped) == ("2025-02-01", 2, 1, 1)
    assert r.accuracy == pytest.approx(0.5)


def test_tag_group_stream_joins_groups(spark, fresh_workspace):
    src = data_dir("sf0.001")
    groups = tables.questions(spark, src).select(
        F.col("question_id").alias("content_id"), (F.col("question_id") % 3).cast("int").alias("tag_group")) \
        .dropDuplicates(["content_id"])
    got = encoder_state.stream_tag_group_state(spark, src, groups)
    rows = features.tag_group_stats(features._question_rows(spark, src), groups)
    assert _sorted(got, 0) == _sorted(rows.select("tag_group", "question_tag_count", "question_tag_mean"), 0)


def test_daily_accuracy_ignores_session_time_zone(spark, fresh_workspace):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {str(r.day): (r.attempts, r.late_dropped) for r in
               daily_accuracy.streaming_daily_accuracy(spark, data_dir("sf0.001")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    rows = tables.interactions(spark, data_dir("sf0.001")).dropDuplicates(["row_id"]) \
        .where(F.col("answered_correctly").isin(0, 1)).select("ts", "ingested_at").collect()
    want = {}
    for r in rows:
        day = r.ts.astimezone(dt.timezone.utc).date()
        close = dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=3)
        a, late = want.get(str(day), (0, 0))
        on_time = r.ingested_at.astimezone(dt.timezone.utc) < close
        want[str(day)] = (a + on_time, late + (not on_time))
    assert got == want


def test_restart_picks_up_new_files_without_double_counting(spark, fresh_workspace):
    src = data_dir("sf0.001")
    full = _split_log(spark, src, parts=4)
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = sorted(os.listdir(full))
    base = f"{fresh_workspace}/restart"

    def run():
        stream = encoder_state.interaction_stream(spark, d, max_files_per_trigger=1)
        path = encoder_state.stream_encoder_state(spark, stream, encoder_state.USER, base)
        return encoder_state._state_view(spark, path, encoder_state.USER, "user_id bigint")

    for name in names[:2]:
        pq.write_table(pq.read_table(os.path.join(full, name)), os.path.join(d, name))
    run()
    for name in names[2:]:          # the rest arrives after a stop
        pq.write_table(pq.read_table(os.path.join(full, name)), os.path.join(d, name))
    got = run()
    assert _sorted(got, 0) == _sorted(features.user_stats_job(spark, src), 0)


def _write_parts(full, folder, names):
    for name in names:
        pq.write_table(pq.read_table(os.path.join(full, name)), os.path.join(folder, name))


def test_files_delivered_newest_first_lose_no_rows(spark, fresh_workspace):
    src = data_dir("sf0.001")
    full = _split_log(spark, src)
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(os.path.join(d, "interactions.parquet"))
    want = _sorted(features.user_stats_job(spark, src), 0)
    for name in sorted(os.listdir(full), reverse=True):     # one file between two runs of the same job
        _write_parts(full, os.path.join(d, "interactions.parquet"), [name])
        got = encoder_state.stream_user_state(spark, d)
    assert _sorted(got, 0) == want


def test_days_are_emitted_after_a_stop_between_state_and_emission(spark, fresh_workspace, monkeypatch):
    d = _split_log(spark, data_dir("sf0.001"), parts=2)
    build = store.build_once

    def stopping(spark_, base, *args):
        if "/emitted/" in base:
            raise RuntimeError("made-up stop")
        return build(spark_, base, *args)

    def emitted(base):
        daily_accuracy.run(spark, encoder_state.interaction_stream(spark, d, max_files_per_trigger=1), base)
        paths = [p for _, p in encoder_state._versions(spark, f"{base}/emitted")]
        return sorted(tuple(r) for r in spark.read.parquet(*paths).collect())

    want = emitted(f"{fresh_workspace}/whole")
    monkeypatch.setattr(store, "build_once", stopping)
    with pytest.raises(Exception, match="made-up stop"):
        emitted(f"{fresh_workspace}/stopped")
    monkeypatch.undo()
    assert want and emitted(f"{fresh_workspace}/stopped") == want


def test_merging_a_batch_into_the_merged_state_changes_nothing(spark, fresh_workspace):
    rows = features._question_rows(spark, data_dir("sf0.001"))
    old = store.build_once(spark, f"{fresh_workspace}/old", lambda: encoder_state.partial_state(
        rows.where("row_id % 2 = 0"), encoder_state.USER))
    batch = rows.where("row_id % 2 = 1")
    merge = lambda path: state_merge.merge_batch(spark, path, batch, encoder_state.USER, "odd", fresh_workspace)
    merged = merge(old)
    assert merge(merged) == merged == merge(old)
    total = spark.read.parquet(merged).agg(F.sum("n")).first()[0]
    assert total == rows.where("answered_correctly IN (0, 1) AND user_id IS NOT NULL").count()
