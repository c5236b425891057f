import datetime as dt
import random
from collections import defaultdict

import pytest

from answerwise.operators import own_encoders
from answerwise.operators.encoders import QUESTION
from answerwise.operators.own_encoders import CountAndMean, TimeDecayedRate
from answerwise.plans import features
from answerwise.sources import store, tables
from answerwise.streaming import encoder_store
from answerwise.streaming.encoder_state import interaction_stream
from answerwise.streaming.encoder_store import EncoderStore
from conftest import data_dir
from test_streaming import _split_log

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "row_id bigint, user_id bigint, answered_correctly int, ts timestamp, ingested_at timestamp"


def _answers(seed=3, n=120, shift=dt.timedelta(0)):
    """A made-up log: null users, unknown labels, lectures, ties, and gaps of up to forty years."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(n):
        ts = START + dt.timedelta(minutes=rng.choice([rng.randrange(40_000), rng.randrange(20_000_000), 7])) + shift
        rows.append((row_id, rng.choice([1, 2, 3, None]), rng.choice([0, 1, 1, None, -1]), ts, ts))
    return rows


def _direct(rows, half_life=dt.timedelta(days=7)):
    by_user = defaultdict(list)
    for _, user, label, ts, _ in dict((r[0], r) for r in rows).values():
        if user is not None and label in (0, 1):
            by_user[user].append((ts, label))
    out = {}
    for user, answers in by_user.items():
        last = max(ts for ts, _ in answers)
        weights = [0.5 ** ((last - ts) / half_life) for ts, _ in answers]
        total = sum(weights)
        out[user] = (len(answers), last.timestamp(), total, sum(w * y for w, (_, y) in zip(weights, answers)) / total)
    return out


def _rates(df):
    return {r.user_id: (r.answers, r.last_ts.timestamp(), r.decayed_count, r.decayed_rate) for r in df.collect()}


def _same(got, want):
    assert got.keys() == want.keys()
    for key in want:
        assert got[key] == pytest.approx(want[key], rel=1e-9)


def test_decayed_rate_equals_its_definition(spark):
    rows = _answers()
    got = _rates(own_encoders.fit(TimeDecayedRate(), spark.createDataFrame(rows, SCHEMA)))
    _same(got, _direct(rows))
    assert all(1 <= count <= answers for answers, _, count, _ in got.values())
    moved = _rates(own_encoders.fit(TimeDecayedRate(), spark.createDataFrame(_answers(shift=dt.timedelta(days=999)), SCHEMA)))
    _same({u: r[2:] for u, r in moved.items()}, {u: r[2:] for u, r in got.items()})
    assert own_encoders.fit(TimeDecayedRate(), spark.createDataFrame([], SCHEMA)).count() == 0


def test_batches_in_any_order_and_twice_give_the_same_state(spark, fresh_workspace, monkeypatch):
    monkeypatch.setattr(encoder_store, "MOST_PARTS", 3)
    rows = _answers(seed=5)
    kept = EncoderStore(spark, TimeDecayedRate(), f"{fresh_workspace}/rates")
    order = random.Random(1).sample(range(5), 5)
    for k in [*order, order[0]]:
        kept.add(spark.createDataFrame(rows[k::5] + rows[:4], SCHEMA), f"batch {k}")     # some copies in every batch
    kept.add(spark.createDataFrame(rows[::3], SCHEMA), "copies under another name")
    _same(_rates(kept.features()), _direct(rows))
    assert store.list_dirs(spark, f"{fresh_workspace}/rates/snapshots")
    assert len(kept._current()[1]) <= 4


def test_stream_on_top_of_history(spark, fresh_workspace):
    src = data_dir("sf0.001")
    log = tables.interactions(spark, src)
    folder = _split_log(spark, src)
    for encoder in (TimeDecayedRate(("content_id", "user_id")), CountAndMean(QUESTION)):
        kept = EncoderStore(spark, encoder, f"{fresh_workspace}/{store.digest(encoder)}")
        kept.add(log.where("row_id % 3 = 0"), "history")
        for _ in range(2):
            kept.follow(interaction_stream(spark, folder, max_files_per_trigger=2), "log")
        want = own_encoders.fit(encoder, log.dropDuplicates(["row_id"]))
        values = {r[:len(encoder.keys)]: r[len(encoder.keys):] for r in want.collect()}
        got = {r[:len(encoder.keys)]: r[len(encoder.keys):] for r in kept.features().collect()}
        assert got.keys() == values.keys()
        for key, row in values.items():
            assert [x.timestamp() if isinstance(x, dt.datetime) else x for x in got[key]] == pytest.approx(
                [x.timestamp() if isinstance(x, dt.datetime) else x for x in row], rel=1e-9)


def test_unseen_and_null_keys_get_defaults(spark):
    encoder = TimeDecayedRate()
    fitted = own_encoders.fit(encoder, spark.createDataFrame([(1, 1, 1, START, START)], SCHEMA))
    rows = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "row_id bigint, user_id bigint")
    got = {r.row_id: (r.decayed_count, r.decayed_rate) for r in own_encoders.attach(rows, encoder, fitted).collect()}
    assert got == {1: (1.0, 1.0), 2: (0.0, 0.5), 3: (0.0, 0.5)}
