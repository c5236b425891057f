"""Encoders that callers write themselves.

An encoder turns answers into one row of features per key.  It says how in three steps, so that stored
history, newly arrived batches and streams can all use it:

* ``partial`` reduces rows to a small state,
* ``merge`` turns stacked states of disjoint rows into the state of all of them,
* ``finish`` turns a state into one row per key.

``CountAndMean`` and ``TimeDecayedRate`` are two such encoders.  ``fit`` runs the three steps at once and
``attach`` looks the features up for other rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerwise.functions.columns import LABEL, all_not_null, is_labelled, is_question_row, labelled_value
from answerwise.operators.encoders import EncoderSpec
from answerwise.operators.skew import balanced_left_join


class Encoder(Protocol):
    """``inputs`` are the columns read beside the keys; ``defaults`` the features and their cold-start values."""
    keys: tuple[str, ...]
    inputs: tuple[str, ...]
    defaults: dict[str, float]

    def partial(self, rows: DataFrame) -> DataFrame: ...

    def merge(self, states: DataFrame) -> DataFrame: ...

    def finish(self, state: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class CountAndMean:
    """Labelled attempts and their mean label, as the built-in encoders have them."""
    spec: EncoderSpec

    @property
    def keys(self) -> tuple[str, ...]:
        return self.spec.keys

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.spec.label,)

    @property
    def defaults(self) -> dict[str, float]:
        return {self.spec.count_col: 0, self.spec.mean_col: 0.5}

    def partial(self, rows: DataFrame) -> DataFrame:
        label = self.spec.label
        return (rows.where(is_question_row(label) & all_not_null(list(self.keys))).groupBy(*self.keys)
                .agg(F.count(F.when(is_labelled(label), F.lit(1))).alias("n"),
                     F.coalesce(F.sum(labelled_value(label)), F.lit(0.0)).alias("s")))

    def merge(self, states: DataFrame) -> DataFrame:
        return states.groupBy(*self.keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))

    def finish(self, state: DataFrame) -> DataFrame:
        return state.select(*self.keys, F.col("n").alias(self.spec.count_col),
                            F.try_divide("s", "n").alias(self.spec.mean_col))


@dataclass(frozen=True)
class TimeDecayedRate:
    """Success rate in which an answer loses half its weight with every ``half_life``.

    Ages count from the key's latest answer, which later batches move.  The state therefore weighs answers
    upwards from the start of an era of 512 half-lives, which no batch moves and no double overflows, and
    only ``finish`` relates the sums to the latest answer.  Answers without a label, a key or a time are
    left out.  Columns: the keys, ``answers``, ``last_ts``, ``decayed_count`` and ``decayed_rate``.
    """
    keys: tuple[str, ...] = ("user_id",)
    half_life: dt.timedelta = dt.timedelta(days=7)
    label: str = LABEL
    time: str = "ts"

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.label, self.time)

    @property
    def defaults(self) -> dict[str, float]:
        return {"decayed_count": 0.0, "decayed_rate": 0.5}

    @property
    def _half_life_micros(self) -> int:
        return self.half_life // dt.timedelta(microseconds=1)

    def partial(self, rows: DataFrame) -> DataFrame:
        at = F.unix_micros(self.time)
        into_era = F.pmod(at, F.lit(512 * self._half_life_micros))
        answers = rows.where(is_labelled(self.label) & all_not_null([*self.keys, self.time])).select(
            *self.keys, (at - into_era).alias("era"), F.lit(1).alias("answers"), F.col(self.time).alias("last_ts"),
            F.pow(F.lit(2.0), into_era / F.lit(self._half_life_micros)).alias("weight"),
            labelled_value(self.label).alias("correct"))
        return self.merge(answers.withColumn("correct", F.col("weight") * F.col("correct")))

    def merge(self, states: DataFrame) -> DataFrame:
        return states.groupBy(*self.keys, "era").agg(
            F.sum("answers").alias("answers"), F.max("last_ts").alias("last_ts"),
            F.sum("weight").alias("weight"), F.sum("correct").alias("correct"))

    def finish(self, state: DataFrame) -> DataFrame:
        latest = F.max("last_ts").over(Window.partitionBy(*self.keys))      # a key has a row per era: very few
        aged = state.withColumn("latest", latest).withColumn(
            "share", F.pow(F.lit(2.0), (F.col("era") - F.unix_micros("latest")) / F.lit(self._half_life_micros)))
        sums = aged.groupBy(*self.keys).agg(
            F.sum("answers").alias("answers"), F.max("last_ts").alias("last_ts"),
            F.sum(F.col("weight") * F.col("share")).alias("weight"),
            F.sum(F.col("correct") * F.col("share")).alias("correct"))
        # the latest answer weighs exactly 1, which rounding must not undercut
        count = F.least(F.greatest("weight", F.lit(1.0)), F.col("answers").cast("double"))
        return sums.select(*self.keys, "answers", "last_ts", count.alias("decayed_count"),
                           (F.col("correct") / F.col("weight")).alias("decayed_rate"))


def fit(encoder: Encoder, rows: DataFrame) -> DataFrame:
    """One row of features per key, from rows that hold every event once."""
    return encoder.finish(encoder.partial(rows))


def attach(rows: DataFrame, encoder: Encoder, fitted: DataFrame) -> DataFrame:
    """Append the encoder's features to rows with a ``row_id``; unseen and null keys get the defaults."""
    features = fitted.select(*encoder.keys, *encoder.defaults)
    return balanced_left_join(rows, features, list(encoder.keys)).fillna(encoder.defaults)
