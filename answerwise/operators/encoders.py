"""Count and mean-correctness encoders over any key columns.

Fitting groups labelled question rows by the key and keeps, per key, how many
labelled attempts there were and their mean label.  Applying joins that state
back by the key; keys that are null or were never seen get the cold-start pair
(0 attempts, 0.5 success rate).  The user, question and tag-group features are
this one encoder with different keys.

Scale notes: the fit is a hash aggregate that combines map-side, so a key
holding a third of all rows costs one partial row per task, not a hot
reducer.  The apply is a left join on the key in which keys the fit found hot
are salted (see ``skew``), so their rows spread over many tasks; the state
itself grows with the number of keys and is never forced into a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.operators.skew import salted_left_join
from answerwise.operators.stage_io import SavedStage
from answerwise.functions.columns import (
    LABEL, all_not_null, count_or_default, is_labelled, is_question_row, labelled_value,
    mean_or_default)


@dataclass(frozen=True)
class EncoderSpec:
    """Which keys to group by and what to call the two outputs."""
    keys: tuple[str, ...]
    count_col: str
    mean_col: str
    label: str = LABEL


USER = EncoderSpec(("user_id",), "user_count", "user_mean")
QUESTION = EncoderSpec(("content_id",), "question_count", "question_mean")
TAG_GROUP = EncoderSpec(("tag_group",), "question_tag_count", "question_tag_mean")


def fit_state(rows: DataFrame, spec: EncoderSpec) -> DataFrame:
    """Encoder state: one row per non-null key with at least one question row.

    ``count`` counts labelled (0/1) rows only; ``mean`` is their mean label,
    null when the count is 0.  ``rows`` must already hold one row per event.
    """
    keys = list(spec.keys)
    return (rows.where(is_question_row(spec.label) & all_not_null(keys))
            .groupBy(*keys)
            .agg(F.count(F.when(is_labelled(spec.label), F.lit(1))).alias(spec.count_col),
                 F.avg(labelled_value(spec.label)).alias(spec.mean_col)))


def apply_state(rows: DataFrame, state: DataFrame, spec: EncoderSpec) -> DataFrame:
    """Append the encoder's count and mean to every row, with cold-start defaults.

    Row count is unchanged: the state has one row per key and null keys never
    match (plain equality).
    """
    keys = list(spec.keys)
    slim = state.select(*keys, spec.count_col, spec.mean_col)
    hashable = [name for name, kind in rows.dtypes if "map<" not in kind]
    salt_from = ["row_id"] if "row_id" in rows.columns else hashable
    joined = salted_left_join(rows, slim, keys, spec.count_col, salt_from)
    return (joined
            .withColumn(spec.count_col, count_or_default(spec.count_col))
            .withColumn(spec.mean_col, mean_or_default(spec.mean_col)))


def merge_states(old: DataFrame, new: DataFrame, spec: EncoderSpec) -> DataFrame:
    """Combine two states fitted on disjoint rows into the state of their union.

    Means are recombined from counts, so the result equals a refit on both.
    """
    keys = list(spec.keys)
    c, m = spec.count_col, spec.mean_col

    def parts(df):
        return df.select(*keys, F.col(c).alias("_n"),
                         (F.coalesce(F.col(m), F.lit(0.0)) * F.col(c)).alias("_s"))

    both = parts(old).unionByName(parts(new))
    return (both.groupBy(*keys)
            .agg(F.sum("_n").alias(c), F.sum("_s").alias("_s"))
            .select(*keys, F.col(c).cast("bigint").alias(c),
                    F.try_divide(F.col("_s"), F.col(c)).alias(m)))


class _EncoderParams(Params):
    keyCols = Param(Params._dummy(), "keyCols", "key columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    countCol = Param(Params._dummy(), "countCol", "output count column", TypeConverters.toString)
    meanCol = Param(Params._dummy(), "meanCol", "output mean column", TypeConverters.toString)

    def spec(self) -> EncoderSpec:
        return EncoderSpec(tuple(self.getOrDefault(self.keyCols)),
                           self.getOrDefault(self.countCol), self.getOrDefault(self.meanCol),
                           self.getOrDefault(self.labelCol))


class KeyedTargetEncoder(Estimator, _EncoderParams):
    """pyspark.ml stage: fit count/mean state per key, usable inside a ``Pipeline``."""

    @keyword_only
    def __init__(self, *, keyCols=None, labelCol=LABEL, countCol="key_count", meanCol="key_mean"):
        super().__init__()
        self._setDefault(labelCol=LABEL, countCol="key_count", meanCol="key_mean")
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, spec: EncoderSpec) -> "KeyedTargetEncoder":
        return cls(keyCols=list(spec.keys), labelCol=spec.label, countCol=spec.count_col,
                   meanCol=spec.mean_col)

    def _fit(self, dataset: DataFrame) -> "KeyedTargetEncoderModel":
        spec = self.spec()
        model = KeyedTargetEncoderModel(fit_state(dataset, spec))
        return self._copyValues(model)


class KeyedTargetEncoderModel(Model, _EncoderParams, SavedStage):
    """Fitted encoder: holds the state table and appends the two features on transform.

    The state is a DataFrame, not a parameter, so it can be as large as the
    key space; saving the stage writes it as Parquet.
    """

    def __init__(self, state: DataFrame | None = None):
        super().__init__()
        self.state = state
        self._setDefault(labelCol=LABEL, countCol="key_count", meanCol="key_mean")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_state(dataset, self.state, self.spec())

    def save_state(self, path: str) -> None:
        self.state.write.mode("errorifexists").parquet(path)

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.state = spark.read.parquet(path)
