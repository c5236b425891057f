"""Saved refits: encoders and model fitted on all history, stored, loaded back and used on new answers.

A refit is a folder with the tables ``tag_groups``, ``user_state``, ``question_state`` and
``tag_group_state`` and the fitted ``model``.  The training features are looked up in the stored tables
too, so training and scoring share one path.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.functions.columns import LABEL, is_labelled
from answerwise.operators import encoders, models
from answerwise.operators.skew import KeyedLookup
from answerwise.plans import features
from answerwise.sources import store
from answerwise.sources.interactions import question_events


@dataclass(frozen=True)
class Refit:
    lookups: tuple[KeyedLookup, KeyedLookup]
    model: models.FittedModel | models.BoostedTrees

    def score(self, rows: DataFrame) -> DataFrame:
        """(row_id, prediction, probability of a right answer) for every row; labels are not read."""
        keyed = features.apply_features(rows.select("row_id", "user_id", "content_id"), self.lookups)
        return self.model.predict(keyed)


def _saved_lookups(spark: SparkSession, path: str) -> tuple[KeyedLookup, KeyedLookup]:
    users, questions, tags, groups = (spark.read.parquet(f"{path}/{name}") for name in
                                      ("user_state", "question_state", "tag_group_state", "tag_groups"))
    by_tag = groups.select("content_id", "tag_group").join(tags, on="tag_group").drop("tag_group")
    return features.prepare_lookups(users, questions.join(by_tag, on="content_id", how="full"))


def save_refit(spark: SparkSession, history: DataFrame, groups: DataFrame, family: str, params: dict,
               path: str, seed: int = 42) -> None:
    """Fit the encoders and one model on ``history``, distinct labelled answers, and store them under ``path``."""
    groups.write.parquet(f"{path}/tag_groups")
    encoders.fit_state(history, encoders.USER).write.parquet(f"{path}/user_state")
    encoders.fit_state(history, encoders.QUESTION).write.parquet(f"{path}/question_state")
    features.tag_group_stats(history, groups).write.parquet(f"{path}/tag_group_state")
    train = features.apply_features(history, _saved_lookups(spark, path)).withColumn("label", F.col(LABEL))
    models.fit(train, family, params, seed).save(f"{path}/model/{family}")


def load_refit(spark: SparkSession, path: str) -> Refit:
    family = store.list_dirs(spark, f"{path}/model")[0].rsplit("/", 1)[-1]
    return Refit(_saved_lookups(spark, path), models.load(spark, f"{path}/model/{family}", family))


def score_new_answers(spark: SparkSession, log: DataFrame, groups: DataFrame, cutoff: dt.datetime, out_base: str,
                      family: str, params: dict) -> DataFrame:
    """Refit on the answers that arrived before ``cutoff`` and score every answer that arrived since.

    The scored rows are written once under ``out_base``, beside the refit that made them.
    """
    rows = question_events(log, ["row_id", "user_id", "content_id", LABEL, "ingested_at"])
    arrived_before = F.col("ingested_at") < F.lit(cutoff)

    def build() -> DataFrame:
        refit_path = f"{out_base}/refit-{uuid.uuid4().hex}"
        save_refit(spark, rows.where(arrived_before & is_labelled()), groups, family, params, refit_path)
        return load_refit(spark, refit_path).score(rows.where(~arrived_before))

    return store.read_once(spark, f"{out_base}/scored", build)
