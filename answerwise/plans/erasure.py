"""Accounts erased from the stored log and from all that was learned from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.operators import encoders
from answerwise.operators.encoders import QUESTION, TAG_GROUP, USER
from answerwise.plans import features
from answerwise.sources import store
from answerwise.sources.interactions import distinct_events, question_events


def erase_accounts(spark: SparkSession, log: DataFrame, groups: DataFrame, user_ids: list[int], base: str) -> DataFrame:
    """Write the log and the three encoder states as if the accounts had never answered.

    The tables ``log``, ``user``, ``question`` and ``tag_group`` are written once under ``base``, which should
    name the log's version and the accounts.  The tables they replace are left for their owner to delete.
    Rows without a user belong to no account and stay; unknown accounts change nothing.  Returns the states as
    (entity, id, answers, rate).
    """
    belongs = F.coalesce(F.col("user_id").isin(user_ids), F.lit(False))
    kept = store.read_once(spark, f"{base}/log", lambda: distinct_events(log.where(~belongs)))
    rows = question_events(kept)
    states = {USER: lambda: encoders.fit_state(rows, USER), QUESTION: lambda: encoders.fit_state(rows, QUESTION),
              TAG_GROUP: lambda: features.tag_group_stats(rows, groups)}
    parts = []
    for entity, (spec, state) in zip(("user", "question", "tag_group"), states.items()):
        parts.append(store.read_once(spark, f"{base}/{entity}", state).select(
            F.lit(entity).alias("entity"), F.col(spec.keys[0]).cast("bigint").alias("id"),
            F.col(spec.count_col).alias("answers"), F.col(spec.mean_col).alias("rate")))
    return reduce(DataFrame.unionByName, parts)
