"""Ability of learners and ease of questions, fitted together.

An answer is right with probability 1 / (1 + exp(-(a + e))), a being the learner's
ability and e the question's ease.  The fit minimises the log-loss over all answers
plus half the sum of squares of all a and e, so every value is finite and the
minimum is unique.

Newton steps for all learners alternate with Newton steps for all questions.  Each
is one aggregation over the answers, counted by learner and question once at the
start; a question's or an account's many rows meet as partial sums.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerwise.session import ensure_checkpoint_dir

#: Longest step of a value, which keeps the first steps from overshooting.
LONGEST_STEP = 2.0


def _written(df: DataFrame) -> DataFrame:
    """Cut the lineage in the shared checkpoint folder.

    Unlike a checkpoint, files tell their size, so a side with few keys is broadcast to the counts.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/ability-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stepped(counts: DataFrame, own: DataFrame, other: DataFrame, key: str, other_key: str) -> DataFrame:
    """``own`` after one Newton step, with ``off``, how far the sums were from the minimum before it."""
    own_x, other_x = own.select(key, "x"), other.select(other_key, F.col("x").alias("y"))
    p = 1 / (1 + F.exp(-(F.col("x") + F.col("y"))))
    sums = (counts.join(own_x, key).join(other_x, other_key).groupBy(key)
            .agg(F.sum(F.col("n") * p).alias("expected"), F.sum(F.col("n") * p * (1 - p)).alias("spread")))
    off = F.col("right") - F.col("expected") - F.col("x")
    step = F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), off / (F.col("spread") + 1)))
    return own.drop("off").join(sums, key).select(key, "answers", "right", (F.col("x") + step).alias("x"), F.abs(off).alias("off"))


def ability_and_ease(answers: DataFrame, user: str = "user_id", question: str = "content_id", label: str = "answered_correctly",
                     tolerance: float = 1e-7, most_rounds: int = 200) -> tuple[DataFrame, DataFrame]:
    """One row per learner and one per question: key, ``answers``, ``right`` (answers) and ``x``, the fitted value.

    ``answers`` has one row per answer with known keys and a label of 0 or 1.  At the minimum, each x equals its
    right answers less the expected ones, to within ``tolerance``.
    """
    counts = _written(answers.groupBy(user, question).agg(F.count("*").alias("n"), F.sum(label).alias("right")))
    sides = [_written(counts.groupBy(key).agg(F.sum("n").alias("answers"), F.sum("right").alias("right"))
             .withColumn("x", F.lit(0.0))) for key in (user, question)]
    for _ in range(most_rounds):
        users = _written(_stepped(counts, *sides, user, question))
        questions = _written(_stepped(counts, sides[1], users, question, user))
        both = users.select("off", (-F.col("x")).alias("x")).union(questions.select("off", "x"))
        off, surplus, keys = both.agg(F.max("off"), F.sum("x"), F.count("x")).first()
        if not keys or off < tolerance:
            return users.drop("off"), questions.drop("off")
        # moving all abilities up and all eases down leaves every probability as it is; the penalty settles it
        shift = surplus / keys
        sides = [users.withColumn("x", F.col("x") + shift), questions.withColumn("x", F.col("x") - shift)]
    raise ArithmeticError(f"no minimum after {most_rounds} rounds; the sums are off by {off:.1e}")
