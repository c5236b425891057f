"""Reports on learners and questions against plain versions, on made-up answers."""

import numpy as np
import pytest

from answerwise import plans
from answerwise.operators.ability import ability_and_ease
from answerwise.plans import learning
from answerwise.sources import tables
from conftest import data_dir
from oracle import assert_matches, sql_of


def test_ability_and_ease_match_a_dense_solver(spark):
    draw = np.random.default_rng(3)
    user, question = draw.integers(0, 12, 400), draw.integers(0, 9, 400)
    user[:130] = 3                                            # a third of all answers from one account
    right = (draw.random(400) < 1 / (1 + np.exp(-(user / 4 - question / 3)))).astype(int)
    right[user == 5] = 1
    x = np.zeros(21)
    design = np.zeros((400, 21))
    design[np.arange(400), user] = design[np.arange(400), 12 + question] = 1
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ x))
        x += np.linalg.solve(np.eye(21) + (design * (p * (1 - p))[:, None]).T @ design, design.T @ (right - p) - x)
    rows = spark.createDataFrame([(int(u), int(q), int(r)) for u, q, r in zip(user, question, right)],
                                 "user_id long, content_id long, answered_correctly int")
    users, questions = ability_and_ease(rows)
    got = {**{r["user_id"]: r["x"] for r in users.collect()}, **{12 + r["content_id"]: r["x"] for r in questions.collect()}}
    assert [got[k] for k in range(21)] == pytest.approx(x.tolist(), abs=1e-7)
    assert sum(x[:12]) == pytest.approx(sum(x[12:]))
    assert [side.count() for side in ability_and_ease(rows.limit(0))] == [0, 0]


def test_regraded_answers_match_sql(spark):
    d = data_dir("odd")
    assert_matches(learning.regrade_answers_job(spark, d), d, sql_of(plans, "regrade_answers"))


def test_exported_catalogue_keeps_every_character(spark, tmp_path):
    tags = ['a "b", c', "back\\slash", " outer ", "line\nbreak\r\n", "tab\t", "é½", "   ", None, "", "007", 'ends "', "a\\"]
    rows = spark.createDataFrame([(k, k, None if k % 3 else 1, 2, t) for k, t in enumerate(tags)],
                                 "question_id long, bundle_id long, correct_answer int, section int, tags string")
    rows.select("tags", "section", "question_id", "correct_answer", "bundle_id").write.options(
        header=True, escape='"', emptyValue="", nullValue="", ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "questions"))
    got = {r["question_id"]: r["tags"] for r in tables.questions_csv(spark, str(tmp_path / "questions")).collect()}
    assert got == {k: t or None for k, t in enumerate(tags)}
