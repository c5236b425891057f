"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL = "answered_correctly"
NOT_A_QUESTION = -1          # label value of lecture rows
COLD_START_COUNT = 0         # attempts given to a key never seen in training
COLD_START_MEAN = 0.5        # success rate given to a key never seen in training


def is_question_row(label: str = LABEL) -> Column:
    """Rows whose label is not -1, compared null-safely so unknown labels stay."""
    return ~F.col(label).eqNullSafe(F.lit(NOT_A_QUESTION))


def is_labelled(label: str = LABEL) -> Column:
    """Question rows whose outcome is known: label 0 or 1."""
    return F.col(label).isin(0, 1)


def labelled_value(label: str = LABEL) -> Column:
    """The label as a double where it is 0 or 1, else null (left out of counts and means)."""
    return F.when(is_labelled(label), F.col(label).cast("double"))


def all_not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def count_or_default(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(COLD_START_COUNT).cast("bigint"))


def mean_or_default(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(COLD_START_MEAN).cast("double"))
