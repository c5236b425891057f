"""Time-ordered cross-validation folds.

A fold window says: train on events with ``train_from <= ts < valid_from`` and
validate on ``valid_from <= ts < valid_until``.  Bounds compare event time,
never arrival time.  The windows table is configuration (one row per fold),
so it is read to the driver, checked for size, and turned into literal
predicates that Parquet can use to skip row groups.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.functions.columns import LABEL, is_question_row
from answerwise.sources import store, tables
from answerwise.sources.schemas import INTERACTION_COLUMNS

MAX_FOLDS = 64
SLICE_ROWS = 200_000       # events of one task, each of which it writes once per fold
TRAIN, VALID = "train", "valid"
FOLD_COLUMNS = ["fold", "split", *INTERACTION_COLUMNS]


@dataclass(frozen=True)
class FoldWindow:
    fold: int
    train_from: dt.datetime
    valid_from: dt.datetime
    valid_until: dt.datetime

    def train_filter(self, ts: str = "ts") -> Column:
        return (F.col(ts) >= F.lit(self.train_from)) & (F.col(ts) < F.lit(self.valid_from))

    def valid_filter(self, ts: str = "ts") -> Column:
        return (F.col(ts) >= F.lit(self.valid_from)) & (F.col(ts) < F.lit(self.valid_until))

    def split_filter(self, split: str, ts: str = "ts") -> Column:
        return self.train_filter(ts) if split == TRAIN else self.valid_filter(ts)

    def span_filter(self, ts: str = "ts") -> Column:
        return (F.col(ts) >= F.lit(self.train_from)) & (F.col(ts) < F.lit(self.valid_until))


def read_windows(windows: DataFrame, max_folds: int = MAX_FOLDS) -> list[FoldWindow]:
    """Fold windows in fold order; refuses a table of more than ``max_folds``, which is no fold list."""
    rows = windows.orderBy("fold").limit(max_folds + 1).collect()
    if len(rows) > max_folds:
        raise ValueError(f"more than {max_folds} fold windows")
    folds = [FoldWindow(int(r["fold"]), r["train_from"], r["valid_from"], r["valid_until"])
             for r in rows]
    if len({f.fold for f in folds}) != len(folds):
        raise ValueError("fold numbers repeat in the windows table")
    return folds


def windows_for(spark: SparkSession, tables_dir: str) -> list[FoldWindow]:
    return read_windows(tables.cv_windows(spark, tables_dir))


def fold_window(folds: list[FoldWindow], fold: int) -> FoldWindow:
    for f in folds:
        if f.fold == fold:
            return f
    raise KeyError(f"no fold {fold}")


def assign_folds(events: DataFrame, windows: DataFrame, max_folds: int = MAX_FOLDS) -> DataFrame:
    """Every (fold, event) pair whose event lies in the fold's span, with its split.

    The windows table is small and its size is checked, so it is broadcast and
    the range condition runs map-side: no shuffle of the events.
    """
    n = windows.count()
    if n > max_folds:
        raise ValueError(f"more than {max_folds} fold windows")
    w = F.broadcast(windows.select("fold", "train_from", "valid_from", "valid_until"))
    joined = events.join(w, (events["ts"] >= w["train_from"]) & (events["ts"] < w["valid_until"]))
    return joined.withColumn(
        "split", F.when(F.col("ts") < F.col("valid_from"), F.lit(TRAIN)).otherwise(F.lit(VALID)))


def time_slices(log: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Distinct events, each task holding one stretch of time of about ``slice_rows`` events.

    Copies of an event share its time, so they meet in one slice.  The number of slices grows with the
    log: a task repeats its events for every fold and sorts them by fold to write them, which must fit
    in memory.  Neighbours in time also lie in few splits and compress well.
    """
    parallelism = log.sparkSession.sparkContext.defaultParallelism
    slices = max(parallelism, math.ceil(log.count() / slice_rows))
    return log.repartitionByRange(slices, "ts", "row_id").dropDuplicates(["ts", "row_id"])


def build_folds(log: DataFrame, windows: DataFrame) -> DataFrame:
    """Distinct events of every fold and split, with all source columns unchanged."""
    return assign_folds(time_slices(log), windows).select(*FOLD_COLUMNS)


def fold_dataset_path(spark: SparkSession, log: DataFrame, windows: DataFrame) -> str:
    """Write the fold dataset (partitioned by fold and split) once per input version."""
    version = store.digest(store.files_version(spark, log), store.files_version(spark, windows))
    base = f"{store.workspace(spark)}/folds/{version}"
    return store.build_once(spark, base, lambda: build_folds(log, windows),
                            partition_by=["fold", "split"])


def fold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the committed fold dataset for the folder's log and windows."""
    log = tables.interactions(spark, tables_dir)
    windows = tables.cv_windows(spark, tables_dir)
    path = fold_dataset_path(spark, log, windows)
    return spark.read.parquet(path).select(F.col("fold").cast("int"), "split",
                                           *INTERACTION_COLUMNS)


def scan_fold(spark: SparkSession, dataset_path: str, fold: int) -> DataFrame:
    """Question rows of one fold, both splits; only that fold's partitions are listed and read."""
    ds = spark.read.parquet(dataset_path)
    return (ds.where(F.col("fold") == F.lit(fold)).where(is_question_row())
            .select("split", "row_id", "user_id", "content_id", LABEL, "ts"))


def fold_scan(spark: SparkSession, tables_dir: str, fold: int = 1) -> DataFrame:
    log = tables.interactions(spark, tables_dir)
    windows = tables.cv_windows(spark, tables_dir)
    return scan_fold(spark, fold_dataset_path(spark, log, windows), fold)
