"""Upsert a newly arrived batch of interactions into a stored encoder state.

Instead of refitting on the whole log, the batch is reduced to per-key
partial sums and added to the stored state; keys only in the batch are
inserted, keys in both are updated, others are unchanged.  A merged state
carries the names of its batches in the column ``merged``, committed with the
figures, so merging a batch again, into the old state or the merged one, gives
the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.operators.encoders import QUESTION, USER, EncoderSpec
from answerwise.sources import store, tables
from answerwise.sources.interactions import question_events
from answerwise.streaming.encoder_state import add_partials, partial_state

CUTOFF = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)


def merge_batch(spark: SparkSession, state_path: str, batch_rows: DataFrame, spec: EncoderSpec,
                batch_key: str, out_base: str) -> str:
    """Add ``batch_rows`` (distinct events) to the state at ``state_path``; returns the merged path."""
    old = spark.read.parquet(state_path)
    first = old.select("merged").first() if "merged" in old.columns else None
    merged = list(first["merged"]) if first else []
    if batch_key in merged:
        return state_path
    names = F.array(*map(F.lit, [*merged, batch_key]))
    return store.build_once(
        spark, f"{out_base}/merged/{store.digest(state_path)}/{batch_key}",
        lambda: add_partials(old, partial_state(batch_rows, spec), list(spec.keys), ["n", "s"]).withColumn("merged", names))


def state_view(df: DataFrame, spec: EncoderSpec) -> DataFrame:
    return df.select(*spec.keys, F.col("n").cast("bigint").alias(spec.count_col),
                     F.try_divide(F.col("s").cast("double"), F.col("n")).alias(spec.mean_col))


def _state_merge(spark: SparkSession, tables_dir: str, spec: EncoderSpec, name: str,
                 cutoff: dt.datetime) -> DataFrame:
    log = tables.interactions(spark, tables_dir)
    version = store.files_version(spark, log)
    base = f"{store.workspace(spark)}/state_merge/{name}/{store.digest(version, cutoff.isoformat())}"
    before = question_events(log.where(F.col("ingested_at") < F.lit(cutoff)))
    after = question_events(log.where(F.col("ingested_at") >= F.lit(cutoff)))
    state_path = store.build_once(spark, f"{base}/stored", lambda: partial_state(before, spec))
    batch_key = "ingested_from=" + cutoff.strftime("%Y%m%dT%H%M%S")
    merged = merge_batch(spark, state_path, after, spec, batch_key, base)
    return state_view(spark.read.parquet(merged), spec)


def user_state_merge(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return _state_merge(spark, tables_dir, USER, "user", cutoff)


def question_state_merge(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return _state_merge(spark, tables_dir, QUESTION, "question", cutoff)
