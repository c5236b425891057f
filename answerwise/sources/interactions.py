"""The interaction log: redelivered copies, validation, quarantine and the clean log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.functions.columns import LABEL, is_question_row
from answerwise.sources import store, tables
from answerwise.sources.schemas import INTERACTION_COLUMNS


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per row_id.

    Redelivered copies are equal in every column, so any copy stands for the
    event.  The shuffle is on row_id, which spreads evenly whatever the user
    distribution, and only the columns selected before this call travel.
    """
    return log.dropDuplicates(["row_id"])


def question_events(log: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct events whose label is not -1 (unknown labels kept), with ``cols`` only."""
    cols = cols or ["row_id", "user_id", "content_id", LABEL, "ts"]
    needed = list(dict.fromkeys(["row_id", *cols, LABEL]))
    return distinct_events(log.select(*needed).where(is_question_row())).select(*cols)


def rejection_reason(content_type: str = "content_type_id", label: str = LABEL) -> Column:
    """Why a row is invalid, or null for a valid row."""
    ct, lab = F.col(content_type), F.col(label)
    return (F.when(ct.isNull() | ~ct.isin(0, 1), F.lit("content_type_id not 0 or 1"))
            .when(lab.isNotNull() & ~lab.isin(-1, 0, 1), F.lit("answered_correctly not -1, 0 or 1"))
            .when((ct == 1) & lab.isNotNull() & (lab != -1), F.lit("lecture row with a label"))
            .when((ct == 0) & (lab == -1), F.lit("question row labelled -1")))


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Events delivered more than once: row_id, copies, and the event's user and arrival time.

    All copies share user_id and ingested_at, so ``first`` of either is the
    event's value; the aggregation combines map-side before the shuffle.
    """
    return (log.groupBy("row_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.first("user_id").alias("user_id"),
                 F.first("ingested_at").alias("ingested_at"))
            .where(F.col("copies") >= 2))


@dataclass(frozen=True)
class LoadedLog:
    clean_path: str
    quarantine_path: str


def load_interactions(spark: SparkSession, source: DataFrame, out_base: str) -> LoadedLog:
    """Deduplicate by row_id, validate every event and write the clean log and the quarantine.

    One pass and one write: rows are tagged ``status=clean`` or
    ``status=quarantine`` and written as a dataset partitioned by status, so
    the clean log and the quarantine are two folders of one committed write.
    The write happens once per source version under ``out_base``; a rerun on
    the same input reuses it and so returns the same rows.
    """
    reason = rejection_reason()
    tagged = (distinct_events(source)
              .withColumn("reason", reason)
              .withColumn("status", F.when(reason.isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))))
    root = store.build_once(spark, f"{out_base}/checked", lambda: tagged, partition_by=["status"])
    return LoadedLog(f"{root}/status=clean", f"{root}/status=quarantine")


def read_clean(spark: SparkSession, loaded: LoadedLog) -> DataFrame:
    return _read_part(spark, loaded.clean_path).select(*INTERACTION_COLUMNS)


def read_quarantine(spark: SparkSession, loaded: LoadedLog) -> DataFrame:
    return _read_part(spark, loaded.quarantine_path).select(*INTERACTION_COLUMNS, "reason")


def _read_part(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import types as T

    from answerwise.sources.schemas import INTERACTIONS
    schema = T.StructType([*INTERACTIONS.fields, T.StructField("reason", T.StringType())])
    if not store.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def interactions_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: read the raw log with its declared schema and return the committed clean log."""
    raw = tables.interactions(spark, tables_dir)
    version = store.files_version(spark, raw)
    loaded = load_interactions(spark, raw, f"{store.workspace(spark)}/interactions/{version}")
    return read_clean(spark, loaded)


def duplicate_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = tables.interactions(spark, tables_dir).select("row_id", "user_id", "ingested_at")
    return duplicate_deliveries(log)


def question_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: distinct question rows (label not -1, unknown labels kept) of the whole log."""
    return question_events(tables.interactions(spark, tables_dir))
