"""The question catalogue: conflicting re-exports, quarantine and the clean catalogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.sources import store, tables

RECORD_COLUMNS = ["question_id", "bundle_id", "correct_answer", "section", "tags"]
CATALOGUE_COLUMNS = ["content_id", "bundle_id", "correct_answer", "section", "tags"]


def record_counts(questions: DataFrame) -> DataFrame:
    """Per question_id: number of different records (nulls equal) and of raw rows."""
    per_record = questions.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_record.groupBy("question_id")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_rows").alias("rows")))


def catalogue_conflicts(questions: DataFrame) -> DataFrame:
    """Non-null question ids whose exported records disagree."""
    return (record_counts(questions)
            .where(F.col("question_id").isNotNull() & (F.col("records") >= 2))
            .select("question_id", F.col("records").cast("bigint"), F.col("rows").cast("bigint")))


def clean_catalogue(questions: DataFrame) -> DataFrame:
    """One row per usable question, keyed ``content_id``.

    Identical records merge into one; an id with two or more different
    records, or a null id, is dropped.  Tags keep their raw text.
    """
    records = questions.select(*RECORD_COLUMNS).distinct()
    return (records.where(F.col("question_id").isNotNull())
            .groupBy("question_id")
            .agg(F.count(F.lit(1)).alias("_records"),
                 *[F.first(c).alias(c) for c in RECORD_COLUMNS[1:]])
            .where(F.col("_records") == 1)
            .select(F.col("question_id").alias("content_id"), *RECORD_COLUMNS[1:]))


def rejected_records(questions: DataFrame) -> DataFrame:
    """Raw rows of null ids and of ids with conflicting records, with the reason."""
    counts = record_counts(questions).select("question_id", "records")
    return (questions.join(counts, questions["question_id"].eqNullSafe(counts["question_id"]), "left")
            .select(questions["*"], counts["records"])
            .where(questions["question_id"].isNull() | (F.col("records") >= 2))
            .withColumn("reason", F.when(F.col("question_id").isNull(), F.lit("null question_id"))
                        .otherwise(F.lit("conflicting records")))
            .drop("records"))


@dataclass(frozen=True)
class LoadedCatalogue:
    clean_path: str
    quarantine_path: str


def load_catalogue(spark: SparkSession, source: DataFrame, out_base: str) -> LoadedCatalogue:
    clean = store.build_once(spark, f"{out_base}/clean", lambda: clean_catalogue(source))
    quarantine = store.build_once(spark, f"{out_base}/quarantine", lambda: rejected_records(source))
    return LoadedCatalogue(clean, quarantine)


def questions_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: read the catalogue with its declared schema and return the committed clean catalogue."""
    raw = tables.questions(spark, tables_dir)
    version = store.files_version(spark, raw)
    loaded = load_catalogue(spark, raw, f"{store.workspace(spark)}/questions/{version}")
    return spark.read.parquet(loaded.clean_path).select(*CATALOGUE_COLUMNS)


def catalogue_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_conflicts(tables.questions(spark, tables_dir))


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean catalogue computed from the raw table (no write)."""
    return clean_catalogue(tables.questions(spark, tables_dir))
