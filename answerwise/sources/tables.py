"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    Columns come out in declared order; only columns a job selects are read
    from the files (column pruning reaches the Parquet scan).
    """
    schema = schemas.BY_NAME[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "interactions")


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions")


def cv_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cv_windows")


def lectures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lectures")


def _questions_csv_rows(spark: SparkSession, path: str) -> tuple[DataFrame, Column]:
    """CSV rows as text, and the condition that every value present has its declared type."""
    raw = spark.read.options(header=True, multiLine=True, escape='"', encoding="UTF-8").csv(path)
    raw = raw.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in schemas.QUESTIONS])
    readable = [F.col(f.name).isNull() | F.col(f.name).try_cast(f.dataType).isNotNull() for f in schemas.QUESTIONS]
    return raw, reduce(Column.__and__, readable)


def questions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a question catalogue exported as CSV with a header, using the declared schema.

    Columns are found by their header name, in any order.  Quoted values keep line breaks, quotes (doubled in
    the file), backslashes and outer blanks; empty fields are null.  The result has the same columns as the
    Parquet catalogue, so every catalogue job accepts either source.  Rows with a value that can't be
    read as its type are left to :func:`questions_csv_quarantine`.
    """
    raw, readable = _questions_csv_rows(spark, path)
    return raw.where(readable).select(*[F.col(f.name).cast(f.dataType) for f in schemas.QUESTIONS])


def questions_csv_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`questions_csv` leaves out, as they stand in the file."""
    raw, readable = _questions_csv_rows(spark, path)
    return raw.where(~readable)
