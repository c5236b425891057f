"""Corpus preparation in five stages, from raw documents to a weighted training mix.

Each stage takes the documents that the one before it kept.  Between stages the
documents are written to the shared checkpoint folder, so a lost executor or a
later failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerwise.llm import decontamination, language_id, mixing, near_duplicates, personal_data
from answerwise.llm.storage import stored, table

#: Languages of the training mix.
LANGUAGES = ["de", "en", "es", "fr"]


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in none of the languages of the training mix."""
    return language_id.keep_identified(docs, accepted=LANGUAGES)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word sequences."""
    return near_duplicates.one_per_group(docs, n=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; drop texts that mostly consist of them."""
    return decontamination.remove_benchmark(docs, table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return personal_data.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw each source up to its word budget.

    Adds ``repeats``, how often training reads the document; documents that the mix leaves out go.
    """
    return mixing.draw_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
