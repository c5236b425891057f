"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from answerwise.session import ensure_checkpoint_dir

_broadcasts: list[Broadcast] = []


def shared(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value until the next table is stored.

    Executors then drop their copies.  A result that is still to be computed from the value gets it sent again.
    """
    _broadcasts.append(spark.sparkContext.broadcast(value))
    return _broadcasts[-1]


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation,
    and both sides of a later join are shuffled anew, which lets adaptive
    execution split hot keys.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/text-{uuid.uuid4().hex}"
    df.write.parquet(path)
    while _broadcasts:
        _broadcasts.pop().unpersist()
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
