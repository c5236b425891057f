"""Saving and loading of fitted ``pyspark.ml`` stages whose state is more than parameters.

A stage that inherits from ``SavedStage`` names what it holds in ``save_state`` and ``load_state``.  It then
works in ``PipelineModel.save`` and ``PipelineModel.load`` like the built-in stages.
"""

from __future__ import annotations

from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from answerwise.operators.skew import KeyedLookup
from answerwise.sources import store


class SavedStage(MLReadable, MLWritable):

    def save_state(self, path: str) -> None:
        raise NotImplementedError

    def load_state(self, spark: SparkSession, path: str) -> None:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: SavedStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.save_state(f"{path}/state")


class _StageReader(MLReader):
    def __init__(self, kind: type[SavedStage]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> SavedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind()
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        stage.load_state(self.sparkSession, f"{path}/state")
        return stage


def save_lookup(lookup: KeyedLookup, path: str) -> None:
    """Write a lookup's state and, if it has any, its hot keys."""
    lookup.state.write.parquet(f"{path}/rows")
    if lookup.hot_keys is not None:
        lookup.hot_keys.write.parquet(f"{path}/hot_keys")


def load_lookup(spark: SparkSession, path: str, keys: list[str]) -> KeyedLookup:
    hot: DataFrame | None = None
    if store.is_dir(spark, f"{path}/hot_keys"):
        hot = spark.read.parquet(f"{path}/hot_keys")
    return KeyedLookup(spark.read.parquet(f"{path}/rows"), keys, hot)
