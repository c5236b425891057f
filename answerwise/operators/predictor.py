"""The whole predictor as one ``pyspark.ml`` Pipeline.

``build_pipeline(family, params, groups)`` chains the user, question and
tag-group encoders with a classifier of one family.  ``fit(train)`` fits the
encoders on the training rows, encodes those same rows (so training
features include each row's own label) and fits the classifier on them;
``transform(rows)`` looks up train-fitted features for any rows, with
cold-start defaults, and predicts.  Labels of the transformed rows are never
read.  The fitted pipeline is saved with ``save(path)`` and loaded, in any session,
with ``PipelineModel.load(path)``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.functions.columns import LABEL
from answerwise.operators import encoders, models
from answerwise.operators.encoders import QUESTION, KeyedTargetEncoder
from answerwise.operators.stage_io import SavedStage, load_lookup, save_lookup
from answerwise.sources import store


class TagGroupEncoder(Estimator):
    """Fits the tag-group state through a catalogue of (content_id, tag_group)."""

    def __init__(self, groups: DataFrame | None = None):
        super().__init__()
        self.groups = groups

    def _fit(self, dataset: DataFrame) -> "TagGroupEncoderModel":
        from answerwise.plans.features import tag_group_lookup
        return TagGroupEncoderModel(tag_group_lookup(dataset, self.groups.select("content_id", "tag_group")))


class TagGroupEncoderModel(Model, SavedStage):
    """Appends the tag-group pair by content_id (hot questions salted), with cold-start defaults."""

    def __init__(self, lookup=None):
        super().__init__()
        self.lookup = lookup

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from answerwise.plans.features import with_tag_group_features
        return with_tag_group_features(dataset, self.lookup).drop("tag_group")

    def save_state(self, path: str) -> None:
        save_lookup(self.lookup, path)

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.lookup = load_lookup(spark, path, ["content_id"])


class FamilyClassifier(Estimator):
    """One classifier family with its parameters; weights and MLlib settings are
    derived from the training rows at fit time."""

    def __init__(self, family: str = "logistic_regression", params: dict | None = None,
                 seed: int = 42, label: str = LABEL):
        super().__init__()
        self.family, self.family_params, self.seed, self.label = family, params or {}, seed, label

    def _fit(self, dataset: DataFrame) -> "FamilyClassifierModel":
        train = dataset.select("row_id", F.col(self.label).alias("label"), *models.FEATURES)
        return FamilyClassifierModel(models.fit(train, self.family, self.family_params, self.seed), self.family)


class FamilyClassifierModel(Model, SavedStage):
    def __init__(self, fitted: models.FittedModel | models.BoostedTrees | None = None, family: str = ""):
        super().__init__()
        self.fitted, self.family = fitted, family

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.predict(dataset)

    def save_state(self, path: str) -> None:
        self.fitted.save(f"{path}/{self.family}")

    def load_state(self, spark: SparkSession, path: str) -> None:
        self.family = store.list_dirs(spark, path)[0].rsplit("/", 1)[-1]
        self.fitted = models.load(spark, f"{path}/{self.family}", self.family)


def build_pipeline(family: str, params: dict, groups: DataFrame, seed: int = 42) -> Pipeline:
    return Pipeline(stages=[
        KeyedTargetEncoder.of(encoders.USER),
        KeyedTargetEncoder.of(QUESTION),
        TagGroupEncoder(groups),
        FamilyClassifier(family, params, seed),
    ])
