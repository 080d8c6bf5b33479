"""Estimator and model wrappers for using recipes as stages in a ``pyspark.ml`` ``Pipeline``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from scoreloom.ml.features import FeatureChain
from scoreloom.ml.predictor import Predictor
from scoreloom.ml.recipes import RECIPES
from scoreloom.operators.datasets import pack_features, usable, filter_known_classes
from scoreloom.runtime import persisted, fits_in_cache
from scoreloom.schema import CLASSES, feature_columns
from scoreloom.sources.folders import Folder


class RecipeClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that fits a named recipe and its feature transforms to a labelled count table."""

    recipe = Param(
        Params._dummy(), "recipe", "a key of RECIPES", TypeConverters.toString
    )
    classes = Param(
        Params._dummy(), "classes", "the classes in order", TypeConverters.toListString
    )

    def __init__(
        self, recipe: str = "softmax", classes: Sequence[str] = CLASSES
    ) -> None:
        super().__init__()
        self._set(recipe=recipe, classes=classes)

    def _fit(self, dataset: DataFrame) -> RecipeModel:
        recipe = RECIPES[self.getOrDefault(self.recipe)]
        classes = self.getOrDefault(self.classes)
        feature_cols = feature_columns(dataset)
        usable_df = usable(pack_features(dataset))
        chain = FeatureChain.fit(recipe.features, usable_df, len(feature_cols))
        train_df = chain.transform(filter_known_classes(usable_df, classes))
        with persisted(train_df, fits_in_cache(dataset)):
            return RecipeModel(
                Predictor.fit(recipe, chain, train_df, feature_cols, classes)
            )


class RecipeModel(Model, MLReadable, MLWritable):
    """Fitted model that replaces the counts of each usable row with one score per class."""

    def __init__(self, predictor: Predictor | None = None) -> None:
        super().__init__()
        self.predictor = predictor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predictor.score(dataset)

    def write(self) -> DefaultParamsWriter:
        return _RecipeModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _RecipeModelReader(cls)


class _RecipeModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.predictor.save(Folder(self.sparkSession, path) / "predictor")


class _RecipeModelReader(DefaultParamsReader):
    def load(self, path: str) -> RecipeModel:
        model = super().load(path)
        model.predictor = Predictor.load(Folder(self.sparkSession, path) / "predictor")
        return model
