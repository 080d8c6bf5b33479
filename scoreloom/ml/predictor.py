"""A fitted recipe that scores raw counts with the same preprocessing used in training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoreloom.ml.features import FeatureChain
from scoreloom.ml.forest import ForestModel
from scoreloom.ml.kernel_svm import KernelSvmModel
from scoreloom.ml.network_learner import NetworkModel
from scoreloom.ml.recipes import Recipe
from scoreloom.operators.datasets import pack_features, usable
from scoreloom.operators.scores import normalize
from scoreloom.sources.folders import Folder

_MODELS_BY_NAME = {
    model_cls.__name__: model_cls
    for model_cls in (ForestModel, KernelSvmModel, NetworkModel)
}


@dataclass(frozen=True)
class Predictor:
    """A fitted model with its feature transforms, feature names and class names."""

    feature_names: Sequence[str]
    classes: Sequence[str]
    chain: FeatureChain
    model: ForestModel | KernelSvmModel | NetworkModel
    normalize: bool

    @classmethod
    def fit(
        cls,
        recipe: Recipe,
        chain: FeatureChain,
        train_df: DataFrame,
        feature_names: Sequence[str],
        classes: Sequence[str],
    ) -> Predictor:
        """Fit the recipe's learner to labelled items that ``chain`` has already transformed."""
        model = recipe.learner.fit(
            train_df, chain.n_outputs(len(feature_names)), len(classes)
        )
        return cls(feature_names, classes, chain, model, recipe.normalize)

    def score(self, counts_df: DataFrame) -> DataFrame:
        """Score the valid rows of a count table, replacing the count columns with scores.

        Features are resolved by name, and all other columns are preserved. All models except
        forests accept a streaming DataFrame; ``streaming.trained_models`` supports any model type.
        """
        items_df = usable(pack_features(counts_df, self.feature_names))
        return self.score_items(items_df, self.chain.transform(items_df))

    def score_items(self, items_df: DataFrame, prepared_df: DataFrame) -> DataFrame:
        """Like ``score``, for valid items given both before and after the feature chain.

        Only one DataFrame is read: ``items_df`` if the model is a network that can apply the
        chain itself, otherwise ``prepared_df``.
        """
        if isinstance(self.model, NetworkModel) and self.chain.matrix_form:
            return self._finished(
                self.model.transform(items_df, self.chain.matrix_form)
            )
        return self.score_prepared(prepared_df)

    def score_prepared(self, prepared_df: DataFrame) -> DataFrame:
        """Like ``score``, for items that the feature chain has already transformed."""
        return self._finished(self.model.transform(prepared_df))

    def _finished(self, scores_df: DataFrame) -> DataFrame:
        return normalize(scores_df) if self.normalize else scores_df

    def save(self, folder: Folder) -> None:
        self.chain.save(folder)
        self.model.save(folder)
        metadata = {
            "kind": type(self.model).__name__,
            "feature_names": self.feature_names,
            "classes": self.classes,
            "normalize": self.normalize,
        }
        folder.write_json("model.json", metadata)

    @classmethod
    def load(cls, folder: Folder) -> Predictor:
        metadata = folder.read_json("model.json")
        model = _MODELS_BY_NAME[metadata.pop("kind")].load(folder)
        return cls(chain=FeatureChain.load(folder), model=model, **metadata)
