"""Feature transforms as ``pyspark.ml`` stages, for use in a ``Pipeline`` before any learner.

Each stage reads a vector or numeric array column and writes a vector column. Both default to
``features``, so stages can be chained without setting column names. Fitted statistics are stored
as ``Params`` and saved with the stage, whose output is identical to that of ``ml.features``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, fields
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from scoreloom.functions import sql
from scoreloom.functions.counts import is_usable
from scoreloom.ml import features


def _make_param(name: str, doc: str, converter=TypeConverters.toListFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _BaseStage(HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept their ``Params`` as keyword arguments."""

    _defaults: ClassVar[dict[str, Any]] = {"inputCol": "features"}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(outputCol="features", **self._defaults)
        self._set(**params)

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)


class CountAssembler(_BaseStage, HasInputCols, Transformer):
    """Assembles ``inputCols`` into a vector, dropping rows with a missing or negative count."""

    _defaults: ClassVar = {}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        counts = sql.array(map(sql.identifier, self.getInputCols()))
        valid_df = dataset.filter(is_usable(counts))
        return valid_df.withColumn(self.getOutputCol(), array_to_vector(expr(counts)))


class _VectorStage(_BaseStage, HasInputCol):
    def _items(self, dataset: DataFrame) -> DataFrame:
        """Select the input as ``features``, nesting all columns in ``row`` to avoid collisions."""
        column = col(sql.identifier(self.getInputCol()))
        if isinstance(dataset.schema[self.getInputCol()].dataType, VectorUDT):
            column = vector_to_array(column)
        return dataset.select(struct("*").alias("row"), column.alias("features"))


class _BaseTransformer(_VectorStage, Transformer):
    """Applies the transform class ``kind``, reading its fields from same-named ``Params``."""

    kind: ClassVar[type[features.Transform]]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        statistics = {
            field.name: self.getOrDefault(field.name) for field in fields(self.kind)
        }
        transformed_df = self.kind(**statistics).transform(self._items(dataset))
        output_df = transformed_df.select(
            "row.*", array_to_vector("features").alias(self.uid)
        )
        return output_df.withColumn(self.getOutputCol(), col(self.uid)).drop(self.uid)


class _BaseEstimator(_VectorStage, Estimator):
    model: ClassVar[type[_BaseTransformer]]

    def _fit(self, dataset: DataFrame) -> _BaseTransformer:
        features_df = self._items(dataset).select("features")
        if (first_row := features_df.selectExpr("size(features)").first()) is None:
            raise ValueError(f"{type(self).__name__} needs at least one row to fit on")
        fitted = self.model.kind.fit(features_df, first_row[0], *self._settings())
        return self._copyValues(self.model(**asdict(fitted)))

    def _settings(self) -> Sequence:
        return ()


class SqrtShifter(_BaseTransformer):
    """Applies ``sqrt(count + 3/8)`` element-wise."""

    kind = features.SqrtShift


class AnscombeTransformer(_BaseTransformer):
    """Applies ``sqrt(4x + 1.5)`` element-wise."""

    kind = features.Anscombe


class TfIdfModel(_BaseTransformer, Model):
    """Multiplies counts by the fitted ``idf`` and L2-normalises each row."""

    kind = features.TfIdf
    idf = _make_param("idf", "each feature's inverse document frequency")


class TfIdfWeighter(_BaseEstimator):
    """Fits TF-IDF weights.

    Unlike MLlib's ``IDF``, it keeps features that occur in every row and normalises the rows.
    """

    model = TfIdfModel


class ZScoreModel(_BaseTransformer, Model):
    """Subtracts the fitted ``means`` and divides by the standard ``deviations``."""

    kind = features.ZScore
    means = _make_param("means", "each feature's mean")
    deviations = _make_param(
        "deviations", "each feature's sample deviation; 0 if it is constant"
    )


class ZScoreScaler(_BaseEstimator):
    """Fits z-score standardisation.

    Unlike MLlib's ``StandardScaler``, it does not amplify features that vary only by rounding error.
    """

    model = ZScoreModel


class CentredPcaModel(_BaseTransformer, Model):
    """Subtracts the fitted ``means`` and projects each row onto the ``loadings``."""

    kind = features.PrincipalComponents
    means = _make_param("means", "each feature's mean")
    loadings = _make_param(
        "loadings", "one unit vector per component", TypeConverters.toListListFloat
    )
    variances = _make_param("variances", "the variance along each component")
    total_variance = _make_param(
        "total_variance", "that of all features", TypeConverters.toFloat
    )


class CentredPca(_BaseEstimator):
    """Fits principal components.

    Unlike MLlib's ``PCA``, it centres its output and gives each component a deterministic sign.
    """

    model = CentredPcaModel
    k = _make_param("k", "the number of components", TypeConverters.toInt)
    _defaults: ClassVar = {"inputCol": "features", "k": 10}

    def _settings(self) -> Sequence:
        return [self.getOrDefault(self.k)]


_TRANSFORMERS_BY_KIND = {
    stage.kind: stage for stage in _BaseTransformer.__subclasses__()
}
_UNFITTED_STAGES_BY_KIND = _TRANSFORMERS_BY_KIND | {
    stage.model.kind: stage for stage in _BaseEstimator.__subclasses__()
}


def build_feature_stages(
    kinds: Sequence[type[features.Transform]], columns: Sequence[str]
) -> list:
    """Build unfitted stages that assemble count columns and apply the given transforms."""
    return [
        CountAssembler(inputCols=columns),
        *(_UNFITTED_STAGES_BY_KIND[kind]() for kind in kinds),
    ]


def as_pipeline_model(
    chain: features.FeatureChain, columns: Sequence[str]
) -> PipelineModel:
    """Convert a fitted ``FeatureChain`` to a ``PipelineModel`` with identical statistics."""
    stages = (_TRANSFORMERS_BY_KIND[type(step)](**asdict(step)) for step in chain.steps)
    return PipelineModel([CountAssembler(inputCols=columns), *stages])
