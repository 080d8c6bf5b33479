"""Test the feature transforms as pipeline stages alongside built-in MLlib stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pytest import approx

from scoreloom.ml import feature_stages as stages
from scoreloom.ml.features import FeatureChain, PrincipalComponents, SqrtShift
from scoreloom.ml.recipes import STABILIZED
from scoreloom.operators.datasets import pack_features, usable
from scoreloom.schema import feature_columns
from tests.support import (
    feature_matrix,
    item_table,
    reference_tfidf,
    collect_sorted_tuples,
)

STAGE_TYPES = (*STABILIZED, PrincipalComponents)
COUNTS = np.random.default_rng(0).poisson(1, (40, 4))


def collect_matrix(df, column):
    return np.array(
        [vector.toArray() for _, vector in sorted(df.select("id", column).collect())]
    )


def test_pipeline_with_classifier_can_be_saved_and_loaded(data, out):
    feature_stages = stages.build_feature_stages(
        STAGE_TYPES, feature_columns(data.train)
    )
    feature_stages[-1].setParams(k=3)
    indexer = StringIndexer(inputCol="target", outputCol="label")
    Pipeline(stages=[*feature_stages, indexer, LogisticRegression(maxIter=5)]).save(
        (out / "recipe").path
    )

    labelled_df = data.train.filter("id <= 902")
    model = Pipeline.load((out / "recipe").path).fit(labelled_df)
    model.save((out / "fitted").path)
    predictions_df = PipelineModel.load((out / "fitted").path).transform(labelled_df)
    assert collect_matrix(predictions_df, "features").shape == (240, 3)
    expected = collect_matrix(model.transform(labelled_df), "probability")
    assert np.array_equal(collect_matrix(predictions_df, "probability"), expected)
    assert predictions_df.filter("prediction = label").count() > 0.95 * 240


def test_stages_match_numpy_and_preserve_other_columns(spark):
    df = item_table(spark, COUNTS).select(
        "id", array_to_vector("features").alias("raw.counts")
    )
    df = df.selectExpr("*", "1 AS features", "2 AS weighted", "3 AS row")
    feature_stages = [
        stages.TfIdfWeighter(inputCol="raw.counts", outputCol="weights"),
        stages.ZScoreScaler(inputCol="weights", outputCol="scaled"),
        stages.CentredPca(inputCol="weights", outputCol="projected", k=2),
    ]
    result_df = Pipeline(stages=feature_stages).fit(df).transform(df)
    assert collect_sorted_tuples(
        result_df.select("features", "weighted", "row").distinct()
    ) == [(1, 2, 3)]

    weights = reference_tfidf(COUNTS, COUNTS)
    centred = weights - weights.mean(axis=0)
    assert collect_matrix(result_df, "weights") == approx(weights)
    assert collect_matrix(result_df, "scaled") == approx(
        centred / weights.std(axis=0, ddof=1)
    )
    components = np.linalg.svd(centred)[2][:2]
    assert np.abs(collect_matrix(result_df, "projected")) == approx(
        np.abs(centred @ components.T)
    )


def test_pca_supports_param_grid_and_exposes_variances(spark):
    df = item_table(spark, COUNTS)
    pca = stages.CentredPca()
    models = pca.fit(df, [{pca.k: 1}, {pca.k: 3}])
    assert [len(model.getOrDefault(model.variances)) for model in models] == [1, 3]
    with pytest.raises(ValueError, match="at least one row"):
        pca.fit(df.limit(0))


@pytest.mark.parametrize("kinds", [STAGE_TYPES, [SqrtShift]])
def test_pipeline_model_matches_feature_chain(data, kinds):
    chain = FeatureChain.fit(kinds, usable(pack_features(data.train)), 6)
    result_df = stages.as_pipeline_model(chain, feature_columns(data.test)).transform(
        data.test
    )
    expected = feature_matrix(chain.transform(usable(pack_features(data.test))))
    assert np.array_equal(collect_matrix(result_df, "features"), expected)
