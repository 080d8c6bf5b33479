"""Fit the quality model on labelled documents and use it to score a corpus."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from scoreloom.llm.batches import make_text_udf
from scoreloom.llm.documents import sanitize_text
from scoreloom.llm.quality.additive_model import AdditiveModel, BoostingConfig, Term
from scoreloom.llm.quality.features import FEATURES, extract_text_features
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import checkpoint_to_shared_dir
from scoreloom.sources.folders import Folder

_MODEL_FILE = "quality_model.json"


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from the text alone, in a single pass with no shuffle."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 50_000,
        boosting: BoostingConfig = BoostingConfig(),
    ) -> "QualityClassifier":
        """Train on the binary ``labels.quality`` column, joined to the documents on ``doc_id``.

        The model is fitted on at most ``max_training_rows`` labelled documents, sampled by a hash
        of their ids; only their features are collected to the driver. Null, out-of-range and
        unmatched labels are ignored, and multiple labels for a document are averaged. With no
        labels, every text scores 0.5.
        """
        sort_keys = [xxhash64("doc_id"), col("doc_id")]
        targets_df = (
            labels.select("doc_id", "quality")
            .filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("target"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(*sort_keys)
            .limit(max_training_rows)
        )
        features = make_text_udf(_extract_feature_arrays, "ARRAY<DOUBLE>")(
            sanitize_text()
        )
        sample = (
            lookup_join(
                docs.select("doc_id", "text"),
                checkpoint_to_shared_dir(targets_df),
                ["doc_id"],
            )
            .select("doc_id", "target", features.alias("features"))
            .distinct()
            .orderBy(*sort_keys, "features")
            .limit(max_training_rows)
            .toArrow()
        )
        feature_matrix = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(
            AdditiveModel.fit(feature_matrix, sample["target"].to_numpy(), boosting)
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability of good quality, and the binary ``predicted`` label.

        ``predicted`` is 1 if the score is at least ``threshold``. A null text is scored as empty.
        """
        scored_df = docs.withColumn("score", self._score())
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(self._score() >= threshold)

    def save(self, folder: Folder) -> None:
        """Save the lookup tables as JSON, identifying features by name."""
        terms = [
            {
                "features": [FEATURES[i] for i in term.features],
                "edges": [edges.tolist() for edges in term.edges],
                "table": term.table.tolist(),
            }
            for term in self.model.terms
        ]
        folder.write_json(
            _MODEL_FILE, {"intercept": self.model.intercept, "terms": terms}
        )

    @classmethod
    def load(cls, folder: Folder) -> "QualityClassifier":
        model_data = folder.read_json(_MODEL_FILE)
        terms = (
            Term(
                tuple(map(FEATURES.index, term["features"])),
                tuple(map(np.array, term["edges"])),
                np.array(term["table"]),
            )
            for term in model_data["terms"]
        )
        return cls(AdditiveModel(model_data["intercept"], tuple(terms)))

    def _score(self) -> Column:
        return make_text_udf(partial(_predict_quality_scores, self.model), "DOUBLE")(
            sanitize_text()
        )


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))


def _predict_quality_scores(model: AdditiveModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.probabilities(extract_text_features(texts)))
