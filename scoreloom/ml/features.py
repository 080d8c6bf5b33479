"""Feature transforms that are fitted on training data and can then be applied to any data.

Each transform replaces the ``features`` array. A fitted transform is a plain projection with its
statistics embedded, so it also works on streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Protocol, Self

import numpy as np
from pyspark.ml.feature import PCA, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions import counts, sql
from scoreloom.matrices import RowFunction, map_features
from scoreloom.runtime import create_local_df
from scoreloom.sources.folders import Folder

# Relative differences within this tolerance are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 32 * np.finfo(float).eps
# Partition summaries are merged into at most this many groups before they are collected.
SUMMARY_GROUPS = 256


class Transform(Protocol):
    """A step of a ``FeatureChain``: a dataclass whose fields are its fitted statistics."""

    @classmethod
    def fit(cls, df: DataFrame, n_features: int) -> Self:
        """Fit the statistics, if any, on rows with ``n_features`` features each."""
        return cls()

    def transform(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class SqrtShift(Transform):
    """Applies ``sqrt(count + 3/8)``, a variance-stabilising transform for counts."""

    def transform(self, df: DataFrame) -> DataFrame:
        return sql.with_exprs(df, {"features": counts.sqrt_shift("features")})


@dataclass(frozen=True)
class Anscombe(Transform):
    """Applies the Anscombe transform ``sqrt(4x + 1.5)``, which is twice ``SqrtShift``."""

    def transform(self, df: DataFrame) -> DataFrame:
        return sql.with_exprs(df, {"features": counts.anscombe("features")})


@dataclass(frozen=True)
class TfIdf(Transform):
    """Multiplies counts by ``idf = ln((1 + N) / (1 + df)) + 1`` and L2-normalises each row.

    N is the number of training rows and df (document frequency) is the number in which the feature
    is non-zero. MLlib's ``IDF`` omits the final ``+ 1``, which zeroes out features that occur in
    every row.
    """

    idf: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, n_features: int) -> TfIdf:
        group_sizes, n_nonzero = _summarize_partition_groups(
            df, n_features, "numNonZeros"
        )
        return cls.from_frequencies(group_sizes.sum(), n_nonzero.sum(axis=0))

    @classmethod
    def from_frequencies(cls, n_rows: int, n_nonzero: Sequence[int]) -> TfIdf:
        return cls([math.log((1 + n_rows) / (1 + n)) + 1 for n in n_nonzero])

    def transform(self, df: DataFrame) -> DataFrame:
        vectors_df = df.withColumn("features", array_to_vector("features"))
        scaler = ElementwiseProduct(
            scalingVec=self.idf, inputCol="features", outputCol="weighted"
        )
        normalized_df = Normalizer(inputCol="weighted", outputCol="unit").transform(
            scaler.transform(vectors_df)
        )
        return normalized_df.withColumn("features", vector_to_array("unit")).drop(
            "weighted", "unit"
        )

    def weigh(self, matrix: np.ndarray) -> np.ndarray:
        """Apply TF-IDF to a count matrix.

        Squares are summed sequentially so that the result is bit-identical to ``transform``.
        """
        weighted = matrix * np.array(self.idf)
        norms = np.sqrt(np.square(weighted).cumsum(axis=1)[:, -1:])
        weighted /= np.where(norms == 0, 1, norms)
        return weighted

    def cells(self, df: DataFrame) -> DataFrame:
        """Return one row per non-zero count: ``id``, 1-based ``feature``, ``idf``, ``weight``."""
        norm_expr = counts.weighted_l2_norm("features", self.idf)
        return (
            df.selectExpr("id", "features", f"{norm_expr} AS length")
            .selectExpr("id", "length", "posexplode(features)")
            .filter("col != 0")
            .selectExpr("*", f"{sql.double_array(self.idf)}[pos] AS idf")
            .selectExpr(
                "id", "pos + 1 AS feature", "idf", "col * idf / length AS weight"
            )
        )


@dataclass(frozen=True)
class ZScore(Transform):
    """Standardises features by mean and sample standard deviation; constant features become 0."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, n_features: int) -> ZScore:
        metrics = "mean", "variance", "min", "max"
        sizes, group_means, variances, mins, maxs = _summarize_partition_groups(
            df, n_features, *metrics
        )
        if not (n_rows := sizes.sum()):
            return cls([0.0] * n_features, [0.0] * n_features)
        means = sizes / n_rows @ group_means
        sum_of_squares = (sizes - 1) @ variances + sizes @ (group_means - means) ** 2
        deviations = np.sqrt(sum_of_squares / max(n_rows - 1, 1))
        global_min = mins.min(axis=0)
        global_max = maxs.max(axis=0)
        has_variance = global_max - global_min > _ROUNDING_TOLERANCE * np.abs(
            global_max
        )
        return cls(means.tolist(), np.where(has_variance, deviations, 0.0).tolist())

    def transform(self, df: DataFrame) -> DataFrame:
        scales = [1 / deviation if deviation else 0.0 for deviation in self.deviations]
        return sql.with_exprs(
            df, {"features": counts.standardize("features", self.means, scales)}
        )


@dataclass(frozen=True)
class PrincipalComponents(Transform):
    """Projects centred features onto their leading principal components.

    Each component's sign is chosen so that its largest-magnitude loading is positive. If the
    training features have no variance, all loadings are zero.
    """

    means: Sequence[float]
    loadings: Sequence[Sequence[float]]
    variances: Sequence[float]
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, n_features: int, n_components: int = 10
    ) -> PrincipalComponents:
        k = min(n_components, n_features)
        stats = ZScore.fit(df, n_features)
        total_variance = sum(deviation**2 for deviation in stats.deviations)
        if not total_variance:
            return cls(stats.means, [[0.0] * n_features] * k, [0.0] * k, 0.0)
        vectors_df = df.select(array_to_vector("features").alias("vector"))
        pca_model = PCA(k=k, inputCol="vector").fit(vectors_df)
        loadings = [
            (loading * np.sign(loading[np.abs(loading).round(12).argmax()])).tolist()
            for loading in pca_model.pc.toArray().T
        ]
        variances = (pca_model.explainedVariance.toArray() * total_variance).tolist()
        return cls(stats.means, loadings, variances, total_variance)

    def transform(self, df: DataFrame) -> DataFrame:
        means = np.array(self.means)
        loadings = np.array(self.loadings)
        return map_features(df, lambda features: (features - means) @ loadings.T)


_TRANSFORMS_BY_NAME = {
    kind.__name__: kind
    for kind in (SqrtShift, Anscombe, TfIdf, ZScore, PrincipalComponents)
}


@dataclass(frozen=True)
class FeatureChain:
    """A sequence of fitted transforms, saved with a model to preprocess new data as in training."""

    steps: Sequence[Transform]

    @classmethod
    def fit(
        cls, kinds: Sequence[type[Transform]], df: DataFrame, n_features: int
    ) -> Self:
        steps = []
        for kind in kinds:
            partial_chain = cls(steps)
            steps.append(
                kind.fit(
                    partial_chain.transform(df), partial_chain.n_outputs(n_features)
                )
            )
        return cls(steps)

    def n_outputs(self, n_features: int) -> int:
        for step in self.steps:
            if isinstance(step, PrincipalComponents):
                n_features = len(step.loadings)
        return n_features

    def transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df

    @property
    def matrix_form(self) -> RowFunction | None:
        """The NumPy equivalent of ``transform``, or ``None`` if the chain has none.

        Tasks that already hold a matrix can use it to avoid converting each row to a vector and back.
        """
        match self.steps:
            case [TfIdf() as tfidf]:
                return tfidf.weigh
        return None

    def save(self, folder: Folder) -> None:
        steps = [
            {"kind": type(step).__name__, "statistics": asdict(step)}
            for step in self.steps
        ]
        folder.write_json("features.json", steps)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        steps = folder.read_json("features.json")
        return cls(
            [_TRANSFORMS_BY_NAME[step["kind"]](**step["statistics"]) for step in steps]
        )


def measure_idf_drift(fitted: TfIdf, df: DataFrame) -> DataFrame:
    """Return the mean and maximum weight change per feature when the IDF is refitted on ``df``."""
    refitted = TfIdf.fit(df, len(fitted.idf))
    baseline_df = fitted.transform(df.selectExpr("features", "features AS counts"))
    comparison_df = refitted.transform(
        baseline_df.selectExpr("features AS kept", "counts AS features")
    )
    # With plain ``posexplode``, Spark would infer a filter that computes the weights two more times.
    diffs_df = comparison_df.selectExpr(
        "kept", "posexplode_outer(features)"
    ).selectExpr("pos + 1 AS feature", "abs(col - kept[pos]) AS gap")
    drift_df = sql.aggregate(
        diffs_df, ["feature"], {"mean_gap": "avg(gap)", "max_gap": "max(gap)"}
    )
    idf_rows = [
        (feature, *pair)
        for feature, pair in enumerate(zip(fitted.idf, refitted.idf), 1)
    ]
    schema = "feature INT, train_idf DOUBLE, test_idf DOUBLE"
    return create_local_df(df.sparkSession, idf_rows, schema).join(
        drift_df, "feature", "left"
    )


def _summarize_partition_groups(
    df: DataFrame, n_features: int, *metrics: str
) -> list[np.ndarray]:
    """Return the row counts of the partition groups, then a (group, feature) matrix per metric.

    Without grouping, a single task would have to merge the summaries of all partitions.
    """
    summary = Summarizer.metrics("count", *metrics).summary(array_to_vector("features"))
    bucketed_df = df.selectExpr(
        "features", f"spark_partition_id() % {SUMMARY_GROUPS} AS part"
    )
    groups = [
        stats for _, stats in sorted(bucketed_df.groupBy("part").agg(summary).collect())
    ]
    matrices = ([group[metric].toArray() for group in groups] for metric in metrics)
    sizes = np.array([group["count"] for group in groups], np.int64)
    return [sizes, *[np.reshape(rows, (len(groups), n_features)) for rows in matrices]]
