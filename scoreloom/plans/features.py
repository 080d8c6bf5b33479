"""Queries that profile the count tables and transform them into features."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions import sql
from scoreloom.jobs import prepare
from scoreloom.jobs.networks import fit_training_tfidf
from scoreloom.ml.features import (
    Anscombe,
    FeatureChain,
    SqrtShift,
    ZScore,
    measure_idf_drift,
)
from scoreloom.ml.recipes import PROJECTED, STABILIZED, TFIDF
from scoreloom.operators import profiles
from scoreloom.operators.datasets import (
    pack_features,
    to_count_table,
    union_splits,
    usable,
)
from scoreloom.runtime import create_local_df, spread
from scoreloom.schema import CLASSES, feature_columns, numbered_columns
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table


def describe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every feature in the train and test count tables."""
    train, test = _read_count_tables(spark, data_dir)
    return profiles.describe_counts({"train": train, "test": test})


def assemble_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the labelled items into pairs of a feature vector and a one-hot label vector."""
    counts = to_count_table(read_table(spark, data_dir, "train_counts"), "id", "target")
    return prepare.assemble_dataset(counts, CLASSES, Folder.for_run(spark, "dataset"))


def sqrt_shift_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all train and test items, with ``sqrt(count + 3/8)`` for each valid count."""
    return SqrtShift().transform(_read_all_items(spark, data_dir))


def anscombe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all train and test items, with ``sqrt(4 * count + 1.5)`` for each valid count."""
    return Anscombe().transform(_read_all_items(spark, data_dir))


def zscore_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit z-score scaling on the valid training items and apply it to their counts."""
    train = read_table(spark, data_dir, "train_counts")
    valid_items = _get_valid_items(train)
    return ZScore.fit(valid_items, len(feature_columns(train))).transform(valid_items)


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the IDF, and return the IDF and TF-IDF of each non-zero training count."""
    train = read_table(spark, data_dir, "train_counts")
    (tfidf,) = prepare.fit_features(TFIDF, train, Folder.for_run(spark, "tfidf")).steps
    return tfidf.cells(_get_valid_items(train))


def tfidf_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each non-zero test count using the training IDF."""
    train, test = _read_count_tables(spark, data_dir)
    return fit_training_tfidf(train).cells(_get_valid_items(test)).drop("idf")


def tfidf_refit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-feature drift caused by refitting the IDF on the test items."""
    train, test = _read_count_tables(spark, data_dir)
    return measure_idf_drift(fit_training_tfidf(train), _get_valid_items(test))


def stabilized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a TF-IDF, Anscombe and z-score pipeline on train, and transform both splits."""
    train, test = _read_count_tables(spark, data_dir)
    pipeline = prepare.fit_features(
        STABILIZED, train, Folder.for_run(spark, "stabilized"), test
    )
    return pipeline.transform(
        union_splits(_get_valid_items(train), _get_valid_items(test))
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadings and variances for the top ten principal components of the training TF-IDF."""
    _, pca = _fit_projection(read_table(spark, data_dir, "train_counts")).steps
    rows = [
        (component, feature, loading, variance, variance / pca.total_variance)
        for component, (loadings, variance) in enumerate(
            zip(pca.loadings, pca.variances), 1
        )
        for feature, loading in enumerate(loadings, 1)
        if pca.total_variance
    ]
    schema = "component INT, feature INT, loading DOUBLE, variance DOUBLE, variance_share DOUBLE"
    return create_local_df(spark, rows, schema)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the valid train and test items onto the top ten principal components."""
    train, test = _read_count_tables(spark, data_dir)
    pipeline = _fit_projection(train)
    _, pca = pipeline.steps
    projected = pipeline.transform(
        union_splits(_get_valid_items(train), _get_valid_items(test))
    )
    coordinates = sql.expand_array_column(
        projected, "features", numbered_columns("pc", len(pca.loadings))
    )
    return coordinates if pca.total_variance else coordinates.limit(0)


def _read_count_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_counts"), read_table(
        spark, data_dir, "test_counts"
    )


def _read_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _read_count_tables(spark, data_dir)
    return union_splits(pack_features(train.drop("target")), pack_features(test))


def _get_valid_items(counts: DataFrame) -> DataFrame:
    return spread(usable(pack_features(counts)).select("id", "features"))


def _fit_projection(train: DataFrame) -> FeatureChain:
    return FeatureChain.fit(
        PROJECTED, _get_valid_items(train), len(feature_columns(train))
    )
