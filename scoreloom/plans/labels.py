"""Queries that validate, encode, decode and split the labelled table."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs import prepare
from scoreloom.operators import labels, splits
from scoreloom.schema import CLASSES, template_classes
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table


def check_label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each training label and template class, its row count and whether it is in both sets."""
    train = _read_train_counts(spark, data_dir)
    classes = _read_template_classes(spark, data_dir)
    return prepare.check_label_domain(
        train, classes, Folder.for_run(spark, "domain")
    ).findings


def check_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for both encodings, that each code's label is the template class at that position."""
    train = _read_train_counts(spark, data_dir)
    classes = _read_template_classes(spark, data_dir)
    return prepare.check_label_encoding(
        train, classes, Folder.for_run(spark, "encoding")
    ).findings


def encode_labels_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training label as its index among the sorted labels."""
    return labels.encode_labels(
        _read_train_counts(spark, data_dir).select("id", "target"), "sorted"
    )


def encode_labels_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training label as its index in order of first occurrence (lowest id)."""
    return labels.encode_labels(
        _read_train_counts(spark, data_dir).select("id", "target"), "first_seen"
    )


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class code and one-hot indicators of each item whose label is a template class."""
    train = _read_train_counts(spark, data_dir)
    classes = _read_template_classes(spark, data_dir)
    return prepare.binarize_labels(train, classes, Folder.for_run(spark, "indicators"))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each training score row to its item's label, preserving all rows and scores."""
    scores = read_table(spark, data_dir, "train_scores")
    return labels.attach_labels(scores, _read_train_counts(spark, data_dir))


def decode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each training item's regressor output to a class, and also write the result as CSV."""
    train = _read_train_counts(spark, data_dir)
    scores = read_table(spark, data_dir, "ordinal_scores")
    decoded = prepare.decode_ordinal_scores(
        train, scores, CLASSES, Folder.for_run(spark, "decoded")
    )
    return decoded.select("id", "target_i", "predicted_i", "predicted")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about a quarter of the training items, assigning each by the hash of its id."""
    return _write_split(splits.random_holdout(_read_train_counts(spark, data_dir)))


def holdout_exact_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random sample of exactly a quarter of the training items."""
    return _write_split(splits.exact_holdout(_read_train_counts(spark, data_dir)))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the quarter of the training items with the highest ids."""
    return _write_split(splits.ordered_holdout(_read_train_counts(spark, data_dir)))


def _read_train_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_counts")


def _read_template_classes(spark: SparkSession, data_dir: str) -> list[str]:
    return template_classes(read_table(spark, data_dir, "submission_template"))


def _write_split(split_df: DataFrame) -> DataFrame:
    written = prepare.write_split(
        split_df, Folder.for_run(split_df.sparkSession, "split")
    )
    return written.select("id", "target", "held_out")
