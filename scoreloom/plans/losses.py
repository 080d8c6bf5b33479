"""Queries that evaluate the models against the labels."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs.compare import rank_models
from scoreloom.operators import diagnostics, losses, tuning
from scoreloom.plans.tables import read_labelled_train_scores
from scoreloom.schema import CLASSES, score_columns
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table

SWEEP_EXPONENTS = (0.25, 0.5, 0.75, 1, 1.5, 2, 3)


def logloss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by multiclass log loss."""
    scores = read_table(spark, data_dir, "train_scores")
    train = read_table(spark, data_dir, "train_counts")
    return rank_models(scores, train, Folder.for_run(spark, "ranking"))


def loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six losses on each model's normalised probabilities."""
    return losses.loss_report(read_labelled_train_scores(spark, data_dir))


def loss_report_unnormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six losses on each model's raw scores."""
    return losses.loss_report(
        read_labelled_train_scores(spark, data_dir), normalizer=None
    )


def class_loss_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's log loss by true class."""
    return losses.class_loss_totals(
        read_labelled_train_scores(spark, data_dir), CLASSES
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix counts for each model."""
    return diagnostics.confusion_counts(
        read_labelled_train_scores(spark, data_dir), CLASSES
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy per confidence bin."""
    return diagnostics.calibration_bins(read_labelled_train_scores(spark, data_dir))


def signed_log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed log error of every predicted probability for the labelled items."""
    errors = losses.signed_log_errors(read_labelled_train_scores(spark, data_dir))
    return errors.select("model", "id", *score_columns(errors))


def sharpen_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss per exponent; a best exponent below 1 means overconfidence."""
    return losses.sharpening_losses(
        read_labelled_train_scores(spark, data_dir), SWEEP_EXPONENTS
    )


def best_sharpen_exponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exponent that minimises each model's log loss, with the loss before and after."""
    return tuning.find_best_exponents(read_labelled_train_scores(spark, data_dir))
