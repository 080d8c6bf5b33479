"""Queries that normalise, profile and submit model scores."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs import submit
from scoreloom.operators import profiles, scores, templates
from scoreloom.schema import CLASSES, score_columns
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each row of test scores to probabilities."""
    return scores.normalize(_read_score_history(spark, data_dir))


def normalize_by_raw_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide clamped test scores by the unclamped row sum, as legacy submissions did."""
    return scores.normalize_by_raw_sum(_read_score_history(spark, data_dir))


def sharpen_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each row of test scores to probabilities, then square and renormalise them."""
    return scores.sharpen(_read_score_history(spark, data_dir), exponent=2)


def clip_and_log_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each training score to [0, 1] and compute its bounded logarithm."""
    return scores.clip_and_log(read_table(spark, data_dir, "train_scores"))


def threshold_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the class with probability above 0.5, if any, in each row of test scores."""
    return scores.threshold_one_hot(_read_score_history(spark, data_dir))


def one_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-scoring classes in each row of test scores."""
    return scores.one_best(_read_score_history(spark, data_dir))


def one_best_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-scoring test items for each model and class."""
    return scores.one_best_per_class(_read_score_history(spark, data_dir))


def preview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest scores for its 30 lowest ids, for manual inspection."""
    return scores.preview_latest_scores(_read_score_history(spark, data_dir))


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of each model's latest scores, raw and normalised."""
    return profiles.describe_scores(_read_score_history(spark, data_dir), CLASSES)


def score_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model's full score history in a single pass, with approximate quartiles."""
    return profiles.approximate_quartiles(_read_score_history(spark, data_dir), CLASSES)


def expected_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's expected test class distribution with the training distribution."""
    latest_df = scores.get_latest_valid_scores(_read_score_history(spark, data_dir))
    return profiles.class_shares(
        latest_df, read_table(spark, data_dir, "train_counts"), CLASSES
    )


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models have valid scores for exactly the template's ids, and any gaps."""
    template = read_table(spark, data_dir, "submission_template")
    return templates.template_coverage(_read_score_history(spark, data_dir), template)


def align_to_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's latest scores, unchanged, aligned to the submission template."""
    template = read_table(spark, data_dir, "submission_template")
    output_dir = Folder.for_run(spark, "aligned")
    return submit.submit_on_template(
        _read_score_history(spark, data_dir), template, output_dir
    )


def submit_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a submission of probabilities per model, and return the class totals written."""
    output_dir = Folder.for_run(spark, "submissions")
    return submit.submit(_read_score_history(spark, data_dir), output_dir)


def _read_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "test_scores")
    return history.select("id", "model", "written_at", *score_columns(history))
