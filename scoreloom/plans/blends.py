"""Queries that compare and blend models."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs import blend
from scoreloom.jobs.compare import compare_models, report_file_losses
from scoreloom.operators import blends, comparison, tuning
from scoreloom.operators.scores import get_latest_valid_scores, collect_distinct_names
from scoreloom.plans.tables import read_labelled_train_scores
from scoreloom.sources.bucketed_scores import publish_bucketed
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table


def submit_product_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a submission per configured blend from the product of its members' probabilities."""
    members = _read_blend_members(spark, data_dir)
    output_dir = Folder.for_run(spark, "product-blends")
    return blend.submit_product_blends(
        _read_score_history(spark, data_dir), members, output_dir
    )


def tuned_blend_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each configured product blend, sharpened with an exponent tuned on labelled data."""
    members = _read_blend_members(spark, data_dir)
    output_dir = Folder.for_run(spark, "tuned-blends")
    exponents = blend.tune_blends(
        read_labelled_train_scores(spark, data_dir), members, output_dir / "tuning"
    )
    return blend.submit_sharpened_blends(
        _read_score_history(spark, data_dir), members, exponents, output_dir
    )


def describe_blend_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per product blend after each member is added, and as submitted."""
    members = blends.read_members(read_table(spark, data_dir, "blend_members"))
    output_dir = Folder.for_run(spark, "blend-steps")
    return blend.describe_blend_steps(
        _read_score_history(spark, data_dir), members, output_dir
    )


def blend_sum_and_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum and mean of each configured blend's member scores."""
    members = _read_blend_members(spark, data_dir)
    output_dir = Folder.for_run(spark, "sum-blends")
    return blend.write_sum_blends(
        _read_score_history(spark, data_dir), members, output_dir
    )


def blend_score_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one submission from the product of all models in the input score files."""
    lines = read_table(spark, data_dir, "score_csv_lines")
    return blend.blend_score_files(lines, Folder.for_run(spark, "folder-blend"))


def score_folder_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six losses per input model against every other model's predicted classes."""
    lines = read_table(spark, data_dir, "score_csv_lines")
    return report_file_losses(lines, Folder.for_run(spark, "folder-losses"))


def blend_loss_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the losses of each configured blend's product, mean and best single member."""
    return blends.blend_losses(
        read_labelled_train_scores(spark, data_dir),
        _read_blend_members(spark, data_dir),
    )


def blend_member_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores bucketed by id, and measure each blend's agreement with each member."""
    bucketed_scores = publish_bucketed(
        _read_score_history(spark, data_dir), Folder.for_run(spark, "bucketed-scores")
    )
    return blends.member_agreement(
        get_latest_valid_scores(bucketed_scores), _read_blend_members(spark, data_dir)
    )


def pair_blend_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each model pair's product blend improves on the better of the two."""
    models = collect_distinct_names(read_table(spark, data_dir, "train_scores"))
    return comparison.pair_blend_gains(
        read_labelled_train_scores(spark, data_dir), models
    )


def greedy_blend_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ten-member mean blend by greedy forward selection."""
    return tuning.build_greedy_blend(read_labelled_train_scores(spark, data_dir))


def coloss_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's loss against every other model's predicted classes."""
    return compare_models(
        _read_score_history(spark, data_dir), Folder.for_run(spark, "coloss")
    )


def coloss_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-loss matrix with its upper triangle mirrored, for use as a distance matrix."""
    output_dir = Folder.for_run(spark, "coloss-symmetric")
    return compare_models(
        _read_score_history(spark, data_dir), output_dir, symmetric=True
    )


def coloss_soft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's loss using every other model's probabilities as soft labels."""
    return comparison.coloss(_read_score_history(spark, data_dir), soft=True)


def coloss_matrix_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the co-loss matrix to within 5% or 0.02, sampling only as many ids as needed."""
    return comparison.approximate_coloss(_read_score_history(spark, data_dir))


def _read_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_scores")


def _read_blend_members(spark: SparkSession, data_dir: str) -> blends.Blends:
    return blends.read_blends(read_table(spark, data_dir, "blend_members"))
