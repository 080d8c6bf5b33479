"""Queries that train the named recipes at full scale. See ``ml.recipes`` for hyperparameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs import train
from scoreloom.jobs.delivered import score_count_files
from scoreloom.jobs.ensembles import train_ensemble
from scoreloom.jobs.inputs import TrainingData
from scoreloom.jobs.retrain import retrain
from scoreloom.ml.recipes import ORDINAL, RECIPES, dropout_network_recipe
from scoreloom.operators.templates import align_test_split_to_template
from scoreloom.runtime import union_all
from scoreloom.schema import CLASSES, score_columns, template_classes
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table


def forest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities with 300 fully grown trees on TF-IDF features."""
    return _classifier_scores(spark, data_dir, "forest")


def pca_forest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities with 200 trees on ten principal components of the TF-IDF features."""
    return _classifier_scores(spark, data_dir, "pca_forest")


def svm_counts_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict calibrated probabilities with an RBF-kernel SVM on the raw counts."""
    return _classifier_scores(spark, data_dir, "svm_counts")


def svm_tfidf_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict calibrated probabilities with an RBF-kernel SVM on TF-IDF features."""
    return _classifier_scores(spark, data_dir, "svm_tfidf")


def score_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both forests and an SVM, then load them to score new and training rows."""
    data = TrainingData(read_table(spark, data_dir, "train_counts"), CLASSES)
    recipe_keys = {"forest": "forest", "pca_forest": "pca_forest", "svm": "svm_tfidf"}
    output_dir = Folder.for_run(spark, "delivered")
    train.train_models(
        data,
        {name: RECIPES[key] for name, key in recipe_keys.items()},
        output_dir / "models",
    )
    model_dirs = {name: output_dir / "models" / name for name in recipe_keys}
    lines = read_table(spark, data_dir, "count_csv_lines")
    return score_count_files(
        lines, model_dirs, output_dir / "scored", stored=data.train
    )


def softmax_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities with the baseline, a single softmax layer on TF-IDF features."""
    return _network_scores(spark, data_dir, ["softmax"]).drop("preset")


def sigmoid_network_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised outputs of a network with one small sigmoid layer."""
    return _network_scores(spark, data_dir, ["sigmoid"]).drop("preset")


def signed_error_network_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised outputs of a network trained on the signed log error."""
    return _network_scores(spark, data_dir, ["signed_error"]).drop("preset")


def stabilized_network_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised outputs of a sigmoid network on variance-stabilised features."""
    return _network_scores(spark, data_dir, ["stabilized"]).drop("preset")


def linear_output_network_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised outputs of the two networks with a linear output layer."""
    return _network_scores(spark, data_dir, ["two_sigmoid", "three_linear"])


def raw_score_network_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw outputs of two deeper networks, without clamping or normalisation."""
    return _network_scores(spark, data_dir, ["sigmoid_output", "linear_output"])


def steep_network_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised outputs of five steep-sigmoid networks, named by hidden layer sizes."""
    presets = ["11_10", "9_6", "12_10_9", "18_12_12", "64_32_16"]
    return _network_scores(spark, data_dir, presets, family="steep_")


def ordinal_network_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled item with the class index predicted by a regression network."""
    scored_df = train.score_training_rows(
        _load_training_data(spark, data_dir), ORDINAL, Folder.for_run(spark, "ordinal")
    )
    return scored_df.select(
        "id", "target", "target_i", "held_out", "score", "predicted_i", "predicted"
    )


def perceptron_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled item with a two-layer perceptron's outputs and predicted class."""
    scored_df = train.score_training_rows(
        _load_training_data(spark, data_dir),
        RECIPES["perceptron"],
        Folder.for_run(spark, "perceptron"),
    )
    score_cols = score_columns(scored_df)
    return scored_df.select(
        "id", "target", "target_i", "held_out", *score_cols, "predicted_i", "predicted"
    )


def early_stopping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve and best epoch of one steep-sigmoid network."""
    data = TrainingData(read_table(spark, data_dir, "train_counts"), CLASSES)
    return train.trace_training(
        data, RECIPES["steep_18_12_12"], Folder.for_run(spark, "history")
    )


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout probabilities from a forest, an SVM, a softmax layer and their blend."""
    data = TrainingData(read_table(spark, data_dir, "train_counts"), CLASSES)
    recipes = {
        "forest": RECIPES["forest"],
        "svm": RECIPES["svm_tfidf"],
        "softmax": RECIPES["softmax"],
    }
    return train.compare_on_holdout(data, recipes, Folder.for_run(spark, "holdout"))


def dropout_ensemble_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summed probabilities of twenty deep dropout networks."""
    data = TrainingData.from_tables(spark, data_dir)
    summed_df = train_ensemble(
        data, dropout_network_recipe(), Folder.for_run(spark, "dropout-ensemble")
    )
    return summed_df.drop("n_members")


def retrain_compare_and_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every recipe and the ensemble, compare them, and return the final blend."""
    return retrain(
        TrainingData.from_tables(spark, data_dir), Folder.for_run(spark, "retrain")
    )


def _load_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    classes = template_classes(read_table(spark, data_dir, "submission_template"))
    return TrainingData(read_table(spark, data_dir, "train_counts"), classes)


def _classifier_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Train the named recipe and return its scores for the training items and template ids."""
    data = TrainingData.from_tables(spark, data_dir)
    scores = train.train_models(
        data, {name: RECIPES[name]}, Folder.for_run(spark, "models")
    )[name]
    return align_test_split_to_template(scores, data.template).select(
        "split", "id", *score_columns(scores)
    )


def _network_scores(
    spark: SparkSession, data_dir: str, presets: Sequence[str], family: str = ""
) -> DataFrame:
    """Train each preset and return its scores for the training and test items."""
    data = TrainingData.from_tables(spark, data_dir)
    recipes = {preset: RECIPES[family + preset] for preset in presets}
    scores_by_preset = train.train_models(
        data, recipes, Folder.for_run(spark, "models")
    )
    return union_all(
        df.selectExpr(
            f"'{preset}' AS preset", "split", "id", "held_out", *score_columns(df)
        )
        for preset, df in scores_by_preset.items()
    )
