"""The standard tables in a data directory, each stored as ``<name>.parquet``.

- ``train_counts``, ``test_counts``: count tables, with and without ``target``
- ``submission_template``: the ids and class columns required in a submission
- ``train_scores``, ``test_scores``: multi-model score tables; the latter has ``written_at``
- ``ordinal_scores``: a regressor's ``score`` per training id
- ``count_csv_lines``, ``score_csv_lines``: raw input files as numbered lines
- ``blend_members``: the ``model`` names in each ``blend``
- ``network_layers``: saved networks, one row per layer
"""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.losses import prepare_evaluation_rows
from scoreloom.schema import CLASSES
from scoreloom.sources.tables import read_table


def read_labelled_train_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated ``train_scores`` for items of a known class, with the class index."""
    scores = read_table(spark, data_dir, "train_scores")
    return prepare_evaluation_rows(
        scores, read_table(spark, data_dir, "train_counts"), CLASSES
    )
