"""Queries that ingest input files and maintain stored tables."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.jobs import ingest, refresh
from scoreloom.schema import score_columns
from scoreloom.sources.count_files import audit_count_files
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_table, table_path


def count_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues in each input count file without loading it."""
    return audit_count_files(read_table(spark, data_dir, "count_csv_lines"))


def load_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input count files into typed tables and return the accepted rows."""
    lines = read_table(spark, data_dir, "count_csv_lines")
    loaded = ingest.load_counts(lines, Folder.for_run(spark, "counts"))
    return loaded.labelled.unionByName(loaded.unlabelled, allowMissingColumns=True)


def refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the labelled input files into the training table and prepare it for training."""
    lines = read_table(spark, data_dir, "count_csv_lines")
    existing = read_table(spark, data_dir, "train_counts")
    output_dir = Folder.for_run(spark, "refreshed")
    return refresh.refresh_training_table(
        lines, existing, output_dir, target="target", encoded="class_code"
    )


def load_score_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input score files into one table and return the accepted rows."""
    lines = read_table(spark, data_dir, "score_csv_lines")
    return ingest.load_scores(lines, Folder.for_run(spark, "scores")).scores


def upsert_score_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the test scores into a keyed table, batch by batch, and read the table back."""
    output_dir = Folder.for_run(spark, "score-store")
    stored_scores = ingest.backfill_scores(
        table_path(data_dir, "test_scores"), output_dir
    )
    return stored_scores.select(
        "model", "id", "written_at", *score_columns(stored_scores)
    )
