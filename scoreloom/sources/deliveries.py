"""Incremental ingestion of a stored table, for example to backfill a stream or a keyed table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.runtime import fingerprint
from scoreloom.sources.folders import Folder

DEFAULT_N_DELIVERIES = 3
MAX_FILES_PER_BATCH = 10_000
_FILES_PER_DELIVERY = 4


def stream_folder(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a folder, inferring the schema from the existing files.

    ``maxFileAge`` is raised because, by default, Spark silently skips files more than a week
    older than the newest one.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def stream_table(
    path: str, staging: Folder, n_batches: int = DEFAULT_N_DELIVERIES
) -> DataFrame:
    """Stream a Parquet table in at least ``n_batches`` micro-batches, if it has that many rows."""
    path, df = _ensure_min_files(path, staging, n_batches)
    n_files = len(df.inputFiles())
    # Rounding up avoids a nearly empty final batch, but can yield too few batches with few files.
    batch_size = (
        math.ceil(n_files / n_batches)
        if n_files >= n_batches**2
        else n_files // n_batches
    )
    return stream_folder(
        staging.spark, path, min(max(batch_size, 1), MAX_FILES_PER_BATCH)
    )


def split_into_deliveries(
    path: str, staging: Folder, n_deliveries: int = DEFAULT_N_DELIVERIES
) -> dict[str, DataFrame]:
    """Split a Parquet table into file groups, keyed by a digest that changes when a file does."""
    path, df = _ensure_min_files(path, staging, n_deliveries)
    reader = staging.spark.read.schema(df.schema).option("basePath", path)
    files = sorted(df.inputFiles())
    groups = [files[offset::n_deliveries] for offset in range(n_deliveries)]
    return {
        _file_digest(staging.spark, group): reader.parquet(*group) for group in groups
    }


def _file_digest(spark: SparkSession, files: Sequence[str]) -> str:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    listing = spark.read.format("binaryFile").load(list(files))
    return fingerprint(listing.select("path", "length", "modificationTime"))


def _ensure_min_files(
    path: str, staging: Folder, n_splits: int
) -> tuple[str, DataFrame]:
    """Read a table in place or, if it has too few files, split it once into a staging copy."""
    df = staging.spark.read.parquet(path)
    if len(df.inputFiles()) > n_splits:
        return path, df
    source_digest = _file_digest(staging.spark, df.inputFiles())
    if not staging.is_finished(source_digest):
        rows_per_file = df.count() // (n_splits * _FILES_PER_DELIVERY) + 1
        with staging.publish(source_digest) as version:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                (version / "rows").path
            )
    staged_dir = staging.current() / "rows"
    return staged_dir.path, staged_dir.read_table(df.schema)
