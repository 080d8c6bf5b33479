"""Readers for typed tables stored as Parquet or well-formed CSV.

A path ending in ``.parquet`` is read as Parquet; any other path is read as a CSV file or a folder
of CSV files. These CSV readers fail fast on the first malformed line. For input that may be
corrupt, use ``count_files`` and ``score_files``, which quarantine malformed lines instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(table_path(folder, name))


def is_parquet(path: str) -> bool:
    """Return whether the path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_counts(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    """Read a count table: the id column, the count columns, then the target if ``labelled``."""
    if is_parquet(path):
        return spark.read.parquet(path)
    header = _header(spark, path)
    feature_names = header[1:-1] if labelled else header[1:]
    column_types = {"id": LongType(), **dict.fromkeys(feature_names, LongType())}
    if labelled:
        column_types["target"] = StringType()
    return _read_csv(spark, path, header, column_types)


def read_labelled(spark: SparkSession, path: str, target: str | int = -1) -> DataFrame:
    """Read a labelled count table, preserving the name and position of the ``target`` column."""
    if is_parquet(path):
        return spark.read.parquet(path)
    header = _header(spark, path)
    label_col = header[target] if isinstance(target, int) else target
    if label_col not in header[1:]:
        raise ValueError(f"{path} has no column {label_col!r} after its id")
    column_types = {
        "id": LongType(),
        **dict.fromkeys(header[1:], LongType()),
        label_col: StringType(),
    }
    return _read_csv(spark, path, header, column_types)


def read_template(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission template: the id column, then one column named after each class."""
    if is_parquet(path):
        return spark.read.parquet(path)
    header = _header(spark, path)
    column_types = {"id": LongType(), **dict.fromkeys(header[1:], DoubleType())}
    return _read_csv(spark, path, header, column_types)


def _header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.csv(path, header=True).columns


def _read_csv(
    spark: SparkSession, path: str, header: list[str], column_types: dict[str, DataType]
) -> DataFrame:
    """Read CSV files with an explicit schema, validating each file's header against it.

    Without ``enforceSchema=False``, a file with reordered columns would be read by position.
    """
    schema = StructType(
        [StructField(*field) for field in zip(header, column_types.values())]
    )
    df = spark.read.csv(
        path, schema, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    return df.toDF(*column_types)
