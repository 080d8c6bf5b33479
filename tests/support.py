"""Shared test helpers: sample data paths, DataFrame builders, and table assertions."""

import csv
import os
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans.catalog import QUERIES
from scoreloom.runtime import create_local_df
from scoreloom.schema import class_names, numbered_columns, score_columns
from scoreloom.sources.folders import Folder

NAN, INF = float("nan"), float("inf")
THREE_CLASSES = class_names(3)
TABLES = (
    "train_counts",
    "test_counts",
    "submission_template",
    "train_scores",
    "test_scores",
    "ordinal_scores",
    "count_csv_lines",
    "score_csv_lines",
    "blend_members",
    "network_layers",
)


def sample_dir(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2024, 3, 10) + timedelta(hours=hour)


def score_table(
    spark: SparkSession, rows: Sequence[tuple], key_schema: str = "id BIGINT"
) -> DataFrame:
    """Build a scores DataFrame from (*keys, scores) tuples."""
    columns = [f"{name} DOUBLE" for name in numbered_columns("class", len(rows[0][-1]))]
    flat_rows = [(*row[:-1], *row[-1]) for row in rows]
    return create_local_df(spark, flat_rows, ", ".join([key_schema, *columns]))


def model_scores(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return score_table(spark, rows, "model STRING, id BIGINT")


def score_history(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a score history DataFrame from (model, id, hour written, scores) tuples."""
    timestamped_rows = [
        (model, item_id, timestamp_at_hour(hour), scores)
        for model, item_id, hour, scores in rows
    ]
    return score_table(
        spark, timestamped_rows, "model STRING, id BIGINT, written_at TIMESTAMP_NTZ"
    )


def count_table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a counts DataFrame from (id, counts) or labelled (id, counts, target) tuples."""
    columns = [
        "id BIGINT",
        *[f"{name} BIGINT" for name in numbered_columns("feat", len(rows[0][1]))],
    ]
    columns += ["target STRING"] * (len(rows[0]) == 3)
    flat_rows = [(item_id, *counts, *target) for item_id, counts, *target in rows]
    return create_local_df(spark, flat_rows, ", ".join(columns))


def label_table(spark: SparkSession, targets: dict[int, str | None]) -> DataFrame:
    return create_local_df(spark, targets.items(), "id BIGINT, target STRING")


def collect_scores_by(df: DataFrame, *keys: str) -> dict:
    """Collect a mapping from each key to its list of scores, asserting that keys are unique."""
    columns, rows = score_columns(df), df.collect()
    scores_by_key = {
        itemgetter(*keys)(row): [row[name] for name in columns] for row in rows
    }
    assert len(scores_by_key) == len(rows), "keys repeat"
    return scores_by_key


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def reference_normalize(scores, epsilon: float = 1e-15) -> np.ndarray:
    clamped = np.clip(scores, epsilon, 1 - epsilon)
    return clamped / clamped.sum(axis=-1, keepdims=True)


def reference_product_blend(*member_scores) -> np.ndarray:
    log_product = np.log(reference_normalize(np.array(member_scores))).sum(axis=0)
    return reference_normalize(
        np.exp(log_product - log_product.max(axis=-1, keepdims=True))
    )


def reference_tfidf(counts: np.ndarray, train_counts: np.ndarray) -> np.ndarray:
    weighted = counts * (
        np.log((1 + len(train_counts)) / (1 + (train_counts > 0).sum(axis=0))) + 1
    )
    norms = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(norms > 0, norms, 1)


def item_table(
    spark: SparkSession, features: np.ndarray, class_codes: Sequence[int] = ()
) -> DataFrame:
    """Build a features DataFrame with sequential IDs from 0. Class codes default to 0."""
    class_codes = list(class_codes) or [0] * len(features)
    rows = zip(range(len(features)), np.asarray(features, float), class_codes)
    return create_local_df(spark, rows, "id BIGINT, features ARRAY<DOUBLE>, code INT")


def feature_matrix(items_df: DataFrame) -> np.ndarray:
    return np.array(
        [
            features
            for _, features in sorted(items_df.select("id", "features").collect())
        ]
    )


def score_matrix(scores_df: DataFrame) -> np.ndarray:
    return np.array(
        [row for _, row in sorted(collect_scores_by(scores_df, "id").items())]
    )


def read_csv_folder(folder: Folder) -> tuple[list[str], list[list[str]]]:
    """Read a folder of CSV files without Spark and return the shared header and sorted rows."""
    headers, rows = set(), []
    for path in Path(folder.path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return list(header), sorted(rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_queries(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Return a future with each query's Arrow result or error. Concurrent runs are faster on small tables."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _assert_same_values(actual: pa.Array, expected: pa.Array, column: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {column}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), column
        _assert_same_values(actual.flatten(), expected.flatten(), column)
        return
    assert (
        actual.type == expected.type
    ), f"{column} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-9,
            atol=1e-12,
            err_msg=column,
        )
    else:
        assert actual.equals(expected), f"values differ in {column}"
