"""Submissions: CSV data with the header ``id,<class>,<class>,...`` and one row per item.

A submission is a folder of part files, each with the header, so it can be written in parallel.
``export_submission`` merges a small submission into a single file for sharing.
"""

import hashlib
import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from scoreloom.functions import sql
from scoreloom.operators.joins import join_literal_rows
from scoreloom.operators.profiles import class_totals
from scoreloom.runtime import create_local_df
from scoreloom.schema import numbered_columns, score_columns
from scoreloom.sources.folders import Folder

MAX_EXPORT_BYTES = 1024**3
# Part files with at least this many rows are not worth compacting.
PART_ROWS = 5_000
_INDEX_FILE = "_names.json"


def write_csv(
    rows: DataFrame, folder: Folder, *partition_by: str, header: bool = True
) -> None:
    """Write standard CSV. Numbers round-trip exactly and surrounding whitespace is preserved."""
    rows.write.partitionBy(*partition_by).csv(
        folder.path,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_submission(
    scores: DataFrame, folder: Folder, classes: Sequence[str]
) -> DataFrame:
    """Write the scores unchanged as one submission and return its ``class_totals``.

    The totals are collected as observed metrics during the write. This avoids a second pass and
    ensures they match the written data even if the scores are non-deterministic.
    """
    observation = Observation()
    columns = score_columns(scores)
    agg_exprs = [
        count("*").alias("n_rows"),
        *(F.sum(name).alias(name) for name in columns),
    ]
    df = scores.select("id", *columns).observe(observation, *agg_exprs)
    write_csv(
        df.selectExpr("id", *_alias_score_columns(df, classes)).sortWithinPartitions(
            "id"
        ),
        folder,
    )
    metrics = observation.get
    totals = [
        (label, metrics["n_rows"], metrics[name])
        for label, name in zip(classes, columns)
    ]
    return create_local_df(
        folder.spark, totals, "label STRING, n_rows BIGINT, total DOUBLE"
    )


def read_submission(folder: Folder, classes: Sequence[str]) -> DataFrame:
    """Read the output of ``write_submission`` as a score table."""
    return _read_submission_csv(folder, classes).toDF(
        "id", *numbered_columns("class", len(classes))
    )


def export_submission(source: Folder, target: Folder) -> None:
    """Copy a small submission to a folder with a single CSV file, sorted by id."""
    if (size := source.size()) > MAX_EXPORT_BYTES:
        raise ValueError(
            f"{source.path} holds {size:,} bytes, too many for a single file"
        )
    df = source.spark.read.csv(source.path, header=True, escape='"', mode="FAILFAST")
    write_csv(df.repartition(1).sortWithinPartitions(expr("bigint(id)")), target)


def write_submissions(
    scores: DataFrame,
    by: str,
    names: Sequence[str],
    folder: Folder,
    classes: Sequence[str],
    rebalance: bool = True,
) -> DataFrame:
    """Write one submission for each of ``names`` in the column ``by``, in a single pass.

    Each is written to ``name=<safe_folder_name(name)>``; an index file records the original names.
    Rows are repartitioned so that each task writes few files, with each name salted into enough
    buckets to use all cores. The rebalance hint further splits the buckets of a skewed name. If
    ``rebalance`` is false there is no shuffle, and each task writes one file per name it holds.

    Returns the ``class_totals`` of the names that have rows. A single submission is written without
    a shuffle and totalled during the write; totals for multiple submissions are computed lazily.
    """
    subfolders = {name: safe_folder_name(name) for name in names}
    filtered_df = scores.filter(sql.is_in(by, names))
    if len(subfolders) == 1:
        totals = write_submission(
            filtered_df, folder / f"name={subfolders[names[0]]}", classes
        )
        folder.write_json(_INDEX_FILE, subfolders)
        return totals.filter("n_rows > 0").selectExpr(
            f"{sql.string(names[0])} AS {by}", "*"
        )

    n_buckets = math.ceil(
        4 * folder.spark.sparkContext.defaultParallelism / max(len(names), 1)
    )
    salted_df = join_literal_rows(
        scores, subfolders.items(), f"{by} STRING, subfolder STRING", by
    ).selectExpr(
        "subfolder AS name",
        f"pmod(xxhash64(id), {n_buckets}) AS slice",
        "id",
        *_alias_score_columns(scores, classes),
    )
    output_df = salted_df.hint("rebalance", "name", "slice") if rebalance else salted_df
    write_csv(
        output_df.drop("slice").sortWithinPartitions("name", "id"), folder, "name"
    )
    folder.write_json(_INDEX_FILE, subfolders)
    return class_totals(filtered_df, [by], classes)


def should_repartition(cached: DataFrame, n_names: int) -> bool:
    """Return whether writing one file per name and partition would produce small files.

    Triggers a count, so the input should be cached or already stored.
    """
    return cached.count() < PART_ROWS * n_names * cached.rdd.getNumPartitions()


def read_submissions(folder: Folder, by: str, classes: Sequence[str]) -> DataFrame:
    """Read the output of ``write_submissions`` as a score table, with original names in ``by``."""
    columns = ["id", *numbered_columns("class", len(classes))]
    df = _read_submission_csv(folder, classes, "name STRING").toDF(
        *columns, "subfolder"
    )
    subfolders = folder.read_json(_INDEX_FILE)
    joined_df = join_literal_rows(
        df, subfolders.items(), f"{by} STRING, subfolder STRING", "subfolder"
    )
    return joined_df.select(by, *columns)


def safe_folder_name(name: str) -> str:
    """Return a readable folder name that is valid and unique on every file system.

    Simple lower-case names are returned unchanged. Others are sanitised, truncated and given a
    hash suffix to avoid collisions.
    """
    if re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,79}", name):
        return name
    slug = re.sub(r"[^A-Za-z0-9_-]+", "_", name).strip("_")[:60] or "unnamed"
    return f"{slug}.{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def _alias_score_columns(scores: DataFrame, classes: Sequence[str]) -> list[str]:
    pairs = zip(score_columns(scores), classes, strict=True)
    return [f"{column} AS {sql.identifier(name)}" for column, name in pairs]


def _read_submission_csv(
    folder: Folder, classes: Sequence[str], *partition_cols: str
) -> DataFrame:
    columns = [
        "id BIGINT",
        *[f"{sql.identifier(name)} DOUBLE" for name in classes],
        *partition_cols,
    ]
    return folder.spark.read.csv(
        folder.path, ", ".join(columns), header=True, escape='"', mode="FAILFAST"
    )
