"""Session-level helpers: shared storage, caching, bounded collection and concurrent jobs."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# With 100 features, this many cached rows take about 200 MB.
CACHED_ITEMS_PER_CORE = 250_000
# Maximum number of model, blend or member names that a single job handles.
MAX_NAMES = 100_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_task_slots(spark: SparkSession) -> int:
    """Return the current number of task slots, which can differ from the default parallelism."""
    sc = spark.sparkContext._jsc.sc()
    return sc.maxNumConcurrentTasks(
        sc.resourceProfileManager().defaultResourceProfile()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scoreloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame, only_if: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed.

    A DataFrame that the caller has already cached stays cached on exit.
    """
    if rows.is_cached or not only_if:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def fits_in_cache(*dfs: DataFrame) -> bool:
    """Estimate whether these count tables would fit in executor memory.

    Cached arrays are tens of times the size of their Parquet files. If they do not fit,
    re-reading the files is cheaper than spilling to the executors' disks.
    """
    n_rows = union_all(df.select() for df in dfs).count()
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return n_rows <= CACHED_ITEMS_PER_CORE * cores


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    A large table already has enough input splits and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, "id")
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_NAMES
) -> list[Row]:
    """Collect up to ``limit`` rows, raising an error instead of truncating if there are more."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"more than {limit:,} {description}; run them in smaller groups"
        )
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results via Arrow, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fingerprint(*dfs: DataFrame) -> str:
    """Return a short checksum of all rows, independent of row order and partitioning."""
    hashes = union_all(df.selectExpr("xxhash64(*) AS hash") for df in dfs)
    n_rows, digest = hashes.selectExpr(
        "count(*)", "sum(CAST(hash AS DECIMAL(28)))"
    ).first()
    return f"{n_rows} rows, hash {digest}"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 4
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
