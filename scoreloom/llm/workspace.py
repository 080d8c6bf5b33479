"""Temporary job state: intermediate tables on shared storage and per-worker caches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from scoreloom.sources.folders import Folder

T = TypeVar("T")
Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession, job: str) -> Iterator[Materializer]:
    """Yield a function that writes a table below ``spark.checkpoint.dir`` and reads it back.

    Once a table is written nothing needs the shuffle files behind it, so Spark is told to free
    them at once. The tables go when the block ends; checkpoint whatever has to outlast it.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with Folder.scratch(spark, job) as folder:
            table_ids = count()
            yield lambda df: (folder / f"table-{next(table_ids)}").write_table(df)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def cache_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Return a getter, for use in tasks, for the first copy of ``value`` on each Python worker.

    Later tasks on that worker reuse anything the copy has cached. Results must not depend on this.
    """
    cache = spark.sparkContext.broadcast({})
    return lambda: cache.value.setdefault("value", value)
