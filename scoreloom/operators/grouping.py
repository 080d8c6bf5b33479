"""Aggregation by high-cardinality keys, such as model and id.

Before a shuffle, Spark partially aggregates each input split in a hash table. With nearly unique
keys this saves almost nothing, while the hash table grows to many times the size of the split and
spills. Large tables are therefore shuffled unaggregated, into partitions with a bounded row count.
Only hot keys are still pre-aggregated, so that their duplicates do not overload a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import checkpoint_to_shared_dir

# With nine classes, a task that aggregates this many score rows uses about 300 MB.
TASK_ROWS = 500_000
# A key is hot if it would fill this fraction of a task. The sampling rate is chosen so that such a
# key appears about ``_FREQUENT_HITS`` times in the sample.
_FREQUENT_SHARE = 0.1
_FREQUENT_HITS = 50


def aggregate_high_cardinality(
    rows: DataFrame,
    by: Sequence[str],
    expressions: Mapping[str, str],
    dealt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``sql.aggregate`` with task memory independent of the table and input split sizes.

    The rows are counted eagerly. Large tables are also sampled for hot keys, which only affects how
    a key is processed, not the result. ``dealt_by`` is the subset of grouping keys to partition by,
    so that a downstream join or aggregation can reuse the partitioning.
    """
    if rows.isStreaming or (n_rows := rows.count()) <= TASK_ROWS:
        return sql.aggregate(rows, by, expressions)
    keep_partitioning, dealt_by, n_tasks = (
        bool(dealt_by),
        dealt_by or by,
        required_task_count(rows, n_rows),
    )
    key_hash = f"xxhash64({', '.join(map(sql.identifier, dealt_by))}) AS key_hash"

    def repartition_and_aggregate(df: DataFrame) -> DataFrame:
        return sql.aggregate(df.repartition(n_tasks, *dealt_by), by, expressions)

    sample_fraction = min(_FREQUENT_HITS / (_FREQUENT_SHARE * TASK_ROWS), 1.0)
    sample = rows.select(*dealt_by).sample(sample_fraction, seed=0).selectExpr(key_hash)
    key_counts = sql.aggregate(sample, ["key_hash"], {"n_hits": "count(*)"})
    hot_keys = checkpoint_to_shared_dir(
        key_counts.filter(f"n_hits >= {_FREQUENT_HITS}").drop("n_hits")
    )
    if hot_keys.isEmpty():
        return repartition_and_aggregate(rows)
    hashed = rows.selectExpr("*", key_hash)
    hot_rows, other_rows = (
        lookup_join(hashed, hot_keys, ["key_hash"], how) for how in ("semi", "anti")
    )
    aggregated = repartition_and_aggregate(other_rows).unionByName(
        sql.aggregate(hot_rows, by, expressions)
    )
    return (
        aggregated.repartition(n_tasks, *dealt_by) if keep_partitioning else aggregated
    )


def required_task_count(rows: DataFrame, n_rows: int) -> int:
    """Return the smallest multiple of the core count that gives at most ``TASK_ROWS`` per task."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(n_rows / (cores * TASK_ROWS))
