"""Training passes that all-reduce across shards using Spark's barrier execution mode.

All tasks in a barrier stage must run concurrently and fail together, which does not scale to a
whole large table. Shards are therefore split into bounded-size shard groups (the ``team`` column).
Each group's pass is one barrier job, groups run concurrently as task slots allow, and an executor
failure affects only the groups that had a task on it. When there are fewer slots than shards, each
task processes multiple shards.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast, TaskContext
from pyspark.errors import PySparkException

from scoreloom.ml.exchange import Exchange
from scoreloom.ml.shards import (
    SUM_SCHEMA,
    Shard,
    Shards,
    PartialSums,
    tree_sum,
    sum_row,
    unpack_shard,
)
from scoreloom.runtime import run_concurrently, is_local_mode, get_task_slots
from scoreloom.sources.folders import Folder
from scoreloom.sources.task_files import to_arrow_uri

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 4
_BLOCK_SCHEMA = "shard INT, place BIGINT, block BINARY"

# Sums an int64 vector across all tasks in a shard group. Integer addition is order-independent,
# so the result does not depend on how shards are assigned to tasks.
AllReduce = Callable[[np.ndarray], np.ndarray]
# Processes the shards assigned to one task and returns the partial sums for each.
ShardGroupTask = Callable[[Sequence[Shard], Any, AllReduce], Iterable[PartialSums]]


@dataclass(frozen=True)
class ShardGroups:
    """Shards partitioned by group so each job reads only its own. Created by ``in_teams``."""

    folder: Folder
    n_shards: int
    team_shards: int

    def sum(self, task: ShardGroupTask, model: Any) -> list[np.ndarray]:
        """Like ``Shards.sum``, for a task that all-reduces within its shard group as it runs."""
        spark = self.folder.spark
        group_ids = [
            int(name[5:]) for name in self.folder.names() if name.startswith("team=")
        ]
        model_bc = spark.sparkContext.broadcast(model)
        try:
            with Folder.scratch(spark, "team-pass") as tmp_dir:
                jobs = [
                    partial(self._run, group_id, task, model_bc, tmp_dir)
                    for group_id in group_ids
                ]
                paths = run_concurrently(
                    spark, jobs, get_task_slots(spark) // self._n_tasks(0) + 1
                )
                return tree_sum(
                    spark.read.schema(SUM_SCHEMA).parquet(*paths), self.n_shards
                )
        finally:
            model_bc.destroy()

    def _run(
        self, group_id: int, task: ShardGroupTask, model: Broadcast, tmp_dir: Folder
    ) -> str:
        """Compute and write the partial sums for one shard group, and return the output path.

        Spark does not retry a barrier stage that writes output, so retries are handled here. Each
        attempt uses its own directory and is sized for the task slots still available.
        """
        blocks = (self.folder / f"team={group_id}").read_table(_BLOCK_SCHEMA)
        for attempt in count(1):
            attempt_dir = tmp_dir / f"{group_id}-{attempt}"
            n_tasks = self._n_tasks(group_id)
            map_fn = partial(
                _run_group_task, task, model, (attempt_dir / "exchange").uri, n_tasks
            )
            partitioned_df = blocks.repartitionById(n_tasks, blocks.shard % n_tasks)
            sums_df = partitioned_df.mapInArrow(map_fn, SUM_SCHEMA, barrier=n_tasks > 1)
            try:
                sums_df.write.parquet((attempt_dir / "terms").path, compression="none")
                return (attempt_dir / "terms").path
            except (Py4JJavaError, PySparkException) as error:
                if attempt == MAX_ATTEMPTS or "barrier" not in str(error).lower():
                    raise
                log.warning(
                    "team %d lost a task in attempt %d, and starts again",
                    group_id,
                    attempt,
                )

    def _n_tasks(self, group_id: int) -> int:
        """Return a group's task count, or 1 if barrier mode or folder access is unavailable."""
        spark = self.folder.spark
        dynamic_allocation = (
            spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
        )
        if dynamic_allocation or to_arrow_uri(self.folder.uri) is None:
            return 1
        # A job that requires every slot in the cluster would hang indefinitely if one were lost.
        max_tasks = get_task_slots(spark) // (1 if is_local_mode(spark) else 2)
        return max(
            1,
            min(
                max_tasks, self.team_shards, self.n_shards - group_id * self.team_shards
            ),
        )


@contextmanager
def in_teams(shards: Shards, team_shards: int) -> Iterator[ShardGroups]:
    """Split shards into groups of at most ``team_shards`` for the duration of a ``with`` block."""
    blocks = shards.blocks.selectExpr(
        "spark_partition_id() AS shard",
        "monotonically_increasing_id() AS place",
        "block",
    )
    with Folder.scratch(blocks.sparkSession, "teams") as folder:
        folder.write_table(
            blocks.selectExpr("*", f"shard DIV {team_shards:d} AS team"), "team"
        )
        yield ShardGroups(folder, shards.n_shards, team_shards)


def _run_group_task(
    task: ShardGroupTask,
    model: Broadcast,
    uri: str,
    n_tasks: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run ``task`` on one partition. Empty partitions must still take part in every all-reduce."""
    shards = _assemble_shards(batches)
    rank = TaskContext.get().partitionId()
    all_reduce = Exchange(uri, rank, n_tasks).add if n_tasks > 1 else np.asarray
    for shard, sums in zip(
        shards, list(task(shards, model.value, all_reduce)), strict=True
    ):
        yield sum_row(shard.number, sums)


def _assemble_shards(batches: Iterable[pa.RecordBatch]) -> list[Shard]:
    by_shard = defaultdict(dict)
    for batch in batches:
        for shard_id, position, block in zip(*batch.columns):
            by_shard[shard_id.as_py()][position.as_py()] = block
    return [
        unpack_shard(shard_id, map(blocks.get, sorted(blocks)))
        for shard_id, blocks in by_shard.items()
    ]
