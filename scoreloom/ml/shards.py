"""Cached training data shards and aggregations over them, used by every iterative fit.

Each training pass broadcasts the model, processes each shard with NumPy, and sums the partial
results. Shard assignment depends only on the ids and a ``ShardLayout``, and results are summed in
shard order. A shard lost to an executor failure is therefore recomputed identically, and a fit on
the same features is bitwise reproducible on any number of cores.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.matrices import (
    RowFunction,
    pack_rows,
    tile_slices,
    to_column,
    to_matrix,
    to_vector,
    unpack_rows,
)
from scoreloom.runtime import persisted

# A task loads its shard as a single matrix; this limit caps it at 200 MB.
MAX_SHARD_VALUES = 25_000_000
# Maximum number of shards a task processes at once, provided they fit in the same memory limit.
MAX_STACKED_SHARDS = 10
# Maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 32
SUM_SCHEMA = "slot BIGINT, terms BINARY"
_TILE_ROWS = 256


@dataclass(frozen=True)
class ShardLayout:
    """Shard sizing: one shard per ``shard_rows`` rows, with a minimum of ``min_shards``."""

    shard_rows: int = 50_000
    min_shards: int = 2

    def n_shards(self, n_rows: int, n_features: int) -> int:
        max_rows = min(self.shard_rows, MAX_SHARD_VALUES // n_features)
        return max(self.min_shards, math.ceil(n_rows / max_rows))


class Shard(NamedTuple):
    """One partition of training data. ``groups`` holds each row's fold or holdout flag."""

    number: int
    features: np.ndarray
    codes: np.ndarray
    groups: np.ndarray


PartialSums = Sequence[np.ndarray | float]
ShardTask = Callable[[Shard, Any], PartialSums]
# Processes multiple shards and returns the partial sums for each.
StackedShardTask = Callable[[Sequence[Shard], Any], Iterable[PartialSums]]


@dataclass(frozen=True)
class Shards:
    """Cached blocks of serialized rows, one partition per shard. Created by ``sharded``."""

    blocks: DataFrame
    n_shards: int
    n_rows: int

    def sum(self, task: ShardTask, model: Any) -> list[np.ndarray]:
        """Run ``task(shard, model)`` on every shard and sum the results element-wise.

        The model is broadcast and the sum is collected to the driver. Their sizes depend on the
        learner's settings, never on the row count.
        """
        return self._sum(self.blocks, partial(_run, task), model)

    def sum_abreast(self, task: StackedShardTask, model: Any) -> list[np.ndarray]:
        """Like ``sum``, but coalesce shards into fewer tasks when they outnumber the cores."""
        n_cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * math.ceil(self.n_shards / (n_cores * MAX_STACKED_SHARDS))
        blocks = self.blocks.selectExpr("spark_partition_id() AS shard", "block")
        coalesced_df = blocks.coalesce(n_tasks) if n_tasks < self.n_shards else blocks
        return self._sum(coalesced_df, partial(_run_stacked_shards, task), model)

    def _sum(self, blocks: DataFrame, map_fn: Callable, model: Any) -> list[np.ndarray]:
        model_bc = blocks.sparkSession.sparkContext.broadcast(model)
        try:
            return tree_sum(
                blocks.mapInArrow(partial(map_fn, model_bc), SUM_SCHEMA), self.n_shards
            )
        finally:
            model_bc.destroy()


@contextmanager
def sharded(
    items: DataFrame,
    n_features: int,
    group: str = "0",
    dtype: type = np.float64,
    layout: ShardLayout = ShardLayout(),
    n_rows: int | None = None,
    prepare: RowFunction | None = None,
) -> Iterator[Shards]:
    """Hash-partition ``items`` by id into shards, cached for the duration of a ``with`` block.

    Hashing mixes the classes, which tend to be clustered in the input. ``group`` is the SQL
    expression that populates ``Shard.groups``. Pass ``n_rows`` to avoid evaluating ``items`` just
    to count them. ``prepare`` transforms the features before the shuffle.
    """
    n_rows = items.count() if n_rows is None else n_rows
    n_shards = layout.n_shards(n_rows, n_features)
    df = items.selectExpr("id", "code", f"int({group}) AS group", "features")
    read = to_matrix
    # Downcasting before the shuffle halves the bytes that are shuffled and sorted.
    if prepare:
        schema = df.drop("features").schema.add("features", "binary")
        df = df.mapInArrow(partial(_prepare_rows, prepare, dtype), schema)
        read = partial(unpack_rows, dtype=dtype)
    elif dtype == np.float32:
        df = sql.with_exprs(df, {"features": "CAST(features AS ARRAY<FLOAT>)"})
    blocks = (
        df.repartition(n_shards, "id")
        .sortWithinPartitions("id")
        .mapInArrow(partial(_pack_blocks, read, dtype), "block BINARY")
    )
    with persisted(blocks):
        yield Shards(blocks, n_shards, n_rows)


def unpack_shard(shard_id: int, blocks: Iterable[pa.BinaryScalar]) -> Shard:
    """Deserialize blocks from ``Shards.blocks`` and concatenate them, in order, into a shard."""
    widths, *chunks = zip(*[pickle.loads(block.as_buffer()) for block in blocks])
    bitmap, values, codes, groups = map(np.concatenate, chunks)
    features, n_cells = values, len(codes) * widths[0]
    if len(values) < n_cells:
        is_stored = np.unpackbits(bitmap, axis=1, count=widths[0]).view(bool)
        features = np.zeros(n_cells, values.dtype)
        features[np.flatnonzero(is_stored)] = values
    return Shard(shard_id, features.reshape(len(codes), -1), codes, groups)


def sum_row(slot: int, terms: PartialSums) -> pa.RecordBatch:
    """Serialize the partial sums of shard ``slot`` as a single ``SUM_SCHEMA`` row."""
    columns = [
        to_column(np.array([slot], np.int64)),
        to_column(pickle.dumps(list(terms))),
    ]
    return pa.record_batch(columns, ["slot", "terms"])


def tree_sum(sums: DataFrame, n_sums: int) -> list[np.ndarray]:
    """Tree-reduce ``SUM_SCHEMA`` rows in slot order, collecting once at most ``FAN_IN`` remain."""
    while n_sums > FAN_IN:
        branches = sums.selectExpr("*", f"slot DIV {FAN_IN} AS branch").groupBy(
            "branch"
        )
        sums = branches.applyInArrow(_sum_branch, SUM_SCHEMA)
        n_sums = -(-n_sums // FAN_IN)
    return _sum_partials(sums.toArrow())


def _prepare_rows(
    prepare: RowFunction, dtype: type, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = to_matrix(batch["features"])
        chunks = [
            prepare(matrix[tile]).astype(dtype)
            for tile in tile_slices(len(matrix), _TILE_ROWS)
        ]
        packed = pack_rows(np.concatenate(chunks))
        yield batch.drop_columns("features").append_column("features", packed)


def _pack_blocks(
    read: Callable[[pa.Array], np.ndarray],
    dtype: type,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as a binary block to avoid per-value conversion on every pass.

    Most counts are zero, so features are stored sparsely with a bitmap, at one bit per zero.
    """
    for batch in batches:
        features = read(batch["features"]).astype(dtype, copy=False)
        is_stored = (features != 0) | np.signbit(features)
        values = features.ravel().compress(is_stored.ravel())
        sparse = features.shape[1], np.packbits(is_stored, axis=1), values
        block = pickle.dumps(
            (*sparse, to_vector(batch["code"]), to_vector(batch["group"]))
        )
        yield pa.record_batch([to_column(block)], ["block"])


def _run(
    task: ShardTask, model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if blocks := [block for batch in batches for block in batch["block"]]:
        shard_id = TaskContext.get().partitionId()
        yield sum_row(shard_id, task(unpack_shard(shard_id, blocks), model.value))


def _run_stacked_shards(
    task: StackedShardTask, model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["block"])
    )
    by_shard = groupby(rows, itemgetter(0))
    shards = (
        unpack_shard(shard_id, map(itemgetter(1), group))
        for shard_id, group in by_shard
    )
    for first_shard in shards:
        capacity = min(
            8 * MAX_SHARD_VALUES // first_shard.features.nbytes, MAX_STACKED_SHARDS
        )
        stack = [first_shard]
        stack += islice(shards, max(capacity - 1, 0))
        yield from map(
            sum_row, [shard.number for shard in stack], task(stack, model.value)
        )


def _sum_branch(sums: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        [sum_row(sums["branch"][0].as_py(), _sum_partials(sums))]
    )


def _sum_partials(sums: pa.Table) -> list[np.ndarray]:
    sorted_terms = (sums["terms"][int(i)] for i in np.argsort(sums["slot"].to_pylist()))
    totals = pickle.loads(next(sorted_terms).as_buffer())
    for terms in sorted_terms:
        totals = [
            total + term for total, term in zip(totals, pickle.loads(terms.as_buffer()))
        ]
    return totals
