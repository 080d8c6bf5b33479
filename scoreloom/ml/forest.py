"""Random forests of fully grown trees, trained on all rows and stored as tables.

Such a forest is larger than its training data, so it is never loaded whole on the driver or in a
task.

1. Rows with the same features and class are deduplicated into one row with a count.
2. The trees are divided into subforests (the ``grove`` column). Each subforest shares a routing
   tree (``trunks``): top levels that partition the rows into *cells* small enough for one task
   (Gieseke and Igel, 2018). A table that fits in one task needs no routing tree.
3. A task loads all rows of one cell and fits one subtree (``crowns``) per tree of the subforest on
   a bootstrap sample. Rows are therefore shuffled once per subforest rather than once per tree.
4. For scoring, rows follow the same routing trees and are cogrouped with their cell's subtrees,
   one slice at a time.

The size of a routing tree's top tier does not grow with the table, so the top tiers of all
subforests are applied in one pass without a shuffle. Only rows in cells that are still too large
are shuffled to a further tier.

All randomness is derived from the seed and the row values, and votes are summed as integers, so
scores do not depend on partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StructField,
    StructType,
)

from scoreloom.functions import sql
from scoreloom.matrices import pack_rows, to_column, to_matrix, to_vector, unpack_rows
from scoreloom.ml.network_learner import NetworkModel
from scoreloom.ml.shards import MAX_SHARD_VALUES
from scoreloom.ml.trees import MAX_ROWS, TrainingSet, TreeParams, Tree, grow_tree
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.ranks import add_row_number
from scoreloom.runtime import (
    checkpoint_to_shared_dir,
    run_concurrently,
    create_local_df,
    union_all,
)
from scoreloom.schema import numbered_columns
from scoreloom.sources.folders import Folder

# One row per ``Tree``. ``number`` is the tier for a routing tree and the tree index for a subtree.
TREE_SCHEMA = (
    "cell BIGINT, number INT, feature ARRAY<INT>, threshold ARRAY<FLOAT>, child ARRAY<INT>,"
    " mixed ARRAY<DOUBLE>"
)
# A routing tier splits a cell into about this many, with a minimum share on each side of a split.
_FAN_OUT = 256
_MIN_SHARE = 0.2
# Target cell utilisation. The headroom keeps sampling error from overflowing many cells.
_FILL_FACTOR = 0.8
_VOTE_SCALE = 2**40
_TASKS_PER_CORE = 8
_IDS_PER_PARTITION = 2**33
_FLOAT32_FEATURES_SQL = "CAST(features AS ARRAY<FLOAT>)"


@dataclass(frozen=True)
class ForestLearner:
    """Trains a random forest in single precision, trying sqrt(n) random features per split.

    Attributes:
        max_depth: Maximum subtree depth. By default, subtrees grow until their leaves are pure.
        n_groves: Number of subforests. More give more diverse routing trees but cost more shuffles.
        cell_rows: Maximum number of distinct rows that a task trains on, and the approximate
            number that it scores.
        trunk_sample_rows: Rows sampled per cell to choose the routing splits. The sample only
            determines which task gets a row; every leaf is fitted on all rows that reach it.
    """

    n_trees: int = 300
    max_depth: int | None = None
    min_leaf_rows: int = 1
    n_groves: int = 8
    cell_rows: int = 100_000
    trunk_sample_rows: int = 20_000
    seed: int = 1

    def fit(
        self, df: DataFrame, n_features: int, n_classes: int
    ) -> ForestModel | NetworkModel:
        spark = df.sparkSession
        # Rows that differ only in class cannot be split, so they must fit in a single cell.
        cell_rows = max(
            min(self.cell_rows, MAX_SHARD_VALUES // n_features, MAX_ROWS), n_classes
        )
        shape = ForestShape(n_classes, min(self.n_groves, self.n_trees), cell_rows)
        float32_df = df.selectExpr(f"{_FLOAT32_FEATURES_SQL} AS features", "code")
        counts_df = sql.aggregate(
            float32_df, ["features", "code"], {"n_copies": "count(*)"}
        )

        routing_dfs = [create_local_df(spark, [], TREE_SCHEMA)]
        subtree_dfs = []
        n_tiers = 0
        with Folder.scratch(spark, "forest") as scratch:
            keyed_df = counts_df.selectExpr("*", "xxhash64(features) AS key")
            distinct_df = (scratch / "distinct").write_table(_pack_features(keyed_df))
            if has_top_tier := (n_rows := distinct_df.count()) > cell_rows:
                routing_dfs.append(self._grow_tops(distinct_df, n_rows, shape))
                distinct_df = (scratch / "routed").write_table(
                    _assign_top_tier_leaves(distinct_df, routing_dfs[-1])
                )
            for rows in shape.waves(distinct_df):
                tiers, subtrees_df = self._grow_groves(rows, shape)
                routing_dfs += tiers
                subtree_dfs.append(subtrees_df)
                n_tiers = max(n_tiers, has_top_tier + len(tiers))
        if not subtree_dfs:
            return NetworkModel.uniform(n_features, n_classes)
        return ForestModel(
            shape, n_tiers, union_all(routing_dfs), union_all(subtree_dfs)
        )

    def _grow_tops(self, rows: DataFrame, n_rows: int, shape: ForestShape) -> DataFrame:
        sizes = [(subforest, n_rows) for subforest in range(shape.n_groves)]
        root_cells = create_local_df(
            rows.sparkSession, sizes, "cell BIGINT, size BIGINT"
        )
        return self._grow_tier(
            _replicate_per_subforest(rows, range(shape.n_groves)), root_cells, shape, 0
        )

    def _grow_groves(
        self, rows: DataFrame, shape: ForestShape
    ) -> tuple[list, DataFrame]:
        """Add routing tiers until every cell fits in one task, then fit the subtrees."""
        tiers = []
        is_oversized = f"size > {shape.cell_rows}"
        with Folder.scratch(rows.sparkSession, "cells") as scratch:
            for tier in count(1):
                sizes = _count_rows_per_cell(rows)
                oversized_cells = sizes.filter(is_oversized)
                if not oversized_cells.count():
                    return tiers, _fit_trees_per_cell(
                        rows, sizes, partial(self._crowns, shape)
                    )
                tiers.append(self._grow_tier(rows, oversized_cells, shape, tier))
                rows = _route_to_child_cells(
                    rows, tiers[-1], shape, scratch / str(tier)
                )

    def _grow_tier(
        self, rows: DataFrame, oversized_cells: DataFrame, shape: ForestShape, tier: int
    ) -> DataFrame:
        bucket_expr = f"pmod(xxhash64({self.seed:d}L, cell, {tier}, key), size)"
        with_size_df = lookup_join(rows, oversized_cells, ["cell"])
        sample_df = with_size_df.filter(f"{bucket_expr} < {self.trunk_sample_rows:d}")
        return _fit_trees_per_cell(
            sample_df, oversized_cells, partial(self._trunk, shape, tier)
        )

    def _trunk(self, shape: ForestShape, tier: int, sample: pa.Table) -> pa.Table:
        training_set, n_copies = _build_training_set(sample, shape.n_classes)
        cell = sample["cell"][0].as_py()
        size = sample["size"][0].as_py()
        leaf_fraction = max(_FILL_FACTOR * shape.cell_rows / size, 1 / _FAN_OUT)
        params = TreeParams(
            math.isqrt(training_set.features.shape[1]),
            max_leaf_rows=leaf_fraction * len(sample),
            least_share=_MIN_SHARE,
        )
        rng = np.random.default_rng([self.seed, cell % 2**64, self.n_trees + tier])
        return _serialize_trees(
            cell, [tier], [grow_tree(training_set, np.ones_like(n_copies), params, rng)]
        )

    def _crowns(self, shape: ForestShape, rows: pa.Table) -> pa.Table:
        training_set, n_copies = _build_training_set(rows, shape.n_classes)
        cell = rows["cell"][0].as_py()
        subforest = rows["grove"][0].as_py()
        params = TreeParams(
            math.isqrt(training_set.features.shape[1]),
            self.max_depth,
            self.min_leaf_rows,
        )

        def fit_subtree(tree_index: int) -> Tree:
            rng = np.random.default_rng([self.seed, cell % 2**64, tree_index])
            bootstrap_counts = rng.poisson(n_copies)
            return grow_tree(
                training_set,
                bootstrap_counts if bootstrap_counts.any() else n_copies,
                params,
                rng,
            )

        tree_indices = range(subforest, self.n_trees, shape.n_groves)
        return _serialize_trees(
            cell, tree_indices, list(map(fit_subtree, tree_indices))
        )


@dataclass(frozen=True)
class ForestShape:
    """Forest dimensions that must match between training and scoring."""

    n_classes: int
    n_groves: int
    cell_rows: int

    def waves(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows with their ``grove`` and ``cell``, for one batch of subforests at a time.

        A batch has just enough subforests to keep all cores busy, so executor disks hold only one
        copy of a large table at a time. Batching does not affect the results.
        """
        if n_rows := rows.count():
            batch_size = math.ceil(_most_tasks(rows) * self.cell_rows / n_rows)
            for start in range(0, self.n_groves, batch_size):
                yield _replicate_per_subforest(
                    rows, range(start, min(start + batch_size, self.n_groves))
                )


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest that averages the class probabilities of the leaves each row reaches."""

    shape: ForestShape
    n_tiers: int
    trunks: DataFrame
    crowns: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the class probabilities.

        This joins the input to the forest and runs eagerly; use ``foreachBatch`` to score a stream.
        """
        spark = df.sparkSession
        class_cols = numbered_columns("class", self.shape.n_classes)
        schema = ", ".join(f"{name} BIGINT" for name in ["key", *class_cols])
        passthrough_cols = [
            sql.identifier(name) for name in df.columns if name != "features"
        ]
        keyed_df = df.selectExpr(
            "monotonically_increasing_id() AS key",
            f"{_FLOAT32_FEATURES_SQL} AS features",
            f"struct({', '.join(passthrough_cols)}) AS others",
        )
        with Folder.scratch(spark, "votes") as scratch:
            keyed_df = _pack_features(keyed_df)
            if self.n_tiers:
                keyed_df = _assign_top_tier_leaves(
                    keyed_df, self.trunks.filter("number = 0")
                )
            keyed_df = (scratch / "items").write_table(keyed_df)
            vote_dfs = [create_local_df(spark, [], schema)]
            for rows in self.shape.waves(keyed_df.drop("others")):
                vote_dfs.append(
                    self._votes(rows, schema, scratch / f"wave-{len(vote_dfs)}")
                )
            totals_df = sql.aggregate(
                union_all(vote_dfs), ["key"], {c: f"sum({c})" for c in class_cols}
            )
            probability_exprs = [
                f"{name} / {sql.total(class_cols)} AS {name}" for name in class_cols
            ]
            return checkpoint_to_shared_dir(
                keyed_df.join(totals_df, "key").selectExpr(
                    "others.*", *probability_exprs
                )
            )

    def _votes(self, rows: DataFrame, schema: str, target: Folder) -> DataFrame:
        with Folder.scratch(rows.sparkSession, "cells") as scratch:
            for tier in range(1, self.n_tiers):
                routing_trees = self.trunks.filter(f"number = {tier}")
                rows = _route_to_child_cells(
                    rows, routing_trees, self.shape, scratch / str(tier)
                )
            vote_fn = partial(_compute_votes, self.shape.n_classes)
            return target.write_table(
                _meet(rows, self.crowns, self.shape, vote_fn, schema)
            )

    def tree_sizes(self) -> DataFrame:
        """Return the number of cells and leaves per ``tree``."""
        aggregations = {
            "n_cells": "count(*)",
            "n_leaves": "sum((size(feature) + 1) DIV 2)",
        }
        return sql.aggregate(
            self.crowns.withColumnRenamed("number", "tree"), ["tree"], aggregations
        )

    def save(self, folder: Folder) -> None:
        tables = {"trunks": self.trunks, "crowns": self.crowns}
        writes = [
            partial((folder / name).write_table, df) for name, df in tables.items()
        ]
        run_concurrently(folder.spark, writes)
        folder.write_json(
            "forest.json", {"shape": asdict(self.shape), "n_tiers": self.n_tiers}
        )

    @classmethod
    def load(cls, folder: Folder) -> ForestModel:
        metadata = folder.read_json("forest.json")
        tables = (
            (folder / name).read_table(TREE_SCHEMA) for name in ("trunks", "crowns")
        )
        return cls(ForestShape(**metadata["shape"]), metadata["n_tiers"], *tables)


def _most_tasks(rows: DataFrame) -> int:
    return _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism


def _count_rows_per_cell(rows: DataFrame) -> DataFrame:
    return checkpoint_to_shared_dir(sql.aggregate(rows, ["cell"], {"size": "count(*)"}))


def _pack_features(rows: DataFrame) -> DataFrame:
    """Serialise ``features`` to bytes, as storing and shuffling arrays per subforest is slow."""
    fields = list(rows.schema)
    features_index = rows.columns.index("features")
    fields[features_index] = StructField("features", BinaryType())

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                features_index, "features", pack_rows(to_matrix(batch["features"]))
            )

    return rows.mapInArrow(pack_batches, StructType(fields))


def _unpack_features(rows: pa.Table) -> np.ndarray:
    return unpack_rows(rows["features"].combine_chunks(), np.float32)


def _assign_top_tier_leaves(rows: DataFrame, top_tier_trees: DataFrame) -> DataFrame:
    """Add a ``leaves`` array holding the top-tier leaf that the row reaches in each subforest."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routing_trees = []
        for batch in batches:
            if (serialized_trees := batch["tops"][0]).is_valid:
                routing_trees = list(
                    _deserialize_trees(
                        pa.Table.from_struct_array(serialized_trees.values).sort_by(
                            "cell"
                        )
                    )
                )
            features = np.asfortranarray(unpack_rows(batch["features"], np.float32))
            leaves = np.column_stack([tree.leaves(features) for tree in routing_trees])
            yield batch.drop_columns("tops").append_column("leaves", to_column(leaves))

    # Attach the trees to the first row of each partition so that each task receives them once.
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    trees_subquery = top_tier_trees.selectExpr("collect_list(struct(*))").scalar()
    schema = StructType([*rows.schema, StructField("leaves", ArrayType(IntegerType()))])
    return rows.withColumn("tops", when(is_first_row, trees_subquery)).mapInArrow(
        route_batches, schema
    )


def _replicate_per_subforest(rows: DataFrame, subforests: range) -> DataFrame:
    """Replicate rows per subforest, setting ``cell`` from ``leaves`` if present, else the root."""
    replicated_df = rows.selectExpr(
        "*", f"explode(sequence({subforests[0]}, {subforests[-1]})) AS grove"
    )
    is_routed = "leaves" in rows.columns
    cell_expr = (
        "xxhash64(bigint(grove), leaves[grove])" if is_routed else "bigint(grove)"
    )
    return replicated_df.selectExpr("*", f"{cell_expr} AS cell").drop("leaves")


def _fit_trees_per_cell(
    rows: DataFrame, sizes: DataFrame, fit_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``fit_fn`` to each cell, assigning cells to tasks round-robin, largest first.

    Hash partitioning a few expensive cells would cause skew and leave cores idle.
    """
    n_tasks = min(sizes.count(), _most_tasks(rows))
    ranked_cells = add_row_number(
        sizes.selectExpr("cell", "array(-size, cell) AS load"), "load", "turn"
    )
    assigned_df = lookup_join(
        rows,
        ranked_cells.selectExpr("cell", f"int(turn % {n_tasks}) AS task"),
        ["cell"],
    )
    grouped = assigned_df.repartitionById(n_tasks, "task").groupBy("task", "cell")
    return checkpoint_to_shared_dir(
        grouped.applyInArrow(lambda cell: fit_fn(cell), TREE_SCHEMA)
    )


def _route_to_child_cells(
    rows: DataFrame, trunks: DataFrame, shape: ForestShape, target: Folder
) -> DataFrame:
    """Reassign the rows of each cell that has a routing tree to the child cells at its leaves.

    Only the reassigned rows are written to ``target``; the rest pass through unchanged.
    """
    matched_df, unmatched_df = (
        lookup_join(rows, trunks.select("cell"), ["cell"], how)
        for how in ("semi", "anti")
    )
    schema = StructType([*rows.schema, StructField("leaf", IntegerType())])
    routed_df = _meet(matched_df, trunks, shape, _assign_leaves, schema)
    reassigned_df = sql.with_exprs(routed_df, {"cell": "xxhash64(cell, leaf)"}).drop(
        "leaf"
    )
    return unmatched_df.unionByName(target.write_table(reassigned_df))


def _meet(
    rows: DataFrame,
    trees: DataFrame,
    shape: ForestShape,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each slice of a cell's rows with that cell's trees and apply ``function``.

    Large cells are salted into proportionally more slices, each with its own copy of the trees.
    Slices are assigned to tasks round-robin, because hash partitioning followed by size-based
    coalescing would leave cores idle.
    """
    slice_counts = _count_rows_per_cell(rows).selectExpr(
        "*", f"ceil(size / {shape.cell_rows}) AS n_slices"
    )
    slice_loads = slice_counts.selectExpr(
        "*", "explode(sequence(0L, n_slices - 1)) AS slice"
    ).selectExpr("cell", "slice", "array(-size DIV n_slices, cell, slice) AS load")
    n_tasks = max(min(slice_loads.count(), _most_tasks(rows)), 1)
    ranked_slices = add_row_number(slice_loads, "load", "turn")
    assignments = checkpoint_to_shared_dir(
        ranked_slices.selectExpr("cell", "slice", f"int(turn % {n_tasks}) AS task")
    )

    def group_by_slice(df: DataFrame, join_keys: Sequence[str]):
        assigned_df = lookup_join(df, assignments, join_keys).select(
            *df.drop("slice").columns, "slice", "task"
        )
        return assigned_df.repartitionById(n_tasks, "task").groupBy(
            "task", "cell", "slice"
        )

    salted_df = lookup_join(rows, slice_counts.drop("size"), ["cell"]).selectExpr(
        "* EXCEPT (n_slices)", "pmod(xxhash64(key), n_slices) AS slice"
    )
    left = group_by_slice(salted_df, ["cell", "slice"])
    right = group_by_slice(trees, ["cell"])
    return left.cogroup(right).applyInArrow(
        lambda slice_rows, cell_trees: function(slice_rows, cell_trees), schema
    )


def _assign_leaves(rows: pa.Table, trunks: pa.Table) -> pa.Table:
    (routing_tree,) = _deserialize_trees(trunks)
    leaves = routing_tree.leaves(_unpack_features(rows))
    return rows.drop_columns(["slice", "task"]).append_column("leaf", to_column(leaves))


def _compute_votes(n_classes: int, rows: pa.Table, crowns: pa.Table) -> pa.Table:
    features = np.asfortranarray(_unpack_features(rows))
    probability_sums = sum(
        tree.shares(features, n_classes)
        for tree in _deserialize_trees(crowns.sort_by("number"))
    )
    votes = np.rint(_VOTE_SCALE * probability_sums).astype(np.int64)
    return pa.table(
        [rows["key"], *map(to_column, votes.T)],
        ["key", *numbered_columns("class", n_classes)],
    )


def _build_training_set(
    rows: pa.Table, n_classes: int
) -> tuple[TrainingSet, np.ndarray]:
    """Return a cell's training set in deterministic order, and the duplicate count of each row."""
    rows = rows.sort_by([("key", "ascending"), ("code", "ascending")])
    codes, keys, n_copies = (
        to_vector(rows[name].combine_chunks()) for name in ("code", "key", "n_copies")
    )
    return TrainingSet(_unpack_features(rows), codes, keys, n_classes), n_copies


def _serialize_trees(
    cell: int, numbers: Sequence[int], trees: Sequence[Tree]
) -> pa.Table:
    key_arrays = np.full(len(trees), cell, np.int64), np.array(numbers, np.int32)
    tree_arrays = [
        pa.concat_arrays([to_column(values[None]) for values in field])
        for field in zip(*trees)
    ]
    return pa.table(
        [*map(to_column, key_arrays), *tree_arrays], ["cell", "number", *Tree._fields]
    )


def _deserialize_trees(rows: pa.Table) -> Iterator[Tree]:
    for arrays in zip(*rows.select(Tree._fields).columns):
        yield Tree(*(to_vector(array.values) for array in arrays))
