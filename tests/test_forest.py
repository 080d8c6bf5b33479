"""Tests for tree splits against an exhaustive search, and for forests too large for one task."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pytest import approx

from scoreloom.ml import forest, trees
from scoreloom.ml.forest import ForestLearner, ForestModel
from scoreloom.ml.trees import LEAF, TrainingSet, TreeParams, grow_tree
from tests.support import item_table, score_matrix, collect_sorted_tuples

PARTITIONED_LEARNER = ForestLearner(
    n_trees=9, n_groves=2, cell_rows=120, trunk_sample_rows=40
)


def examples(features, codes, n_classes=3):
    features = np.asarray(features, np.float32)
    keys = np.unique(features, axis=0, return_inverse=True)[1]
    return TrainingSet(features, np.asarray(codes), keys, n_classes)


def iter_nodes_with_rows(tree, features, rows, node=0, depth=0):
    yield node, rows, depth
    if tree.feature[node] != LEAF:
        is_left = features[rows, tree.feature[node]] <= tree.threshold[node]
        for child, child_rows in enumerate(
            (rows[is_left], rows[~is_left]), tree.child[node]
        ):
            yield from iter_nodes_with_rows(
                tree, features, child_rows, child, depth + 1
            )


def make_striped_dataset(seed, n_rows):
    points = np.random.default_rng(seed).uniform(-1, 1, (n_rows, 4))
    return points, np.digitize(points[:, 0] + points[:, 1] ** 2, [0, 0.6])


@pytest.mark.parametrize("seed", range(4))
def test_every_split_minimizes_gini_impurity(seed):
    rng = np.random.default_rng(seed)
    values = (
        rng.normal(size=(150, 4)).round(1) if seed % 2 else rng.poisson(0.6, (150, 4))
    )
    data = examples(values, rng.integers(3, size=150))
    weights = rng.poisson(1.5, 150)
    tree = grow_tree(data, weights, TreeParams(n_drawn=4), rng)

    def class_totals(rows):
        return np.bincount(data.codes[rows], weights[rows], 3)

    def impurity(rows, feature, threshold):
        is_left = data.features[rows, feature] <= threshold
        sides = class_totals(rows[is_left]), class_totals(rows[~is_left])
        return sum(side.sum() - side @ side / side.sum() for side in sides)

    for node, rows, _ in iter_nodes_with_rows(
        tree, data.features, np.flatnonzero(weights)
    ):
        splits = [
            (f, value)
            for f in range(4)
            for value in np.unique(data.features[rows, f])[:-1]
        ]
        if tree.feature[node] == LEAF:
            assert not splits or len(set(data.codes[rows])) == 1
            expected = np.tile(
                class_totals(rows) / class_totals(rows).sum(), (len(rows), 1)
            )
            assert tree.shares(data.features[rows], 3) == approx(expected)
        else:
            best = min(impurity(rows, *split) for split in splits)
            assert impurity(rows, tree.feature[node], tree.threshold[node]) == approx(
                best
            )


def test_tree_grows_to_full_depth_when_most_sampled_features_are_constant():
    data = examples(np.eye(120), np.arange(120) % 2)
    tree = grow_tree(
        data, np.ones(120, int), TreeParams(n_drawn=2), np.random.default_rng(0)
    )
    assert (
        max(
            depth
            for *_, depth in iter_nodes_with_rows(tree, data.features, np.arange(120))
        )
        >= 60
    )
    assert np.array_equal(tree.shares(data.features, 3), np.eye(3)[data.codes])


def test_splits_separate_adjacent_floats():
    low = np.nextafter(np.float32(1), np.float32(2))
    data = examples(
        [[low], [np.nextafter(low, np.float32(2))], [3e38], [-3e38]], [0, 1, 2, 2]
    )
    tree = grow_tree(
        data, np.ones(4, int), TreeParams(n_drawn=1), np.random.default_rng(0)
    )
    assert tree.shares(data.features, 3).argmax(axis=1).tolist() == [0, 1, 2, 2]


def test_tree_respects_max_depth_and_min_leaf_rows():
    data = examples(*make_striped_dataset(0, 400))
    params = TreeParams(n_drawn=2, max_depth=4, min_leaf_rows=15)
    tree = grow_tree(data, np.ones(400, int), params, np.random.default_rng(0))
    nodes = list(iter_nodes_with_rows(tree, data.features, np.arange(400)))
    assert max(depth for *_, depth in nodes) == 4
    assert min(len(rows) for _, rows, _ in nodes) >= 15


def test_routing_tree_splits_single_class_into_balanced_leaves():
    data = examples(make_striped_dataset(0, 1000)[0], [0] * 1000)
    params = TreeParams(n_drawn=2, max_leaf_rows=100, least_share=0.2)
    tree = grow_tree(data, np.ones(1000, int), params, np.random.default_rng(0))
    sizes = np.unique(tree.leaves(data.features), return_counts=True)[1]
    assert 20 <= sizes.min() and sizes.max() <= 100


@pytest.fixture(scope="module")
def training_rows():
    """Return training data in which a third of the rows are duplicates of one row."""
    points, codes = make_striped_dataset(0, 1800)
    points[:600], codes[:600] = points[0], codes[0]
    return points, codes


@pytest.fixture(scope="module")
def grown(spark, training_rows):
    return PARTITIONED_LEARNER.fit(item_table(spark, *training_rows), 4, 3)


def test_subtree_training_respects_task_row_limit(grown):
    assert grown.n_tiers > 1
    sizes = collect_sorted_tuples(grown.tree_sizes())
    assert [tree for tree, *_ in sizes] == list(range(9))
    assert all(n_cells > 1200 / 120 for _, n_cells, _ in sizes)
    assert grown.crowns.selectExpr("max(size(feature))").first()[0] < 2 * 120


def test_scores_equal_mean_of_full_tree_predictions(spark, grown, training_rows, out):
    points, codes = map(
        np.concatenate, zip(training_rows, make_striped_dataset(1, 300))
    )
    grown.save(out)
    scores = score_matrix(ForestModel.load(out).transform(item_table(spark, points)))
    is_correct = scores.argmax(axis=1) == codes
    assert is_correct[:1800].mean() > 0.99 and is_correct[1800:].mean() > 0.85

    routing_trees = {row.cell: row for row in grown.trunks.collect()}
    subtrees = grown.crowns.collect()
    nodes = grown.trunks.selectExpr("cell", "posexplode(feature)")
    child_cells = dict(
        nodes.selectExpr("struct(cell, pos)", "xxhash64(cell, pos)").collect()
    )

    def find_leaf(tree, point):
        node = 0
        while tree.feature[node] != LEAF:
            node = tree.child[node] + int(
                point[tree.feature[node]] > tree.threshold[node]
            )
        return node

    def get_votes(cell, point):
        if cell in routing_trees:
            return get_votes(
                child_cells[cell, find_leaf(routing_trees[cell], point)], point
            )
        return [
            [*np.eye(3), *np.reshape(tree.mixed, (-1, 3))][
                tree.child[find_leaf(tree, point)]
            ]
            for tree in subtrees
            if tree.cell == cell
        ]

    for point, actual in zip(points.astype(np.float32)[::20], scores[::20]):
        assert len(all_votes := get_votes(0, point) + get_votes(1, point)) == 9
        assert actual == approx(np.mean(all_votes, axis=0))


def test_batched_training_gives_same_scores_without_collecting_trees(
    spark, monkeypatch
):
    items = item_table(spark, *make_striped_dataset(0, 200))
    learner = replace(PARTITIONED_LEARNER, trunk_sample_rows=200)
    expected = score_matrix(learner.fit(items, 4, 3).transform(items))
    collect, collected = type(items).collect, []
    with monkeypatch.context() as patch:
        patch.setattr(forest, "_most_tasks", lambda df: 1)
        patch.setattr(
            type(items), "collect", lambda df: collected.append(df) or collect(df)
        )
        patch.delattr(type(items), "toArrow")
        scores = learner.fit(items.repartition(3), 4, 3).transform(items)
    assert not any("threshold" in df.columns for df in collected)
    assert np.array_equal(score_matrix(scores), expected)


def test_identical_features_with_different_labels_share_a_leaf(spark):
    items = item_table(spark, [[1.0]] * 4000, [0, 0, 0, 2] * 1000)
    model = ForestLearner(n_trees=20, cell_rows=1).fit(items, 1, 3)
    scores = model.transform(
        items.limit(1).selectExpr("*", "1 AS key", "2 AS cell", "3 AS others")
    )
    assert scores.first()[2:] == approx((1, 2, 3, 0.75, 0, 0.25), abs=0.01)
    assert model.transform(items.limit(0)).count() == 0


def test_training_runs_one_task_per_cell_largest_first(spark):
    df = spark.range(60).selectExpr("if(id < 10, 0L, if(id < 40, 3, 6)) AS cell")
    stump = grow_tree(
        examples([[0]], [0]), np.ones(1, int), TreeParams(1), np.random.default_rng(0)
    )
    serialize_trees = forest._serialize_trees

    def record_partition_id(cell_rows):
        return serialize_trees(
            cell_rows["cell"][0].as_py(), [TaskContext.get().partitionId()], [stump]
        )

    trees_df = forest._fit_trees_per_cell(
        df, forest._count_rows_per_cell(df), record_partition_id
    )
    assert collect_sorted_tuples(trees_df.select("number", "cell")) == [
        (0, 3),
        (1, 6),
        (2, 0),
    ]


def test_features_are_replicated_across_tree_groups_as_packed_binary(
    spark, monkeypatch
):
    feature_types = []

    def record_feature_type(df):
        feature_types.append(dict(df.dtypes)["features"])
        return 1

    monkeypatch.setattr(forest, "_most_tasks", record_feature_type)
    items = item_table(spark, *make_striped_dataset(0, 20))
    assert ForestLearner(n_trees=2).fit(items, 4, 3).transform(items).count() == 20
    assert set(feature_types) == {"binary"}


def assert_same_tree(actual, expected):
    assert all(np.array_equal(*pair) for pair in zip(actual, expected, strict=True))


@pytest.mark.parametrize("digits", [2, 3, 6])
def test_splits_between_same_class_rows_are_not_evaluated(monkeypatch, digits):
    points, codes = make_striped_dataset(0, 600)
    data = examples(points.round(digits), codes)
    purities = trees._purities
    split_counts = []

    def spy_purities(candidates, *args):
        split_counts.append(len(candidates))
        return purities(candidates, *args)

    def fit_and_count_splits():
        split_counts.clear()
        return grow_tree(
            data, np.arange(600) % 3, TreeParams(2), np.random.default_rng(0)
        ), sum(split_counts)

    monkeypatch.setattr(trees, "_purities", spy_purities)
    actual, n_evaluated = fit_and_count_splits()
    monkeypatch.setattr(TreeParams, "seeks_purity_alone", False)
    expected, n_candidates = fit_and_count_splits()
    assert_same_tree(actual, expected)
    assert n_evaluated < (0.6 if digits == 6 else 1) * n_candidates


def test_scoring_runs_one_task_per_slice(spark):
    df = spark.range(500).selectExpr(
        "id AS key", "if(id < 300, 0L, id % 2 + 1) AS cell"
    )
    subtrees = spark.range(6).selectExpr("id % 3 AS cell")

    def record_task_stats(slice_rows, cell_trees):
        stats = [TaskContext.get().partitionId()], [len(slice_rows)], [len(cell_trees)]
        return pa.table(list(stats), ["task", "n_rows", "n_trees"])

    schema = "task LONG, n_rows LONG, n_trees LONG"
    shape = forest.ForestShape(3, 1, 100)
    tasks, n_rows, n_trees = zip(
        *collect_sorted_tuples(
            forest._meet(df, subtrees, shape, record_task_stats, schema)
        )
    )
    assert (tasks, sum(n_rows), set(n_trees)) == ((0, 1, 2, 3, 4), 500, {2})


def test_top_tier_routing_avoids_shuffle_and_is_independent_of_batch_size(
    spark, monkeypatch
):
    apply_trees, was_routing = forest._meet, []

    def spy_apply_trees(df, trees, shape, function, schema):
        was_routing.append(function is forest._assign_leaves)
        return apply_trees(df, trees, shape, function, schema)

    monkeypatch.setattr(forest, "_meet", spy_apply_trees)
    items = item_table(spark, *make_striped_dataset(0, 200))
    model = replace(PARTITIONED_LEARNER, trunk_sample_rows=200).fit(items, 4, 3)
    expected = score_matrix(model.transform(items))
    assert model.n_tiers == 1 and was_routing == [False]

    spark.conf.set(
        batch_size_key := "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    )
    try:
        assert np.array_equal(
            score_matrix(model.transform(items.repartition(3))), expected
        )
    finally:
        spark.conf.unset(batch_size_key)


def test_additional_tier_writes_only_rerouted_rows(spark, grown, out):
    df = item_table(spark, *make_striped_dataset(0, 100)).selectExpr(
        "id AS key",
        "CAST(features AS ARRAY<FLOAT>) AS features",
        "if(id < 10, 0L, -1L) AS cell",
    )
    routed_df = forest._route_to_child_cells(
        forest._pack_features(df), grown.trunks, grown.shape, out
    )
    keys, cells = zip(*collect_sorted_tuples(routed_df.select("key", "cell")))
    assert (
        keys == tuple(range(100))
        and set(cells[10:]) == {-1}
        and not {0, -1} & set(cells[:10])
    )
    assert collect_sorted_tuples(out.read_table().select("key")) == list(zip(range(10)))
