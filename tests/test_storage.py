"""Tests for versioned folders, keyed tables and the shared checkpoint directory."""

import shutil
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from scoreloom.runtime import checkpoint_to_shared_dir, fingerprint, get_checkpoint_dir
from scoreloom.sources.deliveries import split_into_deliveries
from scoreloom.sources.folders import Folder
from scoreloom.sources.keyed_table import KeyedTable
from tests.support import score_history, collect_scores_by, collect_sorted_tuples

DELIVERIES = {
    "first": [("a", 1, 0, [0.1]), ("a", 2, 5, [0.2]), ("a", 2, 5, [0.2])],
    "rewrite": [("a", 1, 3, [None]), ("A", 1, 0, [0.4])],
    "late": [("a", 1, 1, [0.5]), ("a", 2, 4, [0.6])],
}
EXPECTED_SCORES = {("a", 1): [None], ("a", 2): [0.2], ("A", 1): [0.4]}


def test_readers_see_only_committed_versions(out):
    with pytest.raises(FileNotFoundError):
        out.current()
    with out.publish("old") as version:
        version.write_json("value.json", 1)
    with pytest.raises(InterruptedError), out.publish("new") as version:
        version.write_json("value.json", 2)
        raise InterruptedError("a made-up stop")
    assert out.current().read_json("value.json") == 1
    assert out.is_finished("old") and not out.is_finished("new")

    with out.publish("new") as version:
        version.write_json("value.json", 3)
    assert [version.read_json("value.json") for version in out.versions()] == [3, 1]


def test_versions_are_listed_newest_first_ignoring_other_entries(out):
    out.write_json("v-notes.json", "not a version")
    for _ in range(12):
        with out.publish():
            pass
    assert [version.number for version in out.versions()] == list(range(12, 0, -1))


@pytest.mark.parametrize("order", list(permutations(DELIVERIES))[::2])
def test_merge_keeps_latest_row_regardless_of_batch_order(spark, out, order):
    table = KeyedTable(out)
    for name in order:
        assert table.merge(name, score_history(spark, DELIVERIES[name]))
    assert not table.merge(order[0], score_history(spark, DELIVERIES[order[0]]))
    assert table.merge("sent again", score_history(spark, DELIVERIES["late"]))
    assert table.obsolete_versions()
    for version in table.obsolete_versions():
        shutil.rmtree(version.path)
    assert collect_scores_by(KeyedTable(out).read(), "model", "id") == EXPECTED_SCORES


def test_interrupted_merge_preserves_previous_state(spark, out, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError("a made-up stop, after the rows are written")

    table = KeyedTable(out)
    updates = score_history(spark, DELIVERIES["rewrite"])
    table.merge("first", score_history(spark, DELIVERIES["first"]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_json", fail_commit)
        table.merge("rewrite", updates)
    assert collect_scores_by(table.read(), "model", "id") == {
        ("a", 1): [0.1],
        ("a", 2): [0.2],
    }
    assert table.merge("rewrite", updates)
    assert collect_scores_by(table.read(), "model", "id") == EXPECTED_SCORES


def test_scratch_folder_is_deleted_on_error(spark):
    with pytest.raises(InterruptedError), Folder.scratch(spark, "job") as scratch:
        scratch.write_json("value.json", 1)
        raise InterruptedError("a made-up stop")
    assert not scratch.exists()


def test_small_upserts_do_not_rewrite_large_table(spark, out):
    table = KeyedTable(out, keys=["id"], order="time")
    table.merge("base", spark.range(50_000).selectExpr("id", "0 AS time"))
    for time in (1, 2, 3):
        table.merge(
            f"change-{time}", spark.range(2).selectExpr("id", f"{time} AS time")
        )
    assert (out.current() / "rows").read_table().count() == 2
    assert collect_sorted_tuples(table.read().groupBy("time").count()) == [
        (0, 49_998),
        (3, 2),
    ]


@pytest.mark.parametrize("n_files", [1, 7])
def test_split_batches_contain_each_row_exactly_once(spark, out, n_files):
    (out / "table").write_table(spark.range(0, 100, 1, n_files))
    batches = split_into_deliveries((out / "table").path, out / "staging").values()
    ids = [[row.id for row in batch.collect()] for batch in batches]
    assert len(ids) == 3 and all(ids)
    assert sorted(sum(ids, [])) == list(range(100))
    assert (out / "staging").exists() == (n_files == 1)


def test_checkpoints_are_written_to_configured_dir(spark):
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(folder.glob("*/rdd-*"))
    assert checkpoint_to_shared_dir(spark.range(3)).count() == 3
    assert len(set(folder.glob("*/rdd-*")) - before) == 1


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_fingerprint_depends_on_rows_not_partitioning(spark):
    assert fingerprint(spark.range(9)) == fingerprint(spark.range(9).repartition(4))
    assert fingerprint(spark.range(9)) != fingerprint(spark.range(1, 10))
