"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from scoreloom.operators.scores import latest_rows
from scoreloom.sources.deliveries import stream_folder
from scoreloom.sources.folders import Folder
from scoreloom.sources.keyed_table import KeyedTable
from scoreloom.streaming import monitors, upserts
from tests.support import THREE_CLASSES, label_table, physical_plan, score_history

ROWS = [(model, item, 0, [0.5, 0.3, 0.2]) for model in "abcde" for item in range(4)]


def test_latest_rows_uses_hash_aggregation(spark):
    plan = physical_plan(latest_rows(score_history(spark, ROWS)))
    assert "HashAggregate" in plan and "Sort" not in plan


@pytest.fixture
def unbroadcast(spark, tmp_path):
    """Return an output folder, score stream and label table with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    out = Folder(session, str(tmp_path))
    (out / "inbox").write_table(score_history(session, ROWS))
    labelled = (out / "labels").write_table(
        label_table(session, {1: "Class_1", 2: "Class_2"})
    )
    return out / "job", stream_folder(session, (out / "inbox").path), labelled


def assert_static_side_is_not_shuffled(plan):
    lines = plan[: plan.index("InMemoryTableScan")].splitlines()
    ancestors, depth = [], len(lines.pop())
    for line in reversed(lines):
        if (indent := re.match("[ :+-]*", line).end()) < depth:
            ancestors.append(line)
            depth = indent
    join_index = next(i for i, line in enumerate(ancestors) if "SortMergeJoin" in line)
    assert not any("Exchange" in line for line in ancestors[:join_index]), plan


def test_logloss_monitor_does_not_shuffle_static_side(unbroadcast):
    out, scores, labelled = unbroadcast
    query = monitors.monitor_logloss(scores, labelled, THREE_CLASSES, out)
    query.awaitTermination()
    assert_static_side_is_not_shuffled(query._jsq.explainInternal(False))


def test_submission_upserts_do_not_shuffle_static_side(unbroadcast, monkeypatch):
    out, scores, template = unbroadcast
    plans = []
    monkeypatch.setattr(
        KeyedTable, "merge", lambda *args, **_: plans.append(physical_plan(args[2]))
    )
    upserts.start_submission_upserts(scores, template, out).awaitTermination()
    assert_static_side_is_not_shuffled(*plans)
