"""Tests for streaming jobs with restarts, replayed batches, late data and duplicate rows."""

import math
import os
from pathlib import Path

import pytest
from pytest import approx

from scoreloom.ml.features import FeatureChain, TfIdf
from scoreloom.ml.network import Layer, Network
from scoreloom.sources.deliveries import stream_folder, stream_table
from scoreloom.streaming import monitors, scoring, upserts
from tests.support import (
    NAN,
    count_table,
    timestamp_at_hour,
    label_table,
    score_history,
    score_table,
    collect_scores_by,
    collect_sorted_tuples,
)


@pytest.fixture
def feed(spark, out):
    """Return a helper that appends rows and runs a streaming job until it catches up.

    The helper deletes the latest commit log entry, if any, to simulate a crash just
    before the previous batch was committed.
    """

    def append_and_run(job, df):
        inbox = (out / "inbox").path
        df.coalesce(1).write.mode("append").parquet(inbox)
        commits = sorted(Path(out.path, "checkpoint", "commits").glob("[0-9]*"))
        if commits:
            commits[-1].unlink()
            commits[-1].with_name(f".{commits[-1].name}.crc").unlink()
            # Replay the batch whose commit was deleted.
            job(stream_folder(spark, inbox)).awaitTermination()
        job(stream_folder(spark, inbox)).awaitTermination()

    return append_and_run


def test_class_totals_deduplicate_rows_and_include_late_data(spark, out, feed):
    def job(stream):
        return monitors.monitor_class_totals(stream, out)

    row = ("a", 1, 500.5, [0.3, 0.1])
    feed(job, score_history(spark, [row]))
    feed(
        job,
        score_history(
            spark, [row, ("a", 1, 500.7, [0.1, 0.1]), ("a", 1, 2.5, [NAN, 0.0])]
        ),
    )
    late, recent = collect_sorted_tuples(monitors.latest_figures(out))
    assert late == ("a", timestamp_at_hour(2), 1, 1, 0, 0)
    assert recent == ("a", timestamp_at_hour(500), 2, 0, approx(1.25), approx(0.75))


def test_hourly_windows_ignore_session_time_zone(spark, out):
    session = spark.newSession()
    # In this time zone, the DST transition skips 02:00-03:00 on the date of these rows.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = (out / "inbox").write_table(score_history(session, [("a", 1, 2.5, [1.0])]))
    stream = session.readStream.schema(df.schema).parquet((out / "inbox").path)
    monitors.monitor_class_totals(stream, out).awaitTermination()
    assert monitors.latest_figures(out).first().hour_start == timestamp_at_hour(2)


def test_running_logloss_skips_rows_without_valid_labels_or_scores(spark, out, feed):
    def job(stream):
        labels = label_table(spark, {1: "x", 2: "y", 3: "other"})
        return monitors.monitor_logloss(
            stream.drop("written_at"), labels, ["x", "y"], out
        )

    feed(job, score_history(spark, [("a", 1, 0, [0.8, 0.2])]))
    assert collect_sorted_tuples(monitors.latest_figures(out)) == [
        ("a", 1, 0, approx(-math.log(0.8)))
    ]
    rows = [("a", item, 0, [0.8, 0.2]) for item in (1, 2, 3, 4)]
    feed(job, score_history(spark, [*rows, ("b", 1, 0, [None, 1.0])]))
    expected = [("a", 2, 2, approx(-math.log(0.4))), ("b", 0, 1, None)]
    assert collect_sorted_tuples(monitors.latest_figures(out)) == expected


def test_running_idf_matches_batch_fit(spark, out, feed):
    def job(stream):
        return monitors.monitor_idf(stream, out)

    feed(job, count_table(spark, [(1, [2, 0, 0]), (2, [-1, 1, 1])]))
    feed(job, count_table(spark, [(3, [1, 5, 0]), (4, [0, 0, 0])]))
    assert collect_sorted_tuples(monitors.latest_figures(out).drop("idf")) == [
        (1, 3, 2),
        (2, 3, 1),
        (3, 3, 0),
    ]
    (tfidf,) = FeatureChain.load(out.current()).steps
    assert tfidf.idf == approx([math.log(4 / n) + 1 for n in (3, 2, 1)])


def test_incoming_rows_are_scored_or_quarantined_exactly_once(spark, out, feed):
    def job(stream):
        networks = {"net": Network.random(2, [Layer(3, "sigmoid")], seed=0)}
        return scoring.start_scoring_stream(stream, TfIdf([1.0, 2.0]), networks, 3, out)

    feed(job, count_table(spark, [(1, [1, 2]), (2, [None, 1])]))
    feed(job, count_table(spark, [(3, [1, 2]), (4, [7, 0])]))
    scores = collect_scores_by(scoring.appended_scores(out), "id")
    assert set(scores) == {1, 3, 4}
    assert scores[1] == scores[3] != scores[4]
    assert collect_sorted_tuples(scoring.read_quarantined_items(out)) == [
        (2, "unusable_counts")
    ]


def test_invalid_latest_row_supersedes_late_arriving_older_rows(spark, out, feed):
    def job(stream):
        template = score_table(spark, [(1, [0.0, 0.0]), (2, [0.0, 0.0])])
        return upserts.start_submission_upserts(stream, template, out)

    feed(job, score_history(spark, [("a", 1, 5, [NAN, 0.5]), ("a", 2, 0, [0.9, 0.1])]))
    feed(
        job, score_history(spark, [("a", item, 1, [0.25, 0.25]) for item in (1, 2, 3)])
    )
    assert collect_scores_by(upserts.current_submissions(out), "model", "id") == {
        ("a", 2): [0.5, 0.5]
    }


def test_blends_reflect_member_updates_and_write_only_changed_rows(spark, out, feed):
    def job(stream):
        return upserts.start_product_blend_upserts(
            stream, {"aab": ["a", "a", "b"], "a": ["a"]}, out
        )

    def collect_blends():
        return collect_sorted_tuples(upserts.current_blends(out).drop("id", "class_2"))

    feed(
        job,
        score_history(
            spark, [("a", 1, 1, [0.75, 0.25]), ("unlisted", 1, 0, [1.0, 0.0])]
        ),
    )
    assert collect_blends() == [
        ("a", 1, True, approx(0.75)),
        ("aab", 2, False, approx(0.9)),
    ]

    feed(job, score_history(spark, [("b", 1, 1, [0.1, 0.9]), ("a", 1, 0, [0.5, 0.5])]))
    assert collect_blends() == [
        ("a", 1, True, approx(0.75)),
        ("aab", 3, True, approx(0.5)),
    ]
    assert collect_sorted_tuples(
        ((out / "blends").current() / "rows").read_table().select("blend")
    ) == [("aab",)]

    feed(job, score_history(spark, [("a", 1, 2, [NAN, 0.5])]))
    assert collect_blends() == [("aab", 1, False, approx(0.1))]


def test_file_with_old_modification_time_is_not_skipped(spark, out):
    inbox = Path(out.path, "inbox")
    for item, mtime in ((1, 1_700_000_000), (2, 1_000_000_000)):
        existing_files = set(inbox.glob("*.parquet"))
        count_table(spark, [(item, [1])]).write.mode("append").parquet(str(inbox))
        for file in set(inbox.glob("*.parquet")) - existing_files:
            os.utime(file, (mtime, mtime))
        monitors.monitor_idf(stream_folder(spark, str(inbox)), out).awaitTermination()
    assert monitors.latest_figures(out).first().n_rows == 2


def test_stored_table_streams_in_multiple_micro_batches(spark, out):
    counts = count_table(spark, [(item, [item % 2]) for item in range(40)])
    (out / "table").write_table(counts.coalesce(1))
    stream = stream_table((out / "table").path, out / "staging")
    monitors.monitor_idf(stream, out).awaitTermination()
    row_counts = [
        (version / "figures").read_table().first().n_rows for version in out.versions()
    ]
    assert len(row_counts) >= 3
    assert row_counts == sorted(set(row_counts), reverse=True) and row_counts[0] == 40
