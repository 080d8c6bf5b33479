"""Code paths for score tables with too many keys for one task, forced on small inputs."""

import re

import pytest

from scoreloom.jobs import blend
from scoreloom.jobs.submit import submit, submit_on_template
from scoreloom.operators import grouping, scores
from scoreloom.operators.templates import match_template, template_coverage
from scoreloom.sources import submissions
from scoreloom.sources.deliveries import stream_folder
from scoreloom.sources.folders import Folder
from scoreloom.sources.keyed_table import KeyedTable
from scoreloom.streaming import upserts
from tests.support import (
    NAN,
    THREE_CLASSES,
    physical_plan,
    score_history,
    collect_sorted_tuples,
)

TASK_ROWS = 600
ROWS = [
    (
        model,
        item_id,
        version,
        [item_id % 7 / 8, version / 4, NAN if item_id % 50 == version else 0.5],
    )
    for model in "ab"
    for item_id in range(1000)
    for version in range(1 + (item_id % 3 == 0))
]


@pytest.fixture
def history(spark):
    return score_history(spark, ROWS)


def run_as_large_table(monkeypatch, query):
    """Assert that the large- and small-table paths agree, and return the large-table DataFrame."""
    expected = (
        query().toArrow().sort_by([(name, "ascending") for name in query().columns])
    )
    monkeypatch.setattr(grouping, "TASK_ROWS", TASK_ROWS)
    actual = (
        query()
        .toArrow()
        .sort_by([(name, "ascending") for name in expected.column_names])
    )
    for actual_col, expected_col in zip(actual.columns, expected.columns, strict=True):
        if actual_col.type == "double":
            assert actual_col.is_null() == expected_col.is_null()
            actual_col = actual_col.drop_null().to_pylist()
            expected_col = expected_col.drop_null().to_pylist()
            assert actual_col == pytest.approx(expected_col, rel=1e-12, nan_ok=True)
        else:
            assert actual_col == expected_col
    return query()


def assert_no_buffering_before_shuffle(df):
    """Assert that no aggregate or sort buffers rows between the first scan and its shuffle."""
    first_stage = physical_plan(df).partition("Scan")[0].rpartition("Exchange")[2]
    assert "Aggregate" not in first_stage and "Sort" not in first_stage


def test_latest_rows_uses_bounded_partitions(history, monkeypatch):
    latest = run_as_large_table(
        monkeypatch, lambda: scores.latest_rows(history).drop("written_at")
    )
    assert_no_buffering_before_shuffle(latest)
    sizes = latest.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    assert max(size for _, size in sizes.collect()) <= TASK_ROWS


def test_hot_keys_are_partially_aggregated_before_shuffle(spark, monkeypatch):
    hot_key_rows = [
        (model, -1, n % 5, [n % 5, 0.0, 1.0])
        for model in ("a", None)
        for n in range(900)
    ]
    history = score_history(spark, ROWS + hot_key_rows)
    latest = run_as_large_table(
        monkeypatch, lambda: scores.latest_rows(history).drop("written_at")
    )
    hot_key_stage = (
        physical_plan(latest).partition("LeftSemi")[0].rpartition("Exchange")[2]
    )
    assert "partial_max_by" in hot_key_stage


def test_preview_ranks_only_rows_near_lowest_ids(spark, monkeypatch):
    history = score_history(spark, [*ROWS, ("short", 999, 0, [1.0, 0.0, 0.0])])
    latest_rows, ranked = scores.latest_rows, []
    monkeypatch.setattr(
        scores, "latest_rows", lambda df: ranked.append(df) or latest_rows(df)
    )
    actual = collect_sorted_tuples(
        scores.preview_latest_scores(history, 5).select(
            "model", "id", "row_no", "class_2"
        )
    )
    lowest_id_rows = [
        (model, item_id, item_id + 1, (item_id % 3 == 0) / 4)
        for model in "ab"
        for item_id in range(5)
    ]
    assert actual == [*lowest_id_rows, ("short", 999, 1, 0)]
    assert "Sort" not in physical_plan(ranked[0]) and ranked[0].count() < 40


def test_large_submissions_are_written_without_rebalance(history, out, monkeypatch):
    write_csv, plans = submissions.write_csv, []

    def spy_write_csv(df, *args):
        plans.append(physical_plan(df))
        write_csv(df, *args)

    def submit_and_read(name):
        submit(history, out, name, describe=False)
        folder = (out / name).current() / "submissions"
        return collect_sorted_tuples(
            submissions.read_submissions(folder, "model", THREE_CLASSES)
        )

    monkeypatch.setattr(submissions, "write_csv", spy_write_csv)
    expected = submit_and_read("small")
    monkeypatch.setattr(submissions, "PART_ROWS", 10)
    assert submit_and_read("large") == expected
    assert ["REBALANCE" in plan for plan in plans] == [True, False]


def test_large_upserts_do_not_buffer_before_shuffle(history, out, monkeypatch):
    table = KeyedTable(out)
    table.merge("rewrites", history.filter("class_2 > 0"))
    table.merge("late originals", history.filter("class_2 = 0"))
    assert_no_buffering_before_shuffle(
        run_as_large_table(monkeypatch, lambda: table.read().drop("written_at"))
    )


def test_template_coverage_does_not_buffer_before_shuffle(spark, history, monkeypatch):
    coverage = run_as_large_table(
        monkeypatch, lambda: template_coverage(history, spark.range(5, 1010))
    )
    assert_no_buffering_before_shuffle(coverage)


def test_match_template_does_not_buffer_before_shuffle(spark, history, monkeypatch):
    matched = run_as_large_table(
        monkeypatch, lambda: match_template(history, spark.range(5, 1010), ["a"])
    )
    assert_no_buffering_before_shuffle(matched)


def capture_write_plans(monkeypatch, folder_name):
    """Return a list that records the physical plan of each write to a folder with this name."""
    write_table, plans = Folder.write_table, []

    def spy_write_table(folder, df, *partition_by):
        if folder.name == folder_name:
            plans.append(physical_plan(df))
        return write_table(folder, df, *partition_by)

    monkeypatch.setattr(Folder, "write_table", spy_write_table)
    return plans


def test_large_batches_shuffle_only_when_writing_new_base(spark, out, monkeypatch):
    for offset in range(3):
        batch_df = score_history(
            spark, [*ROWS[offset::3], *ROWS[:30], ("a", None, 0, [1.0, 0.0, 0.0])]
        )
        batch_df.coalesce(1).write.parquet((out / "inbox").path, "append")

    def upsert_and_read(name):
        stream_df = stream_folder(spark, (out / "inbox").path, files_per_batch=1)
        upserts.start_submission_upserts(
            stream_df, spark.range(5, 1010), out / name
        ).awaitTermination()
        return collect_sorted_tuples(upserts.current_submissions(out / name))

    expected = upsert_and_read("small")
    monkeypatch.setattr(grouping, "TASK_ROWS", TASK_ROWS)
    plans = capture_write_plans(monkeypatch, "rows")
    assert upsert_and_read("large") == expected
    first, second, third = (plan.count("Exchange hashpartitioning") for plan in plans)
    assert (first, second) == (1, 0) and third <= 1


def shuffle_partition_counts(plan):
    """Return the partition count of each shuffle whose hash key includes id."""
    matches = re.findall(r"Exchange hashpartitioning\([^)]*\bid#[^)]* (\d+)\)", plan)
    return list(map(int, matches))


def assert_blended_in_one_bounded_shuffle(job, history, out, monkeypatch):
    blend_members = {"both": ["a", "b"], "twice": ["a", "a"], "lacking": ["b", "c"]}
    expected = job(history, blend_members, out)
    monkeypatch.setattr(grouping, "TASK_ROWS", TASK_ROWS)
    plans = capture_write_plans(monkeypatch, "scores")
    actual = job(history, blend_members, out)
    assert (actual.schema, collect_sorted_tuples(actual)) == (
        expected.schema,
        collect_sorted_tuples(expected),
    )
    assert shuffle_partition_counts(*plans) == [
        grouping.required_task_count(history, history.count())
    ]


@pytest.mark.parametrize("timed", [True, False])
def test_large_product_blends_shuffle_once_into_bounded_partitions(
    history, out, monkeypatch, timed
):
    df = history if timed else history.filter("class_2 = 0").drop("written_at")
    assert_blended_in_one_bounded_shuffle(
        blend.submit_product_blends, df, out, monkeypatch
    )


def test_large_aligned_scores_are_written_in_bounded_partitions_without_shuffle(
    history, out, monkeypatch
):
    write_csv, written_dfs = submissions.write_csv, []

    def spy_write_csv(df, *args):
        written_dfs.append(df)
        write_csv(df, *args)

    def submit_and_read():
        submit_on_template(
            history.fillna(2.0), out.spark.range(5, 1010).join(header), out
        )
        return collect_sorted_tuples(
            submissions.read_submissions(
                out.current() / "submissions", "model", THREE_CLASSES
            )
        )

    header = history.select("class_1", "class_2", "class_3").limit(1)
    expected = submit_and_read()
    monkeypatch.setattr(submissions, "write_csv", spy_write_csv)
    monkeypatch.setattr(submissions, "PART_ROWS", 10)
    monkeypatch.setattr(grouping, "TASK_ROWS", TASK_ROWS)
    assert submit_and_read() == expected and len(expected) == 2 * 1005
    assert "hashpartitioning" not in physical_plan(*written_dfs)
    sizes = (
        written_dfs[0]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in sizes.collect()) <= 1.5 * TASK_ROWS


def test_large_sum_blends_shuffle_once_into_bounded_partitions(
    history, out, monkeypatch
):
    assert_blended_in_one_bounded_shuffle(
        blend.write_sum_blends, history, out, monkeypatch
    )
