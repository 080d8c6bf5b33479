"""Tests for class totals computed during a submission write."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pytest import approx

from scoreloom.jobs.submit import submit
from scoreloom.sources.submissions import (
    read_submissions,
    write_submission,
    write_submissions,
)
from tests.support import (
    THREE_CLASSES,
    read_csv_folder,
    model_scores,
    collect_sorted_tuples,
)


def compute_totals_from_files(folder):
    scores = np.array(read_csv_folder(folder)[1], float)[:, 1:]
    return [
        (label, len(scores), approx(total))
        for label, total in zip(THREE_CLASSES, scores.sum(axis=0))
    ]


def test_totals_match_files_with_nondeterministic_input_and_task_retry(spark, out):
    columns = ["id", "class_1", "class_2", "class_3"]

    def generate_random_scores(batches):
        for batch in batches:
            yield pa.record_batch(
                [batch["id"], *np.random.default_rng().random((3, 50))], columns
            )
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise ConnectionError(
                "a made-up failure, after the task's rows have passed"
            )

    schema = "id BIGINT, class_1 DOUBLE, class_2 DOUBLE, class_3 DOUBLE"
    totals = write_submission(
        spark.range(0, 200, 1, 4).mapInArrow(generate_random_scores, schema),
        out,
        THREE_CLASSES,
    )
    assert collect_sorted_tuples(totals) == compute_totals_from_files(out)


def test_single_model_totals_are_computed_during_write(spark, out):
    scores = model_scores(
        spark, [("Net 1", item, [item, 1.0, 0.5]) for item in range(5)]
    )
    totals = submit(scores, out, "first", describe=False)
    version = (out / "first").current()
    (name,) = [
        name for name in (version / "submissions").names() if name.startswith("name=")
    ]
    assert collect_sorted_tuples(totals.drop("model")) == compute_totals_from_files(
        version / "submissions" / name
    )
    written = read_submissions(version / "submissions", "model", THREE_CLASSES)
    assert collect_sorted_tuples(written.groupBy("model").count()) == [("Net 1", 5)]


def test_missing_scores_and_empty_submissions(spark, out):
    scores = model_scores(
        spark, [("a", 1, [None, 1.0, 2.0]), ("a", 2, [None, None, 3.0])]
    )
    expected = list(zip(THREE_CLASSES, [2] * 3, [None, 1, 5]))
    assert (
        collect_sorted_tuples(write_submission(scores, out / "gaps", THREE_CLASSES))
        == expected
    )
    empty_totals = write_submission(scores.limit(0), out / "empty", THREE_CLASSES)
    assert collect_sorted_tuples(empty_totals) == [
        (label, 0, None) for label in THREE_CLASSES
    ]
    assert (
        write_submissions(scores, "model", ["b"], out / "other", THREE_CLASSES).count()
        == 0
    )
