"""Build submissions from model scores."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.operators.grouping import required_task_count
from scoreloom.operators.losses import Normalizer
from scoreloom.operators.profiles import describe_scores, summarize_scores
from scoreloom.operators.scores import (
    collect_distinct_names,
    valid_scores_condition,
    get_latest_scores,
    normalize,
    filter_valid_scores,
)
from scoreloom.operators.templates import match_template
from scoreloom.runtime import run_concurrently, persisted
from scoreloom.schema import score_classes, template_classes
from scoreloom.sources.folders import Folder
from scoreloom.sources.submissions import should_repartition, write_submissions


def timestamp_name() -> str:
    """Return the current UTC time as a name that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y-%m-%d-%H-%M-%S")


def submit(
    history: DataFrame,
    out: Folder,
    name: str | None = None,
    classes: Sequence[str] | None = None,
    normalizer: Normalizer = normalize,
    describe: bool = True,
) -> DataFrame:
    """Publish each model's latest scores as a submission of probabilities in ``out/<name>``.

    ``name`` defaults to the run timestamp; rerunning with the same name overwrites the submissions.
    Returns the class totals written, which are computed during the write for a single model.

    Reports those totals, the dropped rows, and a ``description`` of the scores before and after
    normalization. Its exact quartiles need an extra pass; ``describe=False`` skips it, leaving
    ``summary_raw`` and ``summary_normalized`` as the only score statistics.
    """
    classes = classes or score_classes(history)
    with (
        persisted(get_latest_scores(history)) as latest_df,
        (out / (name or timestamp_name())).publish() as version,
    ):
        models = collect_distinct_names(latest_df)
        raw_scores = filter_valid_scores(latest_df).drop("written_at")
        probabilities = normalizer(raw_scores)
        submissions_dir = version / "submissions"

        def write_submission_files() -> DataFrame:
            repartition = should_repartition(latest_df, len(models))
            totals = write_submissions(
                probabilities, "model", models, submissions_dir, classes, repartition
            )
            return version.write_reports(class_totals=totals)["class_totals"]

        def write_summary_reports() -> None:
            version.write_reports(
                summary_raw=summarize_scores(raw_scores, ["model"], classes),
                summary_normalized=summarize_scores(probabilities, ["model"], classes),
                dropped_rows=latest_df.filter(
                    f"NOT {valid_scores_condition(latest_df)}"
                ),
            )

        steps = [write_submission_files, write_summary_reports]
        if describe:
            steps.append(
                lambda: version.write_reports(
                    description=describe_scores(raw_scores, classes)
                )
            )
        return run_concurrently(out.spark, steps)[0]


def submit_on_template(
    history: DataFrame, template: DataFrame, out: Folder
) -> DataFrame:
    """Publish each model's latest scores, unchanged, with exactly the template's ids and classes.

    Reports every missing and extra id, and their counts per model. Returns the rows written.
    """
    models = collect_distinct_names(history)
    classes = template_classes(template)
    with out.publish() as version:
        matched_df = (version / "scores").write_table(
            match_template(history, template, models)
        )
        coverage_aggs = {
            "n_missing": "count_if(NOT scored)",
            "n_extra": "count_if(NOT expected)",
        }

        def write_submission_files() -> None:
            n_tasks = required_task_count(matched_df, matched_df.count())
            expected_df = (
                (version / "scores")
                .read_in_tasks(matched_df.schema, n_tasks)
                .filter("expected")
            )
            repartition = should_repartition(expected_df, len(models))
            write_submissions(
                expected_df,
                "model",
                models,
                version / "submissions",
                classes,
                repartition,
            )

        run_concurrently(
            out.spark,
            [
                write_submission_files,
                lambda: version.write_reports(
                    coverage=sql.aggregate(matched_df, ["model"], coverage_aggs),
                    missing_ids=matched_df.filter("NOT scored").select("model", "id"),
                    extra_ids=matched_df.filter("NOT expected").select("model", "id"),
                ),
            ],
        )
    return matched_df.filter("expected").drop("expected")
