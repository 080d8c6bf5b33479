"""Jobs that blend models into submissions. An id is blended only if every member has scored it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.probabilities import EPSILON
from scoreloom.jobs.ingest import load_scores
from scoreloom.jobs.submit import timestamp_name
from scoreloom.operators.blends import (
    Blends,
    Member,
    absent_members,
    complete_rows,
    describe_steps,
    incomplete_ids,
    listed_models,
    product_blends,
    sum_blends,
)
from scoreloom.operators.joins import join_literal_rows
from scoreloom.operators.losses import Normalizer
from scoreloom.operators.profiles import describe_scores
from scoreloom.operators.scores import (
    count_rows_per_key,
    get_latest_valid_scores,
    collect_distinct_names,
    get_latest_in_id_buckets,
    find_missing_ids,
    filter_by_models,
    sharpen_unclamped,
    find_duplicate_ids,
)
from scoreloom.operators.tuning import (
    BLEND_EXPONENTS,
    blend_exponent_losses,
    select_best_exponents,
)
from scoreloom.runtime import run_concurrently, persisted
from scoreloom.schema import CLASSES, score_classes, score_columns
from scoreloom.sources.folders import Folder
from scoreloom.sources.submissions import write_submission, write_submissions


def submit_product_blends(
    history: DataFrame,
    blends: Blends,
    out: Folder,
    classes: Sequence[str] | None = None,
    normalizer: Normalizer | None = None,
    describe: bool = False,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Publish one submission per blend: the product of its members' latest probabilities.

    An optional ``normalizer``, such as ``sharpen``, is applied after blending. Reports class
    totals, ids scored by only some members, and members with no rows. With ``describe``, also
    reports exact summary statistics per blend, including quartiles. Scores are clamped to
    ``[epsilon, 1 - epsilon]``.
    """
    classes = classes or score_classes(history)
    scores_df = _get_member_scores(history, listed_models(blends))
    with out.publish() as version:
        blended_df = (version / "scores").write_table(
            product_blends(scores_df, blends, epsilon=epsilon)
        )
        complete_df, submissions_dir = (
            complete_rows(blended_df),
            version / "submissions",
        )
        complete_df = normalizer(complete_df) if normalizer else complete_df
        reports = _build_coverage_reports(blended_df, history, blends)
        if describe:
            stats_df = describe_scores(
                complete_df.withColumnRenamed("blend", "model"), classes
            )
            reports["description"] = stats_df.withColumnRenamed("model", "blend")

        def write_submissions_and_totals() -> None:
            totals_df = write_submissions(
                complete_df, "blend", list(blends), submissions_dir, classes
            )
            version.write_reports(class_totals=totals_df)

        run_concurrently(
            out.spark,
            [write_submissions_and_totals, lambda: version.write_reports(**reports)],
        )
    return complete_df


def blend_models(
    history: DataFrame,
    out: Folder,
    models: Sequence[str] | None = None,
    name: str | None = None,
    classes: Sequence[str] | None = None,
    normalizer: Normalizer | None = None,
    describe: bool = False,
) -> DataFrame:
    """Publish the product blend of the given models (all by default) to ``out/<name>``.

    ``name`` defaults to the run timestamp. See ``submit_product_blends`` for the other options.
    """
    models = models or collect_distinct_names(history)
    name = name or timestamp_name()
    return submit_product_blends(
        history, {name: models}, out / name, classes, normalizer, describe
    )


def tune_blends(
    eval_df: DataFrame,
    blends: Blends,
    out: Folder,
    exponents: Sequence[float] = BLEND_EXPONENTS,
    epsilon: float = EPSILON,
) -> dict[str, float]:
    """Publish each blend's log loss per exponent on labelled items and return the best exponents.

    Blends whose members have no labelled items in common are omitted from the result.
    """
    with out.publish() as version:
        losses_df = blend_exponent_losses(eval_df, blends, exponents, epsilon)
        return select_best_exponents(version.write_reports(losses=losses_df)["losses"])


def submit_sharpened_blends(
    history: DataFrame,
    blends: Blends,
    exponents: Mapping[str, float],
    out: Folder,
    classes: Sequence[str] | None = None,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Publish each product blend raised to its own exponent, which defaults to 1.

    The exponents come from ``tune_blends`` or from the caller. Writes all the reports of
    ``submit_product_blends``, computed on the sharpened submissions.
    """
    exponent_rows = [(blend, float(exponents.get(blend, 1))) for blend in blends]

    def apply_exponents(df: DataFrame) -> DataFrame:
        df = join_literal_rows(
            df, exponent_rows, "blend STRING, exponent DOUBLE", "blend"
        )
        sharpened_df = sharpen_unclamped(df, "exponent", epsilon)
        return sharpened_df.select("blend", "id", "exponent", *score_columns(df))

    return submit_product_blends(
        history, blends, out, classes, apply_exponents, describe=True, epsilon=epsilon
    )


def describe_blend_steps(
    history: DataFrame,
    members: Sequence[Member],
    out: Folder,
    classes: Sequence[str] | None = None,
) -> DataFrame:
    """Publish product blend statistics after each member is added and for the final submission."""
    scores_df = _get_member_scores(
        history, sorted({member.model for member in members})
    )
    with out.publish() as version:
        steps_df = describe_steps(scores_df, members, classes or score_classes(history))
        return version.write_reports(steps=steps_df)["steps"]


def write_sum_blends(history: DataFrame, blends: Blends, out: Folder) -> DataFrame:
    """Publish the element-wise sums and means of the latest member scores for each blend.

    Reports ids scored by only some members, and members with no rows.
    """
    scores_df = _get_member_scores(history, listed_models(blends))
    with out.publish() as version:
        blended_df = (version / "scores").write_table(sum_blends(scores_df, blends))
        version.write_reports(**_build_coverage_reports(blended_df, history, blends))
    return complete_rows(blended_df)


def blend_score_files(
    lines_df: DataFrame,
    out: Folder,
    classes: Sequence[str] = CLASSES,
    model_per_file: bool = False,
) -> DataFrame:
    """Load score files into ``out/loaded`` and publish the product blend of all their models.

    The files have no timestamps, so an id duplicated within a model is ambiguous and is excluded,
    as is an id missing from any model. Duplicate and missing ids are reported per model, along
    with the submission's class totals.
    """
    loaded_df = load_scores(lines_df, out / "loaded", classes, model_per_file).scores
    models = collect_distinct_names(loaded_df)
    with persisted(
        count_rows_per_key(loaded_df)
    ) as scores_df, out.publish() as version:
        products_df = product_blends(
            get_latest_in_id_buckets(scores_df.filter("n_rows = 1")), {"all": models}
        )
        blended_df = (version / "scores").write_table(
            complete_rows(products_df).drop("blend")
        )
        version.write_reports(
            class_totals=write_submission(blended_df, version / "submission", classes),
            missing_ids=find_missing_ids(
                scores_df.join(blended_df, "id", "left_anti"), models
            ),
            repeated_ids=find_duplicate_ids(scores_df),
        )
    return blended_df


def _get_member_scores(history: DataFrame, models: Sequence[str]) -> DataFrame:
    return get_latest_valid_scores(
        get_latest_in_id_buckets(filter_by_models(history, models))
    )


def _build_coverage_reports(
    blended_df: DataFrame, history: DataFrame, blends: Blends
) -> dict[str, DataFrame]:
    return {
        "incomplete_ids": incomplete_ids(blended_df),
        "absent_members": absent_members(history, blends),
    }
