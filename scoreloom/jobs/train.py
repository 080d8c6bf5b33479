"""Train models from recipes and score new items with the published models."""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.jobs.inputs import (
    PreparedItems,
    TrainingData,
    checked_items,
    stored,
    with_features,
)
from scoreloom.ml.forest import ForestModel
from scoreloom.ml.network_learner import NetworkLearner, NetworkModel
from scoreloom.ml.predictor import Predictor
from scoreloom.ml.recipes import Recipe
from scoreloom.operators import blends, labels, losses
from scoreloom.operators.datasets import (
    pack_features,
    set_aside,
    usable,
    filter_known_classes,
)
from scoreloom.operators.scores import get_latest_in_id_buckets
from scoreloom.operators.splits import SEED, random_holdout
from scoreloom.operators.templates import align_test_split_to_template
from scoreloom.runtime import run_concurrently, persisted, spread, union_all
from scoreloom.sources.folders import Folder
from scoreloom.sources.submissions import write_csv, write_submission

log = logging.getLogger(__name__)

PREVIEW_ROWS = 30
# Small fits are dominated by Spark scheduling latency, so several can share the cluster well.
CONCURRENT_FITS = 5


def train_models(
    data: TrainingData, recipes: Mapping[str, Recipe], out: Folder, resume: bool = True
) -> dict[str, DataFrame]:
    """Train each recipe and publish its model, scores, submission and reports in ``out/<name>``.

    Recipes train concurrently, and those with the same features share them. With ``resume``, a
    recipe already published with the same settings and inputs is skipped, and an interrupted
    network resumes from its last checkpoint. No submissions are written without a template.
    Returns each recipe's scores for both splits.
    """
    with checked_items(data, out) as items, ExitStack() as exit_stack:
        pending = {
            name: items.resumable(recipe, out / name) if resume else recipe
            for name, recipe in recipes.items()
            if not (resume and (out / name).is_finished(items.settings(recipe)))
        }
        log.info(
            "training %d of %d recipes: %s",
            len(pending),
            len(recipes),
            ", ".join(pending),
        )
        prepared = _prepare_recipe_items(pending, items.rows, data, exit_stack)
        runs = [
            partial(
                _train_and_publish,
                recipe,
                prepared[name],
                out / name,
                items.settings(recipe),
            )
            for name, recipe in pending.items()
        ]
        run_concurrently(out.spark, runs, CONCURRENT_FITS)
    return {name: ((out / name).current() / "scores").read_table() for name in recipes}


def score_items(training_dir: Folder, counts: DataFrame, out: Folder) -> DataFrame:
    """Score a count table with the latest model in ``training_dir`` and write a submission.

    Reports the class totals written and the items that could not be scored.
    """
    predictor = Predictor.load(training_dir.current() / "model")
    with out.publish() as version:
        scores = (version / "scores").write_table(predictor.score(counts))
        version.write_reports(
            class_totals=write_submission(
                scores, version / "submission", predictor.classes
            ),
            set_aside=set_aside(pack_features(counts, predictor.feature_names)),
        )
    return scores


def score_training_rows(data: TrainingData, recipe: Recipe, out: Folder) -> DataFrame:
    """Train a network and publish the labelled rows as CSV with their predicted classes.

    Returns the rows with their raw outputs, excluding the counts.
    """
    with checked_items(data, out) as items, out.publish(
        items.settings(recipe)
    ) as version:
        train_df = items.rows.filter("split = 'train'").selectExpr(
            "*", "features AS counts"
        )
        with with_features(train_df, recipe.features, data) as prepared:
            predictor = prepared.fit(items.resumable(recipe, out))
            scores = _mark_held_out(predictor.score_prepared(prepared.rows), recipe)
            decode = (
                labels.decode_ordinal
                if "score" in scores.columns
                else labels.decode_top_class
            )
            predictions_df = (version / "scores").write_table(
                decode(scores, data.classes)
            )
        count_exprs = [
            f"counts[{index}] AS {sql.identifier(name)}"
            for index, name in enumerate(data.feature_names)
        ]
        wide_df = predictions_df.selectExpr(
            "id", *count_exprs, "target", "target_i", "predicted_i", "predicted"
        )
        run_concurrently(
            out.spark,
            [
                lambda: write_csv(wide_df, version / "scored_rows"),
                lambda: predictor.save(version / "model"),
            ],
        )
    return predictions_df.drop("split", "code", "counts")


def trace_training(data: TrainingData, recipe: Recipe, out: Folder) -> DataFrame:
    """Train a network, publish the model from its best epoch, and return the learning curve."""
    with checked_items(data, out) as items:
        with with_features(items.rows, recipe.features, data) as prepared:
            predictor = prepared.fit(items.resumable(recipe, out))
    with out.publish(items.settings(recipe)) as version:
        predictor.save(version / "model")
        curve = predictor.model.learning_curve(out.spark)
        version.write_reports(learning_curve=curve)
    return curve


def compare_on_holdout(
    data: TrainingData,
    recipes: Mapping[str, Recipe],
    out: Folder,
    holdout_fraction: float = 0.25,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate each recipe, and the product ``blend`` of all recipes, on a random holdout set.

    Both the models and the feature statistics are fitted without the holdout to avoid leakage.
    Reports each model's holdout losses.
    """
    valid_df = filter_known_classes(usable(pack_features(data.train)), data.classes)
    flagged_df = random_holdout(spread(valid_df), holdout_fraction, seed)
    split_df = flagged_df.selectExpr(
        "if(held_out, 'test', 'train') AS split", *valid_df.columns
    )
    with out.publish() as version:
        with (
            persisted(split_df) if data.cacheable else stored(split_df)
        ) as items, ExitStack() as exit_stack:
            prepared = _prepare_recipe_items(recipes, items, data, exit_stack)

            def score_holdout(name: str) -> DataFrame:
                holdout_df = prepared[name].rows.filter("split = 'test'").drop("split")
                scores = prepared[name].fit(recipes[name]).score_prepared(holdout_df)
                saved_scores = (version / "scores" / name).write_table(scores)
                return saved_scores.selectExpr(f"{sql.string(name)} AS model", "*")

            runs = [partial(score_holdout, name) for name in recipes]
            model_scores = run_concurrently(out.spark, runs, CONCURRENT_FITS)

        label_aggs = {name: f"any_value({name})" for name in ("target", "code")}
        member_scores = get_latest_in_id_buckets(union_all(model_scores))
        blended_df = blends.product_blends(
            member_scores, {"blend": list(recipes)}, also=label_aggs
        )
        blended_df = blends.complete_rows(blended_df).withColumnRenamed(
            "blend", "model"
        )
        scores = union_all([*model_scores, (version / "blend").write_table(blended_df)])
        version.write_reports(losses=losses.loss_report(scores))
    return scores.drop("code")


def _prepare_recipe_items(
    recipes: Mapping[str, Recipe],
    items: DataFrame,
    data: TrainingData,
    exit_stack: ExitStack,
) -> dict[str, PreparedItems]:
    """Prepare each recipe's items, fitting and caching each distinct transform chain once.

    Each distinct set of shards is also cached once, until all recipes finish. Spark shares one
    cache entry between identical plans, so the first network to unpersist its shards would
    otherwise evict them for the others too.
    """
    chains = dict.fromkeys(recipe.features for recipe in recipes.values())
    prepared = {
        chain: exit_stack.enter_context(with_features(items, chain, data))
        for chain in chains
    }
    shard_cache = {}

    def get_recipe_items(recipe: Recipe) -> PreparedItems:
        recipe_items = prepared[recipe.features]
        learner = recipe.learner
        if not isinstance(learner, NetworkLearner):
            return recipe_items
        if (
            key := (recipe.features, learner.held_out, learner.training.layout)
        ) not in shard_cache:
            shard_cache[key] = exit_stack.enter_context(
                recipe_items.sharded_for(learner)
            )
        return replace(recipe_items, shards=shard_cache[key])

    return {name: get_recipe_items(recipe) for name, recipe in recipes.items()}


def _mark_held_out(scores: DataFrame, recipe: Recipe) -> DataFrame:
    holdout_condition = (
        recipe.learner.held_out
        if isinstance(recipe.learner, NetworkLearner)
        else "false"
    )
    return scores.selectExpr(
        "*", f"split = 'train' AND {holdout_condition} AS held_out"
    )


def _train_and_publish(
    recipe: Recipe, prepared: PreparedItems, out: Folder, settings: str
) -> None:
    predictor = prepared.fit(recipe)
    data = prepared.data
    outputs = _mark_held_out(
        predictor.score_items(prepared.counts, prepared.rows), recipe
    )
    with out.publish(settings) as version:
        scores, _ = run_concurrently(
            out.spark,
            [
                lambda: (version / "scores").write_table(outputs),
                lambda: predictor.save(version / "model"),
            ],
        )
        reports = _build_training_reports(scores.filter("split = 'train'"), predictor)
        steps = [partial(version.write_reports, **reports)]
        if data.template is not None:
            steps.append(partial(_publish_submission, scores, recipe, data, version))
        run_concurrently(out.spark, steps)


def _build_training_reports(
    train_scores: DataFrame, predictor: Predictor
) -> dict[str, DataFrame]:
    round_exprs = {name: f"round({name}, 3)" for name in losses.LOSSES}
    reports = {
        "training_logloss": losses.logloss(train_scores, by=[]),
        "training_losses": sql.with_exprs(
            losses.loss_report(train_scores, by=[]), round_exprs
        ),
        "training_preview": train_scores.orderBy("id").limit(PREVIEW_ROWS),
    }
    if isinstance(predictor.model, NetworkModel):
        reports["learning_curve"] = predictor.model.learning_curve(
            train_scores.sparkSession
        )
    if isinstance(predictor.model, ForestModel):
        reports["tree_sizes"] = predictor.model.tree_sizes()
    return reports


def _publish_submission(
    scores: DataFrame, recipe: Recipe, data: TrainingData, version: Folder
) -> None:
    test_scores = scores.filter("split = 'test'")
    submission_df = (
        align_test_split_to_template(test_scores, data.template)
        if recipe.template_ids
        else test_scores
    )
    version.write_reports(
        class_totals=write_submission(
            submission_df, version / "submission", data.classes
        ),
        unscored_ids=data.template.select("id").join(test_scores, "id", "left_anti"),
    )
