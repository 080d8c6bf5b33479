"""Command-line interface with one subcommand per job, run on user-supplied paths."""

import logging
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions import sql
from scoreloom.functions.probabilities import EPSILON
from scoreloom.jobs import (
    blend,
    compare,
    delivered,
    ensembles,
    ingest,
    networks,
    prepare,
    refresh,
    retrain,
    submit,
    train,
)
from scoreloom.jobs.inputs import TrainingData
from scoreloom.ml.recipes import RECIPES, SYNC_ROWS, Recipe, dropout_network_recipe
from scoreloom.ml.saved_networks import read_networks
from scoreloom.operators import splits
from scoreloom.operators.blends import Blends, number_members, read_blends
from scoreloom.operators.labels import binarize
from scoreloom.operators.losses import Normalizer, prepare_evaluation_rows
from scoreloom.operators.scores import (
    collect_distinct_names,
    get_latest_scores,
    normalize,
    sharpen,
)
from scoreloom.plans.catalog import QUERIES
from scoreloom.runtime import fingerprint
from scoreloom.schema import CLASSES, N_FEATURES, template_classes
from scoreloom.session import create_cluster_session, create_local_session
from scoreloom.sources.bucketed_scores import (
    is_bucketed_folder,
    publish_bucketed,
    read_bucketed,
)
from scoreloom.sources.count_files import audit_count_files
from scoreloom.sources.deliveries import stream_folder
from scoreloom.sources.folders import Folder
from scoreloom.sources.keyed_table import KeyedTable
from scoreloom.sources.lines import read_lines
from scoreloom.sources.submissions import export_submission
from scoreloom.sources.tables import (
    is_parquet,
    read_counts,
    read_labelled,
    read_template,
)
from scoreloom.streaming import monitors, scoring, trained_models, upserts

# A command may return an exit status.
Command = Callable[[SparkSession, Namespace], int | None]

_ARGUMENT_SPECS = {
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "one of those listed below",
    },
    "data_dir": {"help": "a folder with the standard Parquet tables"},
    "files": {"nargs": "+", "help": "CSV files or folders of them"},
    "scores": {
        "nargs": "+",
        "help": "a .parquet or bucketed score table, or CSV files or folders",
    },
    "recipes": {
        "nargs": "+",
        "choices": RECIPES,
        "metavar": "RECIPE",
        "help": ", ".join(RECIPES),
    },
    "model": {"help": "a recipe's folder in the output of the train command"},
    "submission": {"help": "the folder of one submission"},
    "delivery": {"help": "a Parquet table of score rows with their written_at"},
    "layers": {"help": "a Parquet table of saved networks, one row per layer"},
    "inbox": {
        "help": "the folder in which Parquet files arrive; it must hold at least one"
    },
    "lists": {"help": "a Parquet table of blend, member_no and model"},
    "--interval": {
        "help": 'keep running, with a batch every "1 minute", say; default: catch up'
    },
    "--out": {"required": True, "help": "the folder to publish into"},
    "--save": {"help": "write the result to this Parquet folder instead of showing it"},
    "--train": {"required": True, "help": "the labelled counts, as CSV or .parquet"},
    "--test": {"required": True, "help": "the counts to score, as CSV or .parquet"},
    "--template": {
        "required": True,
        "help": "the submission template, as CSV or .parquet",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop unless the labels are exactly the classes",
    },
    "--classes": {
        "nargs": "+",
        "default": CLASSES,
        "help": "default: Class_1 to Class_9",
    },
    "--features": {
        "type": int,
        "default": N_FEATURES,
        "help": "the number of counts per item",
    },
    "--model-per-file": {
        "action": "store_true",
        "help": "each file, not each folder, is a model",
    },
    "--models": {"nargs": "+", "help": "the models to use; default: all"},
    "--name": {"help": "the name of the result; default: the current time"},
    "--exponent": {"type": float, "help": "sharpen the probabilities with this power"},
    "--epsilon": {
        "type": float,
        "help": "keep scores this far from 0 and 1; default: 1e-15",
    },
    "--describe": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "report quartiles",
    },
    "--tune-on": {
        "nargs": "+",
        "help": "the same models' scores for the items of --labels",
    },
    "--labels": {
        "help": "labelled counts that give the true classes, as CSV or .parquet"
    },
    "--truth": {
        "help": "a CSV file of scores or indicators whose best classes count as true"
    },
    "--target": {
        "default": "-1",
        "help": "the label column's name or position; default: the last",
    },
    "--encoded": {
        "help": "the name of the class code's column; default: encoded_<target>"
    },
    "--all-losses": {
        "action": "store_true",
        "help": "report all six losses of each model",
    },
    "--soft": {
        "action": "store_true",
        "help": "take probabilities, not top classes, for truth",
    },
    "--symmetric": {"action": "store_true", "help": "mirror the upper triangle"},
    "--method": {"choices": ("random", "exact", "ordered"), "default": "random"},
    "--share": {
        "type": float,
        "default": 0.25,
        "help": "the share of rows to hold out",
    },
    "--seed": {"type": int, "default": splits.SEED},
    "--leading": {
        "type": int,
        "help": "for an ordered split, the number of rows to keep",
    },
    "--members": {
        "type": int,
        "default": 20,
        "help": "the number of networks in the ensemble",
    },
    "--hidden": {
        "type": int,
        "nargs": "+",
        "default": (1024, 512, 256),
        "help": "their widths",
    },
    "--epochs": {"type": int, "default": 50, "help": "their number of epochs"},
    "--sync-rows": {
        "type": int,
        "default": SYNC_ROWS,
        "help": "a shard's rows between averagings",
    },
    "--trained": {
        "nargs": "+",
        "required": True,
        "help": "folders that the train command wrote",
    },
    "--buckets": {
        "type": int,
        "help": "the number of buckets; default: by the table's size",
    },
    "--recipes": {
        "nargs": "+",
        "choices": RECIPES,
        "metavar": "RECIPE",
        "default": list(RECIPES),
    },
    "--blend": {
        "nargs": "+",
        "default": retrain.DEFAULT_BLEND,
        "help": "the models to blend",
    },
}
_TRAINING_ARGS = ("--train", "--test", "--template", "--strict", "--out")
_ENSEMBLE_ARGS = ("--members", "--hidden", "--epochs", "--sync-rows")
_SCORE_ARGS = ("scores", "--model-per-file", "--classes", "--out")
_BLEND_ARGS = (*_SCORE_ARGS, "--models", "--name")
_STREAM_ARGS = ("inbox", "--interval", "--out")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a session if none is given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    if spark is None:
        spark = (
            create_local_session(options.local)
            if options.local
            else create_cluster_session("scoreloom")
        )
    return options.command(spark, options) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "scoreloom", description="Classify count tables and blend scores."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENT_SPECS[arg_name])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, arg_names)
        return command

    return register


@_register_command("query", "query", "data_dir", "--save")
def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a folder containing the standard tables."""
    result_df = QUERIES[options.query](spark, options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


@_register_command("audit-counts", "files", "--features")
def _audit_counts(spark: SparkSession, options: Namespace) -> None:
    """Show the count files with the most rejected lines."""
    audit_df = audit_count_files(read_lines(spark, options.files), options.features)
    audit_df.orderBy(audit_df.n_accepted - audit_df.n_lines, "path").show(
        100, truncate=False
    )


@_register_command("load-counts", "files", "--features", "--out")
def _load_counts(spark: SparkSession, options: Namespace) -> None:
    """Ingest count files into typed tables and quarantine invalid lines."""
    ingest.load_counts(
        read_lines(spark, options.files),
        _get_output_folder(spark, options),
        options.features,
    )


@_register_command("load-scores", "files", "--model-per-file", "--classes", "--out")
def _load_scores(spark: SparkSession, options: Namespace) -> None:
    """Ingest score files into a single table and quarantine invalid lines."""
    lines_df = read_lines(spark, options.files)
    ingest.load_scores(
        lines_df,
        _get_output_folder(spark, options),
        options.classes,
        options.model_per_file,
    )


@_register_command(
    "refresh", "files", "--train", "--target", "--encoded", "--classes", "--out"
)
def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Merge new labelled files into the training data and write a refreshed training table."""
    target = (
        int(options.target)
        if options.target.removeprefix("-").isdecimal()
        else options.target
    )
    existing_df = read_labelled(spark, options.train, target)
    out = _get_output_folder(spark, options)
    lines_df = read_lines(spark, options.files)
    refresh.refresh_training_table(
        lines_df, existing_df, out, options.classes, target, options.encoded
    )


@_register_command("check-labels", "--train", "--template", "--out")
def _check_labels(spark: SparkSession, options: Namespace) -> int:
    """Check that the labels exactly match the template's classes; exit with status 1 if not."""
    classes = template_classes(read_template(spark, options.template))
    result = prepare.check_label_domain(
        _read_labelled_counts(spark, options),
        classes,
        _get_output_folder(spark, options),
    )
    return int(not result.passed)


@_register_command(
    "split", "--train", "--method", "--share", "--seed", "--leading", "--out"
)
def _split(spark: SparkSession, options: Namespace) -> None:
    """Split labelled items into training and holdout sets."""
    labelled_df = _read_labelled_counts(spark, options)
    if options.method == "ordered":
        split_df = splits.ordered_holdout(labelled_df, options.leading, options.share)
    else:
        split_fn = (
            splits.exact_holdout if options.method == "exact" else splits.random_holdout
        )
        split_df = split_fn(labelled_df, options.share, options.seed)
    prepare.write_split(split_df, _get_output_folder(spark, options))


@_register_command("train", "recipes", *_TRAINING_ARGS)
def _train(spark: SparkSession, options: Namespace) -> None:
    """Train each recipe and write its submission, skipping completed recipes."""
    recipes = {name: RECIPES[name] for name in options.recipes}
    train.train_models(
        _load_training_data(spark, options), recipes, _get_output_folder(spark, options)
    )


@_register_command("ensemble", *_TRAINING_ARGS, *_ENSEMBLE_ARGS)
def _ensemble(spark: SparkSession, options: Namespace) -> None:
    """Train dropout networks and write the sum of their probabilities."""
    data = _load_training_data(spark, options)
    recipe = _build_ensemble_recipe(options)
    ensembles.train_ensemble(
        data, recipe, _get_output_folder(spark, options), options.members
    )


@_register_command("retrain", *_TRAINING_ARGS, *_ENSEMBLE_ARGS, "--recipes", "--blend")
def _retrain(spark: SparkSession, options: Namespace) -> None:
    """Train and compare all models, then blend the selected ones into the final submission."""
    retrain.retrain(
        _load_training_data(spark, options),
        _get_output_folder(spark, options),
        recipes={name: RECIPES[name] for name in options.recipes},
        ensemble=_build_ensemble_recipe(options),
        n_members=options.members,
        blend=options.blend,
    )


@_register_command("score", "model", "--test", "--out")
def _score(spark: SparkSession, options: Namespace) -> None:
    """Score new items with a trained model."""
    counts_df = read_counts(spark, options.test, labelled=False)
    train.score_items(
        Folder(spark, options.model), counts_df, _get_output_folder(spark, options)
    )


@_register_command("score-files", "files", "--trained", "--out")
def _score_files(spark: SparkSession, options: Namespace) -> None:
    """Score count files with trained models and quarantine invalid lines."""
    models = _find_trained_models(spark, options)
    delivered.score_count_files(
        read_lines(spark, options.files), models, _get_output_folder(spark, options)
    )


@_register_command(
    "score-networks", "layers", "--train", "--test", "--classes", "--out"
)
def _score_networks(spark: SparkSession, options: Namespace) -> None:
    """Write the raw outputs of saved networks, using TF-IDF fitted on the training counts."""
    saved_networks = read_networks(spark.read.parquet(options.layers))
    labelled_df = _read_labelled_counts(spark, options)
    counts_df = read_counts(spark, options.test, labelled=False)
    networks.score_with_networks(
        saved_networks,
        labelled_df,
        counts_df,
        options.classes,
        _get_output_folder(spark, options),
    )


@_register_command("upsert", "delivery", "--out")
def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert a batch of score rows into a table of each model's latest scores."""
    updates_df = spark.read.parquet(options.delivery)
    KeyedTable(_get_output_folder(spark, options)).merge(
        f"{options.delivery}: {fingerprint(updates_df)}", updates_df
    )


@_register_command("bucket", *_SCORE_ARGS, "--buckets")
def _bucket(spark: SparkSession, options: Namespace) -> None:
    """Write the latest scores bucketed by id, so that blends and comparisons avoid a shuffle."""
    publish_bucketed(
        _load_input_scores(spark, options),
        _get_output_folder(spark, options),
        options.buckets,
    )


@_register_command("align", *_SCORE_ARGS, "--template")
def _align(spark: SparkSession, options: Namespace) -> None:
    """Write each model's unmodified scores for exactly the ids in the template."""
    scores_df = _load_input_scores(spark, options)
    template_df = read_template(spark, options.template)
    submit.submit_on_template(
        scores_df, template_df, _get_output_folder(spark, options)
    )


@_register_command(
    "submit", *_SCORE_ARGS, "--name", "--exponent", "--epsilon", "--describe"
)
def _submit(spark: SparkSession, options: Namespace) -> None:
    """Normalize each model's scores to probabilities and write them as a submission."""
    normalizer = _normalizer(options) or normalize
    scores_df = _load_input_scores(spark, options)
    out = _get_output_folder(spark, options)
    submit.submit(
        scores_df, out, options.name, options.classes, normalizer, options.describe
    )


@_register_command("blend", *_BLEND_ARGS, "--exponent", "--epsilon", "--describe")
def _blend(spark: SparkSession, options: Namespace) -> None:
    """Write the product of several models' probabilities as one submission."""
    scores_df = _load_input_scores(spark, options)
    out = _get_output_folder(spark, options)
    postprocess_args = _normalizer(options), options.describe
    blend.blend_models(
        scores_df, out, options.models, options.name, options.classes, *postprocess_args
    )


@_register_command(
    "tune-blend", *_BLEND_ARGS, "--tune-on", "--labels", "--exponent", "--epsilon"
)
def _tune_blend(spark: SparkSession, options: Namespace) -> None:
    """Write a product blend sharpened by a given exponent or one tuned on labelled items."""
    if options.exponent is None and not (options.tune_on and options.labels):
        raise SystemExit("tune-blend needs --tune-on and --labels, or --exponent")
    scores_df = _load_input_scores(spark, options)
    out = _get_output_folder(spark, options)
    blends = _build_blend_spec(scores_df, options)
    (name,) = blends
    epsilon = EPSILON if options.epsilon is None else options.epsilon
    if options.exponent is None:
        tuning_scores_df = get_latest_scores(
            _read_scores(options.tune_on, out / "loaded_for_tuning", options)
        )
        labelled_df = read_counts(spark, options.labels, labelled=True)
        eval_df = prepare_evaluation_rows(
            tuning_scores_df, labelled_df, options.classes
        )
        exponents = blend.tune_blends(
            eval_df, blends, out / name / "tuning", epsilon=epsilon
        )
    else:
        exponents = {name: options.exponent}
    blend.submit_sharpened_blends(
        scores_df, blends, exponents, out / name, options.classes, epsilon
    )


@_register_command("blend-steps", *_BLEND_ARGS)
def _blend_steps(spark: SparkSession, options: Namespace) -> None:
    """Show a product blend's statistics after each member is added and for the final submission."""
    scores_df = _load_input_scores(spark, options)
    members = number_members(_build_blend_spec(scores_df, options))
    steps_df = blend.describe_blend_steps(
        scores_df, members, _get_output_folder(spark, options), options.classes
    )
    steps_df.orderBy("member_no", steps_df.stage.desc(), "label").show(
        100, truncate=False
    )


@_register_command("blend-files", "files", "--model-per-file", "--classes", "--out")
def _blend_files(spark: SparkSession, options: Namespace) -> None:
    """Blend all input score files and report each model's missing and duplicate ids."""
    lines_df = read_lines(spark, options.files)
    blend.blend_score_files(
        lines_df,
        _get_output_folder(spark, options),
        options.classes,
        options.model_per_file,
    )


@_register_command("compare", *_SCORE_ARGS, "--models", "--soft", "--symmetric")
def _compare(spark: SparkSession, options: Namespace) -> None:
    """Write the pairwise model disagreement matrix."""
    scores_df = _load_input_scores(spark, options)
    out = _get_output_folder(spark, options)
    compare.compare_models(
        scores_df, out, options.models, options.soft, options.symmetric
    )


@_register_command("rank", *_SCORE_ARGS, "--train", "--all-losses")
def _rank(spark: SparkSession, options: Namespace) -> None:
    """Rank models by their log loss on labelled items."""
    scores_df = _load_input_scores(spark, options)
    labelled_df = _read_labelled_counts(spark, options)
    out = _get_output_folder(spark, options)
    ranking_df = compare.rank_models(
        scores_df, labelled_df, out, options.classes, options.all_losses
    )
    ranking_df.orderBy("place").show(100, truncate=False)


@_register_command(
    "losses", "files", "--truth", "--labels", "--model-per-file", "--classes", "--out"
)
def _losses(spark: SparkSession, options: Namespace) -> None:
    """Report all six losses for score files, against ground truth or against each other."""
    if options.truth and options.labels:
        raise SystemExit("losses takes --truth or --labels, not both")
    out = _get_output_folder(spark, options)
    classes = options.classes
    truth_df = None
    if options.truth:
        truth_df = ingest.load_score_files([options.truth], out / "truth", classes)
    elif options.labels:
        truth_df = binarize(read_counts(spark, options.labels, labelled=True), classes)
    if truth_df is not None:
        truth_df = sql.with_exprs(
            truth_df, {"model": sql.string(options.truth or options.labels)}
        )
    lines_df = read_lines(spark, options.files)
    report_df = compare.report_file_losses(
        lines_df, out, truth_df, classes, options.model_per_file
    )
    report_df.orderBy("truth", "multiclass_loss").show(100, truncate=False)


@_register_command("export", "submission", "--out")
def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a small submission as a single CSV file."""
    export_submission(
        Folder(spark, options.submission), _get_output_folder(spark, options)
    )


@_register_command("watch-totals", *_STREAM_ARGS)
def _watch_totals(spark: SparkSession, options: Namespace) -> None:
    """Maintain hourly row counts and class totals over a stream of scores."""
    scores_df = _read_inbox_stream(spark, options)
    out = _get_output_folder(spark, options)
    monitors.monitor_class_totals(scores_df, out, options.interval).awaitTermination()


@_register_command("watch-logloss", *_STREAM_ARGS, "--train", "--classes")
def _watch_logloss(spark: SparkSession, options: Namespace) -> None:
    """Track each model's log loss over a stream of scores for labelled items."""
    inputs = (
        _read_inbox_stream(spark, options),
        _read_labelled_counts(spark, options),
        options.classes,
    )
    monitors.monitor_logloss(
        *inputs, _get_output_folder(spark, options), options.interval
    ).awaitTermination()


@_register_command("watch-idf", *_STREAM_ARGS)
def _watch_idf(spark: SparkSession, options: Namespace) -> None:
    """Maintain inverse document frequencies over a stream of items."""
    counts_df = _read_inbox_stream(spark, options)
    out = _get_output_folder(spark, options)
    monitors.monitor_idf(counts_df, out, options.interval).awaitTermination()


@_register_command("watch-items", *_STREAM_ARGS, "layers", "--train", "--classes")
def _watch_items(spark: SparkSession, options: Namespace) -> None:
    """Score a stream of items with saved networks."""
    tfidf = networks.fit_training_tfidf(_read_labelled_counts(spark, options))
    saved_networks = read_networks(spark.read.parquet(options.layers))
    inputs = (
        _read_inbox_stream(spark, options),
        tfidf,
        saved_networks,
        len(options.classes),
    )
    scoring.start_scoring_stream(
        *inputs, _get_output_folder(spark, options), options.interval
    ).awaitTermination()


@_register_command("watch-models", *_STREAM_ARGS, "--trained")
def _watch_models(spark: SparkSession, options: Namespace) -> None:
    """Score a stream of items with the latest version of each trained model."""
    inputs = (
        _read_inbox_stream(spark, options),
        _find_trained_models(spark, options),
        _get_output_folder(spark, options),
    )
    trained_models.score_with_models(*inputs, options.interval).awaitTermination()


@_register_command("watch-submissions", *_STREAM_ARGS, "--template")
def _watch_submissions(spark: SparkSession, options: Namespace) -> None:
    """Upsert each model's latest scores for the template's ids from a stream."""
    inputs = _read_inbox_stream(spark, options), read_template(spark, options.template)
    upserts.start_submission_upserts(
        *inputs, _get_output_folder(spark, options), options.interval
    ).awaitTermination()


@_register_command("watch-blends", *_STREAM_ARGS, "lists")
def _watch_blends(spark: SparkSession, options: Namespace) -> None:
    """Update product blends as new and revised member scores arrive."""
    inputs = _read_inbox_stream(spark, options), read_blends(
        spark.read.parquet(options.lists)
    )
    upserts.start_product_blend_upserts(
        *inputs, _get_output_folder(spark, options), options.interval
    ).awaitTermination()


def _read_inbox_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return stream_folder(spark, options.inbox)


def _build_ensemble_recipe(options: Namespace) -> Recipe:
    return dropout_network_recipe(options.hidden, options.epochs, options.sync_rows)


def _read_labelled_counts(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_counts(spark, options.train, labelled=True)


def _normalizer(options: Namespace) -> Normalizer | None:
    kwargs = {name: getattr(options, name) for name in ("exponent", "epsilon")}
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    return (
        partial(sharpen if "exponent" in kwargs else normalize, **kwargs)
        if kwargs
        else None
    )


def _get_output_folder(spark: SparkSession, options: Namespace) -> Folder:
    return Folder(spark, options.out)


def _find_trained_models(spark: SparkSession, options: Namespace) -> dict[str, Folder]:
    models = {
        folder.name: folder for folder in map(partial(Folder, spark), options.trained)
    }
    if len(models) < len(options.trained):
        raise SystemExit(
            "the folders of --trained name the models, so their names must differ"
        )
    return models


def _load_training_data(spark: SparkSession, options: Namespace) -> TrainingData:
    paths = (options.train, options.test, options.template)
    return TrainingData.from_files(spark, *paths, strict=options.strict)


def _load_input_scores(spark: SparkSession, options: Namespace) -> DataFrame:
    return _read_scores(
        options.scores, _get_output_folder(spark, options) / "loaded", options
    )


def _read_scores(paths: Sequence[str], out: Folder, options: Namespace) -> DataFrame:
    if all(map(is_parquet, paths)):
        return out.spark.read.parquet(*paths)
    if len(paths) == 1 and is_bucketed_folder(folder := Folder(out.spark, paths[0])):
        return read_bucketed(folder)
    models = getattr(options, "models", None)
    return ingest.load_score_files(
        paths, out, options.classes, options.model_per_file, models
    )


def _build_blend_spec(scores_df: DataFrame, options: Namespace) -> Blends:
    return {
        options.name
        or submit.timestamp_name(): options.models
        or collect_distinct_names(scores_df)
    }
