"""Command-line interface for the corpus operators.

Each command reads Parquet tables and publishes its result as a new version of ``--out``. That
folder can be the next command's input, so an interrupted pipeline can resume from its last
completed step.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.llm.bpe.columns import decode, encode
from scoreloom.llm.bpe.vocabulary import Vocabulary
from scoreloom.llm.decontamination import ContainmentSearch, drop_contaminated
from scoreloom.llm.exact_duplicates import ExactDeduplicator
from scoreloom.llm.extraction.pages import extract_main_text
from scoreloom.llm.fingerprints import fingerprint
from scoreloom.llm.near_duplicates.classes import drop_near_duplicates
from scoreloom.llm.near_duplicates.sketches import OrderMinHash
from scoreloom.llm.periodic_runs.runs import collapse_runs
from scoreloom.llm.preferences import format_preferences
from scoreloom.llm.quality.classifier import QualityClassifier
from scoreloom.llm.repeated_passages import drop_repeated_passages
from scoreloom.llm.token_files.dataset import write_token_files
from scoreloom.llm.url_filter import Rule, TemplateTree, generate_weak_labels
from scoreloom.llm.whitening import WhiteningModel
from scoreloom.session import create_cluster_session, create_local_session
from scoreloom.sources.folders import Folder
from scoreloom.sources.submissions import safe_folder_name

_ROWS_DIR = "rows"
_ARGUMENT_SPECS = {
    "table": {"help": "a Parquet table, or the --out of an earlier command"},
    "--out": {"required": True, "help": "the folder to publish into"},
    "--rule": {
        "action": "append",
        "nargs": 3,
        "default": [],
        "metavar": ("VERDICT", "HOST", "PATH"),
        "help": "allow or block a path of a host and its subdomains; may be repeated",
    },
    "--labelled": {
        "help": "a table of url and is_bad; default: labels from rules and the pages"
    },
    "--labels": {"required": True, "help": "a table of doc_id and quality, 0 or 1"},
    "--model": {"required": True, "help": "the --out of fit-quality"},
    "--min-score": {
        "type": float,
        "default": 0.5,
        "help": "the least score that is kept",
    },
    "--threshold": {
        "type": float,
        "default": 0.8,
        "help": "the share that a match must reach",
    },
    "--benchmark": {"required": True, "help": "a table of item_id and text"},
    "--rejected": {"required": True, "help": "the turns of the rejected conversations"},
    "--tokenizer": {"required": True, "help": "a tokenizer's JSON file"},
    "--components": {
        "type": int,
        "help": "the number of components to keep; default: all",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that ends each document",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    if spark is None:
        spark = (
            create_local_session(options.local)
            if options.local
            else create_cluster_session("scoreloom.llm")
        )
    options.command(
        read_rows(spark, options.table), Folder(spark, options.out), options
    )


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published at ``path``, falling back to a plain Parquet table."""
    return _resolve_table_folder(spark, path).read_table()


def _resolve_table_folder(spark: SparkSession, path: str) -> Folder:
    version = next(Folder(spark, path).versions(), None)
    return version / _ROWS_DIR if version else Folder(spark, path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "scoreloom.llm", description="Prepare text corpora for training."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, *arguments in (
        ("filter-urls", _filter_urls, "--rule", "--labelled"),
        ("extract", _extract),
        ("fit-quality", _fit_quality, "--labels"),
        ("keep-good", _filter_quality, "--model", "--min-score"),
        ("drop-copies", _drop_exact_duplicates),
        ("collapse-runs", _collapse_runs),
        ("deduplicate", _drop_near_duplicates, "--threshold"),
        ("cut-passages", _remove_repeated_passages),
        ("decontaminate", _decontaminate, "--benchmark", "--threshold"),
        ("fingerprint", _fingerprint),
        ("preferences", _format_preferences, "--rejected"),
        ("encode", _encode, "--tokenizer"),
        ("decode", _decode, "--tokenizer"),
        ("token-files", _write_token_shards, "--tokenizer", "--end-id"),
        ("whiten", _whiten, "--components"),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in ("table", *arguments, "--out"):
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])
    return parser


def _publish(rows: DataFrame, out: Folder) -> None:
    with out.publish() as version:
        (version / _ROWS_DIR).write_table(rows)


def _filter_urls(pages: DataFrame, out: Folder, options: Namespace) -> None:
    """Filter rows by url using the rules, falling back to learned path templates."""
    rules = [Rule(*rule) for rule in options.rule]
    labels_path = options.labelled
    tree = TemplateTree.fit(
        read_rows(out.spark, labels_path)
        if labels_path
        else generate_weak_labels(pages, rules)
    )
    _publish(tree.judge(pages, rules).filter("verdict = 'allow'"), out)


def _extract(pages: DataFrame, out: Folder, options: Namespace) -> None:
    """Extract the main text of each page, renaming page_id to doc_id if there is no doc_id."""
    docs = extract_main_text(pages)
    _publish(
        (
            docs
            if "doc_id" in docs.columns
            else docs.withColumnRenamed("page_id", "doc_id")
        ),
        out,
    )


def _fit_quality(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Fit the quality classifier on labelled documents and publish it."""
    with out.publish() as version:
        QualityClassifier.fit(docs, read_rows(out.spark, options.labels)).save(version)


def _filter_quality(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Keep the documents that a fitted quality classifier accepts."""
    classifier = QualityClassifier.load(Folder(out.spark, options.model).current())
    _publish(classifier.keep_good(docs, options.min_score), out)


def _drop_exact_duplicates(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Drop exact duplicates. Reruns are incremental and hash only newly added files."""
    input_folder = _resolve_table_folder(out.spark, options.table)
    deduplicator = ExactDeduplicator(
        input_folder, out / "state" / safe_folder_name(input_folder.uri)
    )
    deduplicator.catch_up()
    _publish(deduplicator.kept_documents(), out)


def _collapse_runs(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Collapse consecutive repeats of a word sequence to a single occurrence."""
    _publish(collapse_runs(docs), out)


def _drop_near_duplicates(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Keep one document per cluster of near-duplicates."""
    _publish(drop_near_duplicates(docs, OrderMinHash(options.threshold)), out)


def _remove_repeated_passages(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Remove repeated passages of fifty words or more, keeping the first occurrence."""
    _publish(drop_repeated_passages(docs), out)


def _decontaminate(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Drop the documents that contain a benchmark item."""
    benchmark = read_rows(out.spark, options.benchmark)
    _publish(
        drop_contaminated(docs, benchmark, ContainmentSearch(options.threshold)), out
    )


def _fingerprint(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Compute the syncmer fingerprint of every document."""
    _publish(docs.select("doc_id", fingerprint("text").alias("fingerprint")), out)


def _format_preferences(chosen: DataFrame, out: Folder, options: Namespace) -> None:
    """Format chosen and rejected conversations as prompts with masked completions."""
    _publish(format_preferences(chosen, read_rows(out.spark, options.rejected)), out)


def _encode(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Add the token ids of every document."""
    _publish(encode(docs, Vocabulary.from_file(options.tokenizer)), out)


def _decode(rows: DataFrame, out: Folder, options: Namespace) -> None:
    """Add the text decoded from each row's token ids."""
    _publish(decode(rows, Vocabulary.from_file(options.tokenizer), readable=True), out)


def _write_token_shards(docs: DataFrame, out: Folder, options: Namespace) -> None:
    """Write the token ids of all documents as compressed, indexed shard files."""
    write_token_files(docs, out, options.tokenizer, options.end_id)


def _whiten(rows: DataFrame, out: Folder, options: Namespace) -> None:
    """Add whitened embeddings and save the fitted model alongside the output table."""
    model = WhiteningModel.fit(rows, options.components)
    with out.publish() as version:
        (version / _ROWS_DIR).write_table(model.transform(rows))
        model.save(version)
