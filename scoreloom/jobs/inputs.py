"""Shared training job setup: load and validate the three input tables, and prepare features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions import sql
from scoreloom.functions.counts import is_usable
from scoreloom.functions.labels import encode_label
from scoreloom.jobs.prepare import check_label_domain
from scoreloom.ml.features import FeatureChain, Transform
from scoreloom.ml.journal import CheckpointStore
from scoreloom.ml.network_learner import NetworkLearner
from scoreloom.ml.predictor import Predictor
from scoreloom.ml.recipes import Recipe
from scoreloom.ml.shards import Shards
from scoreloom.operators.datasets import pack_features, set_aside, union_splits
from scoreloom.runtime import (
    checkpoint_to_shared_dir,
    run_concurrently,
    fingerprint,
    persisted,
    spread,
    fits_in_cache,
)
from scoreloom.schema import feature_columns, template_classes
from scoreloom.sources.folders import Folder
from scoreloom.sources.tables import read_counts, read_template, table_path


@dataclass(frozen=True)
class TrainingData:
    """Labelled counts and their classes, plus optional test counts and a submission template.

    With ``strict``, a job fails unless the set of labels exactly matches the classes. Otherwise,
    rows with unknown labels are rejected and the job continues.
    """

    train: DataFrame
    classes: Sequence[str]
    test: DataFrame | None = None
    template: DataFrame | None = None
    strict: bool = False

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        train: str,
        test: str,
        template: str,
        strict: bool = False,
    ) -> TrainingData:
        """Load the three inputs from CSV files, directories of CSV files, or Parquet tables."""
        template_df = read_template(spark, template)
        return cls(
            read_counts(spark, train, labelled=True),
            template_classes(template_df),
            read_counts(spark, test, labelled=False),
            template_df,
            strict,
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> TrainingData:
        """From the tables ``train_counts``, ``test_counts`` and ``submission_template``."""
        table_names = ("train_counts", "test_counts", "submission_template")
        return cls.from_files(
            spark, *[table_path(folder, name) for name in table_names]
        )

    @property
    def feature_names(self) -> list[str]:
        return feature_columns(self.train)

    @cached_property
    def cacheable(self) -> bool:
        return fits_in_cache(*[df for df in (self.train, self.test) if df is not None])


class ValidatedItems(NamedTuple):
    """The valid train and test items, with a fingerprint that changes whenever the inputs do.

    ``rows`` has the columns ``split``, ``id``, ``target``, ``features`` and ``code``. ``code`` is
    the target's class index, and is null for test items and unknown labels.
    """

    rows: DataFrame
    fingerprint: str

    def settings(self, recipe: Recipe) -> str:
        """Return the key compared on restart to check whether a published model is up to date."""
        return f"{recipe.settings} on {self.fingerprint}"

    def resumable(self, recipe: Recipe, out: Folder) -> Recipe:
        """Return the recipe configured to checkpoint its fit on these items in ``out/progress``."""
        return recipe.with_journal(
            CheckpointStore(out / "progress", self.settings(recipe))
        )


@dataclass(frozen=True)
class PreparedItems:
    """Fitted feature transforms and the transformed items for training and scoring.

    ``counts`` holds the same items before transformation. ``shards`` holds a single copy of the
    training examples, shared by networks that use the same sharding.
    """

    data: TrainingData
    chain: FeatureChain
    rows: DataFrame
    counts: DataFrame
    shards: Shards | None = None

    @property
    def examples(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def n_features(self) -> int:
        return self.chain.n_outputs(len(self.data.feature_names))

    def sharded_for(self, learner: NetworkLearner) -> AbstractContextManager[Shards]:
        """Return a context manager that shards the training examples for ``learner``."""
        matrix_transform = self.chain.matrix_form
        examples = (
            self.counts.filter("split = 'train'") if matrix_transform else self.examples
        )
        return learner.shard(examples, self.n_features, matrix_transform)

    def fit(self, recipe: Recipe) -> Predictor:
        feature_names = self.data.feature_names
        classes = self.data.classes
        if self.shards is None:
            return Predictor.fit(
                recipe, self.chain, self.examples, feature_names, classes
            )
        model = recipe.learner.fit_shards(self.shards, self.n_features, len(classes))
        return Predictor(feature_names, classes, self.chain, model, recipe.normalize)


@contextmanager
def stored(items: DataFrame) -> Iterator[DataFrame]:
    """Materialize items to temporary files for the duration of a ``with`` block.

    Unlike cached arrays, the files are about as small as the count table, and much faster to read.
    """
    with Folder.scratch(items.sparkSession, "items") as scratch:
        yield scratch.write_table(items)


@contextmanager
def checked_items(data: TrainingData, out: Folder) -> Iterator[ValidatedItems]:
    """Validate both splits, publish the results in ``out/checks``, and yield the valid items.

    The fingerprint and label checks share one aggregation; a second pass lists rejected items.
    """
    train = pack_features(data.train)
    test = (
        train.limit(0)
        if data.test is None
        else pack_features(data.test, data.feature_names)
    )
    with _union_splits(train, test.select("id", "features"), data) as items:
        label_summary = _summarize_labels(items)
        inputs = (
            [label_summary]
            if data.template is None
            else [label_summary, data.template.select("id")]
        )
        train_summary = label_summary.filter("split = 'train'")
        checks_dir = out / "checks"
        input_fingerprint, domain_check, *_ = run_concurrently(
            out.spark,
            [
                lambda: f"{list(data.classes)} {fingerprint(*inputs)}",
                lambda: check_label_domain(
                    train_summary, data.classes, checks_dir / "labels", "n_rows"
                ),
                lambda: _validate_class_codes(train_summary, data),
                lambda: _report_rejected_items(
                    items, data.classes, checks_dir / "rows"
                ),
            ],
        )
        if data.strict and not domain_check.passed:
            raise ValueError(
                f"the labels are not exactly the classes: {domain_check.verdicts}"
            )
        yield ValidatedItems(
            items.filter("usable").drop("hash", "usable"), input_fingerprint
        )


@contextmanager
def with_features(
    items: DataFrame, kinds: Sequence[type[Transform]], data: TrainingData
) -> Iterator[PreparedItems]:
    """Fit the feature transforms on the training split and apply them to both splits.

    Feature statistics do not depend on labels, so the fit includes items with unknown labels.
    """
    chain = FeatureChain.fit(
        kinds, items.filter("split = 'train'"), len(data.feature_names)
    )
    eligible_df = items.filter("split = 'test' OR code IS NOT NULL")
    with persisted(chain.transform(eligible_df), data.cacheable) as transformed_df:
        yield PreparedItems(data, chain, transformed_df, eligible_df)


@contextmanager
def _union_splits(
    train: DataFrame, test: DataFrame, data: TrainingData
) -> Iterator[DataFrame]:
    """Union and materialize both splits so that feature packing and validation run only once.

    If the data is too large to cache, each split is stored separately so a fit reads only its own.
    """
    if data.cacheable:
        with persisted(
            _add_validation_columns(spread(union_splits(train, test)), data.classes)
        ) as items:
            yield items
    else:
        items = _add_validation_columns(
            union_splits(spread(train), spread(test)), data.classes
        )
        train, test = (
            items.filter(f"split = '{name}'").drop("split")
            for name in ("train", "test")
        )
        with stored(train) as train, stored(test) as test:
            yield union_splits(train, test)


def _add_validation_columns(items: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Add ``code``, ``hash`` and ``usable`` so that later checks need not rescan the counts."""
    encoded_df = items.selectExpr("*", f"{encode_label('target', classes)} AS code")
    return encoded_df.selectExpr(
        "*", "xxhash64(*) AS hash", f"{is_usable('features')} AS usable"
    )


def _summarize_labels(items: DataFrame) -> DataFrame:
    """Compute the row count and a checksum of all values for each split and label."""
    group_keys = ["split", "target", "code"]
    hashed_df = items.selectExpr(*group_keys, "CAST(hash AS DECIMAL(28)) AS hash")
    return checkpoint_to_shared_dir(
        sql.aggregate(
            hashed_df, group_keys, {"n_rows": "count(*)", "hash": "sum(hash)"}
        )
    )


def _validate_class_codes(labelled: DataFrame, data: TrainingData) -> None:
    """Check that each code identifies exactly one class and that the classes match the template.

    Outputs are named by position, so codes that differ from the template order would mislabel them.
    """
    classes = data.classes
    code_target_pairs = (
        labelled.filter("code IS NOT NULL").select("code", "target").distinct()
    )
    for code, target in code_target_pairs.collect():
        if classes[code] != target or classes.count(target) > 1:
            raise ValueError(
                f"code {code} does not single out the class {target!r} in {classes}"
            )
    if data.template is not None:
        expected_classes = template_classes(data.template)
        if [name.lower() for name in expected_classes] != [
            name.lower() for name in classes
        ]:
            raise ValueError(
                f"the classes {classes} are not those of the template, {expected_classes}"
            )


def _report_rejected_items(
    items: DataFrame, classes: Sequence[str], out: Folder
) -> None:
    train = items.filter("split = 'train'")
    test = items.filter("split = 'test'")
    rejected_df = union_splits(
        set_aside(train, classes, "usable"), set_aside(test, mark="usable")
    )
    with out.publish() as version:
        version.write_reports(set_aside=rejected_df)
