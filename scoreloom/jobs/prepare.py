"""Prepare a labelled table for training: validation, label encoding, splits and feature fitting."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.ml.features import FeatureChain, Transform
from scoreloom.operators import labels
from scoreloom.operators.datasets import (
    assemble_vectors,
    pack_features,
    set_aside,
    union_splits,
    usable,
)
from scoreloom.runtime import run_concurrently, spread
from scoreloom.schema import feature_columns
from scoreloom.sources.folders import Folder
from scoreloom.sources.submissions import write_csv

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    """The pass/fail result of each rule in a check, and a DataFrame of detailed findings."""

    verdicts: dict[str, bool]
    findings: DataFrame

    @property
    def passed(self) -> bool:
        return all(self.verdicts.values())


def check_label_domain(
    labelled: DataFrame, classes: Sequence[str], out: Folder, weight: str = "1L"
) -> CheckResult:
    """Check that every label is a known class and that every class occurs."""
    with out.publish() as version:
        domain_df = labels.label_domain(labelled, classes, weight)
        findings = (version / "findings").write_table(domain_df)
        verdicts_df = findings.selectExpr(
            "every(status != 'unknown') AS labels_known",
            "every(status != 'unused') AS classes_used",
        )
        return _write_check_result(
            CheckResult(verdicts_df.first().asDict(), findings), version
        )


def check_label_encoding(
    labelled: DataFrame, classes: Sequence[str], out: Folder
) -> CheckResult:
    """Check that the class list is sorted and that each label encoding is consistent with it.

    An encoding passes when every code maps to the class at that index.
    """
    with out.publish() as version:
        findings = (version / "findings").write_table(
            labels.encoding_agreement(labelled, classes)
        )
        passed_by_encoding = dict(
            sql.aggregate(findings, ["encoding"], {"passed": "every(agrees)"}).collect()
        )
        verdicts = {
            f"{name}_encoding": passed_by_encoding.get(name, True)
            for name in labels.ENCODINGS
        }
        verdicts["classes_sorted"] = list(classes) == sorted(classes)
        return _write_check_result(CheckResult(verdicts, findings), version)


def binarize_labels(
    labelled: DataFrame, classes: Sequence[str], out: Folder, append: bool = False
) -> DataFrame:
    """Return class codes and one-hot indicators, and quarantine rows with unknown labels."""
    with out.publish() as version:
        version.write_reports(quarantine=labels.find_unknown_labels(labelled, classes))
    return labels.binarize(labelled, classes, append)


def assemble_dataset(
    counts: DataFrame, classes: Sequence[str], out: Folder
) -> DataFrame:
    """Return paired input and output vectors, and report rejected rows."""
    items = pack_features(counts)
    with out.publish() as version:
        version.write_reports(set_aside=set_aside(items, classes))
    return assemble_vectors(items, classes)


def write_split(split_df: DataFrame, out: Folder) -> DataFrame:
    """Publish a train/holdout split under ``rows``, partitioned by ``held_out``, with all columns."""
    with out.publish() as version:
        return (version / "rows").write_table(split_df, "held_out")


def fit_features(
    transform_types: Sequence[type[Transform]],
    train: DataFrame,
    out: Folder,
    test: DataFrame | None = None,
) -> FeatureChain:
    """Fit feature transforms on the valid training items and save them for downstream jobs.

    Reports rejected items, including those in ``test`` if it is provided.
    """
    items = pack_features(train)
    rejected_df = set_aside(items)
    if test is not None:
        rejected_df = union_splits(rejected_df, set_aside(pack_features(test)))
    with out.publish() as version:
        chain, _ = run_concurrently(
            out.spark,
            [
                lambda: FeatureChain.fit(
                    transform_types, spread(usable(items)), len(feature_columns(train))
                ),
                lambda: version.write_reports(set_aside=rejected_df),
            ],
        )
        chain.save(version)
    return chain


def decode_ordinal_scores(
    labelled: DataFrame, scores: DataFrame, classes: Sequence[str], out: Folder
) -> DataFrame:
    """Write every labelled row as CSV with its actual and regressor-predicted class codes."""
    joined_df = labelled.join(scores.select("id", "score"), "id", "left")
    decoded_df = labels.decode_ordinal(joined_df, classes).drop("score")
    with out.publish() as version:
        write_csv(decoded_df, version / "scored_rows")
    return decoded_df


def _write_check_result(result: CheckResult, version: Folder) -> CheckResult:
    version.write_json("verdicts.json", {"passed": result.passed, **result.verdicts})
    if not result.passed:
        log.warning(
            "label check failed: %s; findings are in %s", result.verdicts, version.path
        )
    return result
