"""Upsert newly delivered labelled items into the training table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.functions.labels import one_hot_encode
from scoreloom.jobs.ingest import load_counts
from scoreloom.ml.features import FeatureChain, TfIdf
from scoreloom.operators.datasets import (
    pack_features,
    to_count_table,
    set_aside,
    usable,
    filter_known_classes,
)
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import run_concurrently
from scoreloom.schema import CLASSES, feature_columns
from scoreloom.sources.folders import Folder


def refresh_training_table(
    lines: DataFrame,
    labelled: DataFrame,
    out: Folder,
    classes: Sequence[str] = CLASSES,
    target: str | int = -1,
    encoded: str | None = None,
) -> DataFrame:
    """Upsert labelled count files into the existing items and publish a training table.

    An incoming line replaces the entire existing row with the same id. TF-IDF is refitted on all
    valid merged items and saved next to the table for ``FeatureChain.load``. The table contains the
    valid items with a known class: ``id``, ``delivered``, ``features``, the target, its code and
    its one-hot ``indicators``. Rejected items and lines are reported with their reasons.

    ``target`` is the name or index of the existing table's label column (default: the last column).
    ``encoded`` names the code column (default: ``encoded_<target>``). The inputs are not modified.
    Files accumulate in ``out/loaded`` across runs, and redelivered files are deduplicated.
    """
    target = labelled.columns[target] if isinstance(target, int) else target
    existing_df = to_count_table(labelled, "id", target)
    n_features = len(feature_columns(existing_df))
    loaded = load_counts(lines, out / "loaded", n_features)
    with out.publish() as version:
        updates_df = (version / "delivered").write_table(
            _get_latest_items(loaded.labelled)
        )
        items = _merged(pack_features(existing_df), updates_df)
        reports = {
            "set_aside": set_aside(items, classes),
            "quarantine": loaded.quarantine,
        }
        chain, _ = run_concurrently(
            out.spark,
            [
                lambda: FeatureChain.fit([TfIdf], usable(items), n_features),
                lambda: version.write_reports(**reports),
            ],
        )
        chain.save(version)
        training_df = chain.transform(
            filter_known_classes(usable(items), classes)
        ).selectExpr(
            "id",
            "delivered",
            "features",
            f"target AS {sql.identifier(target)}",
            f"code AS {sql.identifier(encoded or f'encoded_{target}')}",
            f"{sql.array(one_hot_encode('code', len(classes)))} AS indicators",
        )
        return (version / "items").write_table(training_df)


def _get_latest_items(accepted_df: DataFrame) -> DataFrame:
    """Return the latest line for each id as an item, ordered by path and line number.

    Partial aggregation removes duplicates before the shuffle.
    """
    aggregations = {
        "item": "max_by(struct(target, counts AS features), struct(path, line_no))"
    }
    return sql.aggregate(accepted_df, ["id"], aggregations).select("id", "item.*")


def _merged(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert by id. Only the update ids are joined, so a small update avoids a full shuffle."""
    unchanged_df = lookup_join(
        existing_df, updates_df.select("id"), ["id"], "left_anti"
    )
    return unchanged_df.selectExpr("*", "false AS delivered").unionByName(
        updates_df.selectExpr("*", "true AS delivered")
    )
