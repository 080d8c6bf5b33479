"""Convert wide count tables to *items*: an ``id``, optional ``target``, and ``features`` array.

An item is *usable* when all its counts are non-null and non-negative.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.functions.counts import is_usable
from scoreloom.functions.labels import encode_label, one_hot_encode
from scoreloom.schema import feature_columns


def to_count_table(
    table: DataFrame,
    id_column: str | int = 0,
    target_column: str | int | None = -1,
    features: Sequence[str | int] | None = None,
) -> DataFrame:
    """Convert a table to the count table schema, selecting columns by name or position.

    By default the first column is the id, the last the target, and all others are features. Pass
    ``target_column=None`` for an unlabelled table.
    """

    def resolve_column(name_or_index: str | int) -> str:
        return sql.identifier(
            table.columns[name_or_index]
            if isinstance(name_or_index, int)
            else name_or_index
        )

    id_cols = [resolve_column(id_column)]
    target_cols = [] if target_column is None else [resolve_column(target_column)]
    if features is None:
        features = [
            name
            for name in table.columns
            if resolve_column(name) not in id_cols + target_cols
        ]
    return table.selectExpr(
        *[f"bigint({name}) AS id" for name in id_cols],
        *map(resolve_column, features),
        *[f"string({name}) AS target" for name in target_cols],
    )


def pack_features(
    counts: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Combine the feature columns of a count table (all of them by default) into one array."""
    features = features or feature_columns(counts)
    other_cols = [
        sql.identifier(name) for name in counts.columns if name not in features
    ]
    return counts.selectExpr(
        *other_cols, f"{sql.array(map(sql.identifier, features))} AS features"
    )


def usable(items: DataFrame) -> DataFrame:
    """Return only the usable items.

    Uses ``explode`` to emit each array once or not at all. Unlike with a filter, the optimiser
    neither inlines the array's construction into this step nor pushes a later predicate below it,
    where a model could receive a null count.
    """
    usable_features = f"explode(if({is_usable('features')}, array(features), NULL))"
    return sql.with_exprs(items, {"features": usable_features})


def filter_known_classes(labelled: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Keep rows whose target exactly matches a class, and add the class index as ``code``."""
    known = labelled.filter(sql.is_in("target", classes))
    return known.selectExpr("*", f"{encode_label('target', classes)} AS code")


def set_aside(
    items: DataFrame, classes: Sequence[str] | None = None, mark: str | None = None
) -> DataFrame:
    """Return each rejected id with its ``reason``. Targets are validated if classes are given.

    ``mark`` names an existing boolean column that flags the usable items.
    """
    is_unknown_label = (
        "false" if classes is None else f"{encode_label('target', classes)} IS NULL"
    )
    reasons_expr = f"""CASE
        WHEN NOT {mark or is_usable("features")} THEN array('unusable_counts')
        WHEN {is_unknown_label} THEN array('unknown_label')
    END"""
    return items.selectExpr("id", f"explode({reasons_expr}) AS reason")


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables with a leading ``split`` column, since their ids can overlap."""
    return train.selectExpr("'train' AS split", "*").unionByName(
        test.selectExpr("'test' AS split", "*"), allowMissingColumns=True
    )


def assemble_vectors(items: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return a feature vector and a one-hot label vector for each usable, labelled item."""
    return filter_known_classes(usable(items), classes).selectExpr(
        "id",
        "CAST(features AS ARRAY<DOUBLE>) AS inputs",
        f"{sql.array(one_hot_encode('code', len(classes)))} AS outputs",
    )
