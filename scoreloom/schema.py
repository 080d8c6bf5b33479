"""The two table schemas shared by all operators.

A *score table* has an ``id``, often a ``model``, and one double column per class, named
``class_1``, ``class_2``, ... by position. Class names appear only in labels and CSV headers.

A *count table* has an ``id``, one column per feature and, when labelled, a ``target``.
"""

import re

from pyspark.sql import DataFrame

_CLASS_COLUMN = re.compile(r"class_\d+")


def class_names(n_classes: int, pad: int = 1) -> list[str]:
    """Return ``Class_1``, ``Class_2``, ..., with numbers zero-padded to at least ``pad`` digits."""
    return [f"Class_{number:0{pad}d}" for number in range(1, n_classes + 1)]


# Dimensions of the standard tables, used as defaults when no table or header specifies them.
N_FEATURES = 93
CLASSES = tuple(class_names(9))


def numbered_columns(prefix: str, count: int) -> list[str]:
    """Return the column names ``<prefix>_1`` to ``<prefix>_<count>``."""
    return [f"{prefix}_{number}" for number in range(1, count + 1)]


def score_columns(scores: DataFrame) -> list[str]:
    """Return the class columns of a score table, in class order."""
    actual_cols = {name for name in scores.columns if _CLASS_COLUMN.fullmatch(name)}
    expected_cols = numbered_columns("class", len(actual_cols))
    if not actual_cols or actual_cols != set(expected_cols):
        raise ValueError(
            f"expected columns class_1, class_2, ... but found {scores.columns}"
        )
    return expected_cols


def score_classes(scores: DataFrame) -> list[str]:
    """Return the default class names for a score table."""
    return class_names(len(score_columns(scores)))


def template_classes(template: DataFrame) -> list[str]:
    """Return the class names defined by a template's header, in order.

    Stored tables have lower-case column names, so a column ``class_3`` maps to ``Class_3``.
    Any other column name is used as the class name unchanged.
    """
    return [
        name.capitalize() if _CLASS_COLUMN.fullmatch(name) else name
        for name in template.columns
        if name != "id"
    ]


def feature_columns(counts: DataFrame) -> list[str]:
    """Return the feature columns of a count table, in schema order."""
    return [name for name in counts.columns if name not in ("id", "target")]
