"""Parsing of score CSV files: an id column of any name, then the class columns in any order."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions import sql
from scoreloom.functions.probabilities import is_finite
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import checkpoint_to_shared_dir
from scoreloom.schema import CLASSES, numbered_columns
from scoreloom.sources import lines as text

_IS_CSV = "endswith(path, '.csv')"


def model_name_expr(model_per_file: bool) -> str:
    """Build a SQL expression for the model name: the file's ``path`` or its parent folder."""
    parent_expr = (
        "left(path, length(path) - length(substring_index(path, '/', -1)) - 1)"
    )
    return "path" if model_per_file else f"if(contains(path, '/'), {parent_expr}, path)"


def short_model_name_expr(
    spark: SparkSession, paths: Sequence[str], model_per_file: bool
) -> str:
    """Build ``model_name_expr`` without the folder prefix common to all listed CSV files."""
    files = text.list_files(spark, list(paths)).filter(_IS_CSV)
    model_expr = model_name_expr(model_per_file)
    min_max = files.selectExpr(
        f"nvl(min({model_expr}), '')", f"nvl(max({model_expr}), '')"
    ).first()
    return (
        f"substring({model_expr}, {os.path.commonprefix(list(min_max)).rfind('/') + 2})"
    )


def parse_score_lines(
    lines: DataFrame, classes: Sequence[str] = CLASSES, model_per_file: bool = False
) -> DataFrame:
    """Validate a table of numbered lines and parse each line into typed columns.

    Files in the same folder are part files of one ``model``, named after that folder; with
    ``model_per_file`` each file is a model named by its path. ``status`` is ``accepted``,
    ``header``, or the rejection reason: ``not_csv`` or ``bad_header`` for all lines of a file,
    otherwise ``blank``, ``wrong_width``, ``bad_value`` or ``not_finite``. Accepted lines have an
    ``id`` and their scores in class order, regardless of the column order in the file.
    """
    n_classes = len(classes)
    error_expr = text.line_fault(
        "line", str(n_classes + 1), text.DECIMAL_NUMBER, n_classes
    )
    status_expr = f"""CASE
        WHEN NOT {_IS_CSV} THEN 'not_csv'
        WHEN places IS NULL THEN 'bad_header'
        WHEN line_no = 1 THEN 'header'
        ELSE {error_expr}
    END"""
    values_expr = f"CAST({text.numeric_fields('line')} AS ARRAY<DOUBLE>)"
    all_finite = (
        f"{is_finite('array_min(numbers)')} AND {is_finite('array_max(numbers)')}"
    )
    parsed_df = (
        lookup_join(lines, _get_class_positions(lines, classes), ["path"], "left")
        .selectExpr("*", f"{status_expr} AS verdict")
        .selectExpr("*", f"if(verdict IS NULL, {values_expr}, NULL) AS numbers")
        .selectExpr(
            "*",
            f"coalesce(verdict, if({all_finite}, 'accepted', 'not_finite')) AS status",
        )
    )

    first_field = text.stripped("substring_index(line, ',', 1)")
    return parsed_df.selectExpr(
        "path",
        "line_no",
        "line",
        "status",
        f"{model_name_expr(model_per_file)} AS model",
        f"if(status = 'accepted', bigint({first_field}), NULL) AS id",
        *[
            f"if(status = 'accepted', numbers[places[{class_index}]], NULL) AS {column}"
            for class_index, column in enumerate(numbered_columns("class", n_classes))
        ],
    )


def _get_class_positions(lines: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the zero-based field index of each class, for every file with a valid header."""
    headers = text.header_lines(lines).selectExpr(
        "path", f"{text.fields('line')} AS names"
    )
    class_fields = f"slice(names, 2, {len(classes)})"
    positions_expr = f"transform({sql.string_array(classes)}, name -> int(array_position({class_fields}, name)))"
    return checkpoint_to_shared_dir(
        headers.filter(f"size(names) = {len(classes) + 1}")
        .selectExpr("path", f"{positions_expr} AS places")
        .filter("array_min(places) > 0")
    )
