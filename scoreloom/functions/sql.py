"""Helpers for building SQL literals and expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite number as a double literal without losing precision."""
    return f"{float(value)!r}D"


def string(text: str) -> str:
    """Build a string literal, hex-encoded so escaping rules and parser settings cannot alter it."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def double_array(values: Iterable[float]) -> str:
    """Build an array literal of finite numbers."""
    return array(map(double, values))


def string_array(values: Iterable[str]) -> str:
    """Build an array literal that is typed ``ARRAY<STRING>`` even when empty."""
    return f"CAST({array(map(string, values))} AS ARRAY<STRING>)"


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over strings, in a form that supports predicate pushdown."""
    literals = ", ".join(map(string, allowed_values))
    return f"({value} IN ({literals}))" if literals else "false"


def total(terms: Iterable[str]) -> str:
    """Sum the terms from left to right."""
    return f"({' + '.join(terms)})"


def greatest_of(terms: Iterable[str]) -> str:
    """Return the maximum of one or more terms."""
    first, *rest = terms
    return f"greatest({', '.join([first, *rest])})" if rest else first


def with_exprs(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    columns = {name: identifier(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *[f"{expr} AS {identifier(name)}" for name, expr in columns.items()]
    )


def aggregate(
    df: DataFrame, group_cols: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by the given columns and compute one named aggregate per expression."""
    agg_exprs = [
        F.expr(f"{expr} AS {identifier(name)}") for name, expr in expressions.items()
    ]
    return df.groupBy(*group_cols).agg(*agg_exprs)


def expand_array_column(
    df: DataFrame, array_col: str, output_cols: Iterable[str]
) -> DataFrame:
    """Replace an array column with one column per element."""
    elements = [
        f"{array_col}[{index}] AS {name}" for index, name in enumerate(output_cols)
    ]
    return df.selectExpr("*", *elements).drop(array_col)
