"""Shared helpers for sanitising text, building keys and adding columns to document tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

KEY_COLUMNS = ["doc", "version"]
MAX_DOC_ID = 2**63 - 1


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing nulls with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def sortable_doc_id() -> Column:
    """Return ``doc_id`` as a non-null column ``doc`` in which null ids sort last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("doc")


def document_key() -> list[Column]:
    """Build ``KEY_COLUMNS``, which identify and order documents despite null or duplicate ids."""
    return [sortable_doc_id(), xxhash64(coalesce("text", lit(""))).alias("version")]


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Add ``KEY_COLUMNS``, nesting the input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def with_struct_fields(
    rows: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the named fields of a struct as columns, computing the struct only once."""
    temp_col = _unused_column_name(rows.columns)
    fields = {name: col(temp_col)[name] for name in field_names}
    return rows.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns and add ``result_cols``."""
    temp_col = _unused_column_name(rows.schema["row"].dataType.names)
    struct = F.struct(*(value.alias(name) for name, value in result_cols.items()))
    fields = {name: col(temp_col)[name] for name in result_cols}
    return (
        rows.select("row.*", struct.alias(temp_col)).withColumns(fields).drop(temp_col)
    )


def _unused_column_name(existing_names: Iterable[str]) -> str:
    """Return a column name that cannot collide because it is longer than every existing name."""
    return "results".ljust(max(map(len, existing_names)) + 1, "_")
