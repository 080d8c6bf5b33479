"""Joins between a large, possibly skewed table and a lookup table.

These are the library's only broadcast joins, and each checks the size of what it broadcasts.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from scoreloom.functions import sql
from scoreloom.runtime import checkpoint_to_shared_dir, create_local_df

BROADCAST_BYTES = 64 * 1024**2
MAX_HOT_KEYS = 1000
# Estimate for a row's numeric fields and hash table entry; strings and arrays are counted separately.
_ROW_BYTES = 128
# Approximate upper bound on an array's or struct's in-memory size relative to its string form.
_NESTED_FACTOR = 4


def join_literal_rows(
    rows: DataFrame, entries: Iterable[Sequence], schema: str, on: str
) -> DataFrame:
    """Inner join to a list of literal rows, such as the models or the members of blends."""
    entries = list(entries)
    lookup = create_local_df(rows.sparkSession, entries, schema)
    size = sum(_ROW_BYTES + len(str(entry).encode()) for entry in entries)
    return _join_by_size(rows, lookup, [on], "inner", size)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join without sending all rows of a hot key to one task.

    The lookup table's size is estimated first, and it is broadcast if small. Otherwise both sides
    are shuffled, with the most frequent keys salted. Pass ``sized_like`` to estimate the size from
    a DataFrame that has the same keys and is cheaper to compute.
    """
    return _join_by_size(
        rows, lookup, list(on), how, _size(lookup if sized_like is None else sized_like)
    )


def _join_by_size(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str, size: int
) -> DataFrame:
    if size <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), on, how)
    return _salted_join(rows, lookup, on, how)


def _size(rows: DataFrame) -> int:
    size_exprs = [str(_ROW_BYTES)]
    for name, dtype in rows.dtypes:
        string_bytes = f"bigint(nvl(octet_length(string({sql.identifier(name)})), 0))"
        if dtype in ("string", "binary"):
            size_exprs.append(string_bytes)
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"{_NESTED_FACTOR} * {string_bytes}")
    return rows.selectExpr(f"nvl(sum({sql.total(size_exprs)}), 0)").first()[0]


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted into buckets that are small relative to an average partition.

    A key outside the ``MAX_HOT_KEYS`` most frequent holds under ``1 / MAX_HOT_KEYS`` of the rows.
    """
    n_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_key_counts = (
        rows.groupBy(*on).count().orderBy(desc("count")).limit(MAX_HOT_KEYS)
    )
    n_salts_expr = f"int(ceil({n_buckets} * count / sum(count) OVER ())) AS n_salts"
    hot_keys = broadcast(
        checkpoint_to_shared_dir(top_key_counts.selectExpr(*on, n_salts_expr))
    )

    # Duplicate rows have the same hash, so include the input partition id in the salt.
    row_hash = f"xxhash64(spark_partition_id(), {', '.join(map(sql.identifier, rows.columns))})"
    left = rows.join(hot_keys, on, "left").selectExpr(
        "*", f"pmod({row_hash}, nvl(n_salts, 1)) AS salt"
    )
    right = lookup.join(hot_keys, on, "left").selectExpr(
        "*", "explode(sequence(0L, nvl(n_salts, 1) - 1)) AS salt"
    )
    return (
        left.drop("n_salts")
        .join(right.drop("n_salts"), [*on, "salt"], how)
        .drop("salt")
    )
