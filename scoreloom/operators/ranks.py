"""Global row numbers and order statistics, without sorting a large table in a single task."""

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.operators.joins import lookup_join
from scoreloom.runtime import checkpoint_to_shared_dir

SINGLE_SORT_ROWS = 100_000
_HISTOGRAM_BITS = 14


def add_row_number(rows: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add a zero-based row number as ``output_col``, sorted by the unique column ``order_by``.

    Larger tables are range-partitioned and sorted, and each partition's row numbers are offset by
    the number of rows in the preceding partitions.
    """
    if rows.count() <= SINGLE_SORT_ROWS:
        return rows.selectExpr(
            "*", f"row_number() OVER (ORDER BY {order_by}) - 1L AS {output_col}"
        )
    sorted_rows = checkpoint_to_shared_dir(
        rows.orderBy(order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS position",
        )
    )
    partition_sizes = sql.aggregate(
        sorted_rows, ["range_no"], {"n": "count(*)", "beyond": "max(position) + 1"}
    )
    offsets = partition_sizes.selectExpr(
        "range_no", "sum(n) OVER (ORDER BY range_no) - beyond AS shift"
    )
    with_offsets = lookup_join(sorted_rows, offsets, ["range_no"])
    return with_offsets.selectExpr(*rows.columns, f"position + shift AS {output_col}")


def kth_smallest(rows: DataFrame, value_expr: str, k: int) -> int:
    """Return the ``k``-th smallest value (one-based) of a non-null 64-bit integer expression.

    Each pass builds a histogram of bounded size over the remaining range and narrows it to the bin
    that contains the target rank. No input row is shuffled, and five passes always suffice.
    """
    values = rows.selectExpr(f"bigint({value_expr}) AS value")
    n_rows, low, high = values.selectExpr(
        "count(*)", "min(value)", "max(value)"
    ).first()
    if not 1 <= k <= n_rows:
        raise ValueError(f"rank {k} is outside 1..{n_rows}")
    while low < high:
        shift = max((high - low).bit_length() - _HISTOGRAM_BITS, 0)
        binned = values.filter(f"value BETWEEN {low} AND {high}").selectExpr(
            "value", f"shiftright(value, {shift}) AS bin"
        )
        bins = sql.aggregate(
            binned,
            ["bin"],
            {"low": "min(value)", "high": "max(value)", "n": "count(*)"},
        )
        for _, low, high, n_in_bin in sorted(bins.collect()):
            if k <= n_in_bin:
                break
            k -= n_in_bin
    return low
