"""Train/holdout splits for tables with unique ids.

Each split adds the boolean column ``held_out``. The result depends only on the ids and the seed,
not on partitioning or row order, so it is deterministic across reruns and recomputed partitions.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from scoreloom.functions import sql
from scoreloom.operators.ranks import kth_smallest

SEED = 42


def uniform_hash_expr(seed: int) -> str:
    """Return SQL that hashes ``id`` to [0, 1) from the first 32 bits of ``md5(<seed>:<id>)``."""
    return f"(bigint(conv(left(md5(concat('{seed:d}:', id)), 8), 16, 10)) / {sql.double(2**32)})"


def random_holdout(rows: DataFrame, share: float = 0.25, seed: int = SEED) -> DataFrame:
    """Hold out about ``share`` of the rows, assigning each row independently."""
    is_held_out = f"{uniform_hash_expr(seed)} < {sql.double(_to_exact_fraction(share))}"
    return sql.with_exprs(rows, {"held_out": is_held_out})


def exact_holdout(rows: DataFrame, share: float = 0.25, seed: int = SEED) -> DataFrame:
    """Hold out a uniform random sample of exactly ``floor(share * N)`` rows.

    The rows with the lowest id hashes are selected. For a given seed, xxHash64 is one-to-one on
    64-bit integers, so there are no ties at the cutoff.
    """
    is_held_out = _lowest_n_condition(
        rows,
        f"xxhash64({seed:d}L, bigint(id))",
        int(_to_exact_fraction(share) * rows.count()),
    )
    return sql.with_exprs(rows, {"held_out": is_held_out})


def ordered_holdout(
    rows: DataFrame, n_leading: int | None = None, share: float = 0.25
) -> DataFrame:
    """Hold out all but the ``n_leading`` lowest ids (default: ``floor((1 - share) * N)``)."""
    if n_leading is None:
        n_leading = int((1 - _to_exact_fraction(share)) * rows.count())
    elif n_leading < 0:
        raise ValueError(f"n_leading must not be negative, got {n_leading}")
    else:
        n_leading = min(n_leading, rows.count())
    return sql.with_exprs(
        rows, {"held_out": f"NOT {_lowest_n_condition(rows, 'id', n_leading)}"}
    )


def _lowest_n_condition(rows: DataFrame, order_expr: str, n_rows: int) -> str:
    return (
        f"({order_expr} <= {kth_smallest(rows, order_expr, n_rows)})"
        if n_rows
        else "false"
    )


def _to_exact_fraction(share: float) -> Fraction:
    """Convert ``share`` to an exact fraction, so that 0.29 of 100 rows is 29 and not 28.999..."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie in [0, 1], got {share}")
    return Fraction(str(share))
