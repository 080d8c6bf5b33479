"""SQL expressions over an item's count or feature array."""

from collections.abc import Sequence

from scoreloom.functions.sql import double, double_array


def is_usable(counts: str) -> str:
    """Check that every count is non-null and non-negative. The result is never null.

    ``array_min`` skips nulls, but ``array_contains`` returns null if it finds no match in an array
    that contains a null. Both support codegen, unlike higher-order functions.
    """
    return f"coalesce(array_min({counts}) >= 0 AND NOT array_contains({counts}, -1), false)"


def sqrt_shift(counts: str) -> str:
    """Compute ``sqrt(count + 3/8)`` element-wise. Null or negative counts become null."""
    return f"transform({counts}, c -> if(c >= 0, sqrt(c + 0.375D), NULL))"


def anscombe(values: str) -> str:
    """Apply the Anscombe transform, ``sqrt(4x + 1.5)``, element-wise.

    This gives Poisson counts approximately unit variance. Null or negative elements become null.
    """
    return f"transform({values}, x -> if(x >= 0, sqrt(4D * x + 1.5D), NULL))"


def weighted_l2_norm(values: str, weights: Sequence[float]) -> str:
    """Compute the L2 norm of the array after multiplying each element by its weight."""
    squares = f"zip_with({values}, {double_array(weights)}, (x, w) -> x * w * x * w)"
    return f"sqrt(aggregate({squares}, 0D, (total, square) -> total + square))"


def standardize(values: str, means: Sequence[float], scales: Sequence[float]) -> str:
    """Compute ``(x - mean) * scale`` element-wise."""
    return f"transform({values}, (x, i) -> (x - {double_array(means)}[i]) * {double_array(scales)}[i])"
