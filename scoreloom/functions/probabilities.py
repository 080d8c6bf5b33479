"""Finiteness checks and clipping that keep logarithms and divisions of scores numerically safe."""

from collections.abc import Iterable

from scoreloom.functions.sql import double

EPSILON = 1e-15


def is_finite(x: str) -> str:
    """Check that ``x`` is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({x}) < double('Infinity'))"


def all_finite(scores: Iterable[str]) -> str:
    """Check that every score is finite. The result is never null.

    Multiplying by zero gives zero only for finite values. A single product generates far less code
    than one check per score, which keeps stages small enough for whole-stage codegen.
    """
    return f"coalesce({' * '.join(['0D', *scores])} = 0D, false)"


def clamp(x: str, epsilon: float = EPSILON) -> str:
    """Clamp a score to ``[epsilon, 1 - epsilon]``. Assumes it is neither null nor NaN."""
    if not 0 < epsilon < 0.5:
        raise ValueError(f"epsilon must lie between 0 and 0.5, got {epsilon}")
    return _clip(x, epsilon, 1 - epsilon)


def clip(x: str, low: float = 0.0, high: float = 1.0) -> str:
    """Clip a score to ``[low, high]``, preserving null and NaN."""
    return _propagate_missing(x, _clip(x, low, high))


def safe_log(x: str, limit: float = 500.0) -> str:
    """Return ``ln(max(x, EPSILON))`` clipped to ``[-limit, limit]``, preserving null and NaN."""
    return _propagate_missing(
        x, _clip(f"ln(greatest({x}, {double(EPSILON)}))", -limit, limit)
    )


def _clip(x: str, low: float, high: float) -> str:
    return f"least({double(high)}, greatest({double(low)}, {x}))"


def _propagate_missing(x: str, result: str) -> str:
    """Preserve null and NaN, which ``least`` and ``greatest`` would silently turn into numbers."""
    return f"if({x} IS NULL OR isnan({x}), {x}, {result})"
