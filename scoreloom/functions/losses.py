"""Element-wise loss terms, where ``y`` is the class indicator and ``p`` the predicted probability."""

from scoreloom.functions.probabilities import EPSILON
from scoreloom.functions.sql import double


def negative_log_likelihood(p: str) -> str:
    """Return ``-ln(p)`` for the true class, flooring ``p`` at ``EPSILON`` to keep it finite."""
    return f"(-ln(greatest({p}, {double(EPSILON)})))"


def binary_term(y: str, p: str) -> str:
    """Return the binary (one-vs-rest) log loss for a single class."""
    return f"(-ln(if({y} = 1D, {p}, 1D - {p})))"


def residual_term(y: str, p: str) -> str:
    """Return ``-ln(p)`` weighted by the residual ``y - p``. The result can have either sign."""
    return f"(({p} - {y}) * ln({p}))"


def distance_term(y: str, p: str) -> str:
    """Return ``ln(p)`` weighted by the absolute error. The result is never positive."""
    return f"(abs({y} - {p}) * ln({p}))"


def signed_log_error(y: str, score: str) -> str:
    """Return ``sign(d) * ln(1 + |d|)`` for the residual ``d = y - score``, capping ``|d|`` at 1."""
    return f"(signum({y} - {score}) * log1p(least(abs({y} - {score}), 1D)))"
