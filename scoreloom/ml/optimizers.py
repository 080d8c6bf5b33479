"""Optimizers: Adam and Adadelta for mini-batch steps within a task, L-BFGS for full-batch passes.

The mini-batch optimizers update the parameters and their two moving averages in place. They reuse
two scratch arrays for all intermediate terms, so that these stay in the CPU cache.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np


class ConvergenceError(RuntimeError):
    """Raised when a solver does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class Adam:
    """Adam optimizer (Kingma and Ba, 2015). The default decay rates need no bias correction."""

    rate: float = 0.01
    mean_decay: float = 0.9
    square_decay: float = 0.99
    epsilon: float = 1e-7

    def step(
        self,
        parameters: np.ndarray,
        avg_grad: np.ndarray,
        avg_sq_grad: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        scratch = np.square(gradient)
        _update_moving_average(avg_sq_grad, scratch, self.square_decay, scratch)
        _update_moving_average(avg_grad, gradient, self.mean_decay, scratch)
        np.sqrt(avg_sq_grad, out=scratch)
        scratch += self.epsilon
        parameters -= np.divide(self.rate * avg_grad, scratch, out=scratch)


@dataclass(frozen=True)
class Adadelta:
    """Adadelta optimizer (Zeiler, 2012). Recent updates set the step size, not a learning rate."""

    rho: float = 0.99
    epsilon: float = 1e-8

    def step(
        self,
        parameters: np.ndarray,
        avg_sq_update: np.ndarray,
        avg_sq_grad: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        scratch = np.square(gradient)
        _update_moving_average(avg_sq_grad, scratch, self.rho, scratch)
        update = avg_sq_update + self.epsilon
        update /= np.add(avg_sq_grad, self.epsilon, out=scratch)
        np.sqrt(update, out=update)
        update *= gradient
        parameters -= update
        _update_moving_average(
            avg_sq_update, np.square(update, out=update), self.rho, update
        )


def minimize_columns(
    objective: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    x0: np.ndarray,
    max_passes: int,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS on several convex problems at once, one per column, sharing each data pass.

    ``objective`` returns each column's loss and gradient. If a step does not sufficiently decrease
    a column's loss, that column rejects it and backtracks on the next pass, while the others
    continue. The search converges when no column's expected decrease exceeds ``tolerance`` times
    its loss, and raises ``ConvergenceError`` if that takes more than ``max_passes``.
    """
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=30)
    step_size = np.ones_like(loss)
    scale = np.ones_like(loss)
    for n_passes in count(1):
        direction = -_apply_inverse_hessian(gradient, history, scale)
        slope = _column_dot_products(gradient, direction)
        if history and np.all(-slope <= tolerance * loss):
            return x
        if n_passes >= max_passes:
            raise ConvergenceError(
                f"no optimum within {tolerance} after {max_passes} passes"
            )
        delta_x = step_size * direction
        new_loss, new_gradient = objective(x + delta_x)
        accepted = new_loss <= loss + 1e-4 * step_size * slope
        # Backtrack to the minimum of the quadratic fitted to the old loss, its slope and the new loss.
        shrink_factor = _safe_divide(
            -step_size * slope, 2 * (new_loss - loss - step_size * slope)
        ).clip(0.05, 0.5)
        step_size = np.where(
            accepted, np.minimum(4 * step_size, 1.0), step_size * shrink_factor
        )

        delta_x = accepted * delta_x
        delta_grad = accepted * (new_gradient - gradient)
        history.append((delta_x, delta_grad))
        curvature = _column_dot_products(delta_x, delta_grad)
        scale = np.where(
            curvature > 0,
            _safe_divide(curvature, _column_dot_products(delta_grad, delta_grad)),
            scale,
        )
        x = x + delta_x
        gradient = gradient + delta_grad
        loss = np.where(accepted, new_loss, loss)


def _update_moving_average(
    average: np.ndarray, values: np.ndarray, decay: float, scratch: np.ndarray
) -> None:
    """Update an exponential moving average in place.

    ``scratch`` is overwritten and may alias ``values``.
    """
    np.subtract(values, average, out=scratch)
    scratch *= 1 - decay
    average += scratch


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple], scale: np.ndarray
) -> np.ndarray:
    """Run the two-loop recursion (Nocedal, 1980) over past steps and gradient differences."""
    result, alphas = gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(
            _safe_divide(
                _column_dot_products(delta_x, result),
                _column_dot_products(delta_x, delta_grad),
            )
        )
        result = result - alphas[-1] * delta_grad
    result = result * scale
    for delta_x, delta_grad in history:
        beta = _safe_divide(
            _column_dot_products(delta_grad, result),
            _column_dot_products(delta_x, delta_grad),
        )
        result = result + (alphas.pop() - beta) * delta_x
    return result


def _column_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", left, right)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
