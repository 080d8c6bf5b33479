"""A fully connected feed-forward network with batched forward and backward passes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

ACTIVATIONS = ("linear", "relu", "sigmoid", "steep_sigmoid", "softmax")

# Maps a batch's targets and outputs to the error to backpropagate.
ErrorSignal = Callable[[np.ndarray, np.ndarray], np.ndarray]


def plain_error(targets: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    """Return the residual, so that training minimises the squared error."""
    return targets - outputs


def signed_log_error(targets: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    """Return ``sign(d) * ln(1 + |d|)`` for the residual ``d``, which dampens large errors."""
    residual = targets - outputs
    return np.sign(residual) * np.log1p(np.abs(residual))


def _apply_error_signal(
    signal: ErrorSignal, targets: np.ndarray, outputs: np.ndarray
) -> np.ndarray:
    """Compute the error. Custom signals may aggregate over rows, so they get one batch per call."""
    if outputs.ndim == 2 or signal in (plain_error, signed_log_error):
        return signal(targets, outputs)
    return np.stack(list(map(signal, targets, outputs)))


@dataclass(frozen=True)
class Layer:
    """Configuration of a dense layer.

    ``slope`` is the gain of a ``steep_sigmoid``; ``dropout`` is the input dropout rate in training.
    """

    width: int
    activation: str = "linear"
    slope: float | None = None
    has_bias: bool = True
    dropout: float = 0.0

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"unknown activation {self.activation!r}; choose from {ACTIVATIONS}"
            )
        if self.activation == "steep_sigmoid" and self.slope is None:
            raise ValueError("a steep_sigmoid layer needs a slope")

    def activate(self, z: np.ndarray) -> np.ndarray:
        """Apply the activation function to the pre-activations ``z``, which may be overwritten."""
        if self.activation == "linear":
            return z
        if self.activation == "relu":
            return np.maximum(z, 0, out=z)
        if self.activation == "softmax":
            exp_z = np.exp(z - z.max(axis=-1, keepdims=True))
            return exp_z / exp_z.sum(axis=-1, keepdims=True)
        with np.errstate(over="ignore"):
            z *= -self.gain
            np.exp(z, out=z)
        z += 1
        return np.divide(1, z, out=z)

    def backward(self, outputs: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Backpropagate the output gradient through the activation function."""
        if self.activation == "linear":
            return gradient
        if self.activation == "relu":
            return gradient * (outputs > 0)
        if self.activation == "softmax":
            return outputs * (
                gradient - (gradient * outputs).sum(axis=-1, keepdims=True)
            )
        return self.gain * gradient * outputs * (1 - outputs)

    @property
    def gain(self) -> float:
        return self.slope if self.activation == "steep_sigmoid" else 1.0


@dataclass(frozen=True, eq=False)
class Network:
    """Layers and a flat parameter vector: each layer's weights (unit by unit), then its biases.

    A matrix of such vectors represents a *stack* of networks and takes one batch per network.
    """

    n_inputs: int
    layers: Sequence[Layer]
    parameters: np.ndarray | None = None

    @classmethod
    def random(cls, n_inputs: int, layers: Sequence[Layer], seed: int) -> Network:
        """Create a network with Glorot uniform initialisation (Glorot and Bengio, 2010).

        Sigmoid output biases are set so that predictions start near uniform. Starting from 0.5,
        the first steps would saturate all outputs, where the squared error gradient vanishes.
        """
        rng = np.random.default_rng(seed)
        param_arrays, n_in = [], n_inputs
        for layer in layers:
            bound = np.sqrt(6 / (n_in + layer.width))
            param_arrays.append(rng.uniform(-bound, bound, layer.width * n_in))
            param_arrays.append(np.zeros(layer.width if layer.has_bias else 0))
            n_in = layer.width
        if (output_layer := layers[-1]).activation.endswith("sigmoid"):
            param_arrays[-1] -= np.log(output_layer.width) / output_layer.gain
        return cls(n_inputs, tuple(layers), np.concatenate(param_arrays))

    def blank(self) -> Network:
        """Return a copy with all parameters set to zero, so that all outputs are equal."""
        return self.with_parameters(np.zeros_like(self.parameters))

    def with_parameters(self, parameters: np.ndarray | None) -> Network:
        return replace(self, parameters=parameters)

    def split(self, vector: np.ndarray) -> list[tuple[np.ndarray, np.ndarray | None]]:
        """Split a parameter-shaped vector into views of each layer's weight matrix and biases."""
        views, start, n_in = [], 0, self.n_inputs
        for layer in self.layers:
            bias_start = start + layer.width * n_in
            stop = bias_start + (layer.width if layer.has_bias else 0)
            weights = vector[..., start:bias_start].reshape(
                *vector.shape[:-1], layer.width, n_in
            )
            views.append(
                (weights, vector[..., bias_start:stop] if layer.has_bias else None)
            )
            start, n_in = stop, layer.width
        return views

    def folded(self) -> Network:
        """Fuse each linear layer into the next one wherever that reduces the number of weights.

        The result gives the same outputs, up to rounding, with fewer multiplications per row.
        """
        layers, param_arrays = [], []
        for layer, (weights, bias) in zip(
            self.layers, self.split(self.parameters.astype(float))
        ):
            bias = np.zeros(layer.width) if bias is None else bias
            if layers and layers[-1].activation == "linear":
                prev_weights, prev_bias = param_arrays[-2:]
                if (
                    layer.width * prev_weights.shape[1]
                    < prev_weights.size + weights.size
                ):
                    weights, bias = weights @ prev_weights, weights @ prev_bias + bias
                    del layers[-1], param_arrays[-2:]
            layers.append(replace(layer, has_bias=True))
            param_arrays += [weights, bias]
        parameters = np.concatenate(
            param_arrays, axis=None, dtype=self.parameters.dtype
        )
        return Network(self.n_inputs, tuple(layers), parameters)

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        *_, (_, _, outputs) = self._forward(
            inputs, self.split(self.parameters), rng=None
        )
        return outputs

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        error_signal: ErrorSignal = plain_error,
        cross_entropy: bool = False,
        rng: np.random.Generator | None = None,
        out: Network | None = None,
    ) -> np.ndarray:
        """Compute the gradient of half the squared error, averaged over rows, by backpropagation.

        With ``cross_entropy``, the loss is the log loss of a softmax output instead. Dropout is
        applied only if ``rng`` is given. The gradient overwrites the parameters of ``out``, a
        network of the same shape that can be reused as a buffer across steps.
        """
        out = out or self.blank()
        cache = self._forward(inputs, self._views, rng)
        layer_states = list(zip(self.layers, cache, self._views, out._views))
        delta = (
            _apply_error_signal(error_signal, targets, cache[-1][2]) / -inputs.shape[-2]
        )
        for i in reversed(range(len(layer_states))):
            (
                layer,
                (layer_inputs, mask, outputs),
                (weights, _),
                (weight_grad, bias_grad),
            ) = layer_states[i]
            if not (cross_entropy and i == len(layer_states) - 1):
                delta = layer.backward(outputs, delta)
            np.matmul(delta.mT, layer_inputs, out=weight_grad)
            if bias_grad is not None:
                np.add.reduce(delta, axis=-2, out=bias_grad)
            if i:
                delta = delta @ weights
                if mask is not None:
                    delta *= mask
        return out.parameters

    @cached_property
    def _views(self) -> list[tuple[np.ndarray, np.ndarray | None]]:
        return self.split(self.parameters)

    def _forward(
        self, x: np.ndarray, views: Sequence[tuple], rng: np.random.Generator | None
    ) -> list[tuple]:
        """Run the forward pass and return (inputs after dropout, mask, outputs) for each layer."""
        cache = []
        for layer, (weights, bias) in zip(self.layers, views):
            mask = None
            if rng is not None and layer.dropout:
                keep_mask = rng.random(x.shape, dtype=np.float32) >= layer.dropout
                mask = keep_mask * x.dtype.type(1 / (1 - layer.dropout))
                x = x * mask
            z = x @ weights.mT
            if bias is not None:
                z += bias[..., None, :]
            cache.append((x, mask, layer.activate(z)))
            x = cache[-1][2]
        return cache
