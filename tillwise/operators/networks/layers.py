"""Forward and backward passes of a small classifier, run by a task on one mini-batch."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import iadd
from typing import NamedTuple

import numpy as np

from tillwise.operators.networks.convolution import (
    KERNEL_SIZE,
    convolve,
    convolve_and_pool,
)

# Skipping inactive neurons is faster with at least this many rows and at most this fraction of neurons active.
MIN_SPARSE_BACKWARD_ROWS = 128
MAX_ACTIVE_FRACTION = 0.6
# Gradients are summed in blocks of this many adjacent neurons, so skipping inactive ones does not change rounding.
SUM_BLOCK_SIZE = 256

# A forward function returns its outputs and the backward function that backpropagates their gradient.
# The first layer's backward function returns None (`passes_back` is false), since the inputs need no gradient.
BackwardFn = Callable[[np.ndarray], np.ndarray | None]
ForwardResult = tuple[np.ndarray, BackwardFn]
ForwardFn = Callable[[np.ndarray], ForwardResult]


@dataclass(frozen=True)
class Architecture:
    """A classifier architecture: optional 3 x 3 ReLU convolutions with a 2 x 2 max pool, then dense ReLU layers.

    `input_shape` is (features,) or (height, width, channels), and inputs are divided by `divisor`.
    `dropout` has one rate for the input of each dense layer, including the output layer. A single output
    uses a sigmoid; multiple outputs use a softmax.
    """

    input_shape: tuple[int, ...]
    hidden: tuple[int, ...]
    dropout: tuple[float, ...]
    outputs: int = 1
    filters: tuple[int, ...] = ()
    divisor: float = 1.0

    def __post_init__(self):
        if len(self.dropout) != len(self.hidden) + 1:
            raise ValueError(
                "dropout needs one rate per hidden layer and one for the output layer"
            )
        if self.filters and any(dim < 2 or dim % 2 for dim in self._convolved_sides()):
            raise ValueError(
                "the convolutions must leave an even height and width to pool"
            )

    @property
    def width(self) -> int:
        """Length of an input vector."""
        return math.prod(self.input_shape)

    @property
    def layer_shapes(self) -> list[tuple[int, int]]:
        """Inputs per neuron and number of neurons, for each layer."""
        channels = pairwise([self.input_shape[-1], *self.filters])
        flat_size = (
            math.prod(self._convolved_sides()) // 4 * self.filters[-1]
            if self.filters
            else self.width
        )
        return [(KERNEL_SIZE**2 * a, b) for a, b in channels] + list(
            pairwise([flat_size, *self.hidden, self.outputs])
        )

    @property
    def size(self) -> int:
        """Number of parameters."""
        return sum(
            (fan_in + 1) * num_neurons for fan_in, num_neurons in self.layer_shapes
        )

    @property
    def block_rows(self) -> int:
        """Number of rows per block, sized so that their activations fit in the CPU cache."""
        return 32 if self.filters else 288

    def layers(self, parameters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weight matrix and biases as views of the flat `parameters` array."""
        views = []
        start = 0
        for fan_in, num_neurons in self.layer_shapes:
            block = parameters[start : start + (fan_in + 1) * num_neurons].reshape(
                fan_in + 1, num_neurons
            )
            views.append((block[:-1], block[-1]))
            start += block.size
        return views

    def _convolved_sides(self) -> list[int]:
        return [
            dim - (KERNEL_SIZE - 1) * len(self.filters) for dim in self.input_shape[:2]
        ]


class Network(NamedTuple):
    """An architecture and its flat parameter array, whose dtype sets the precision."""

    architecture: Architecture
    parameters: np.ndarray


def initialize_network(architecture: Architecture, seed: int) -> Network:
    """Initialize a network with zero biases and Glorot uniform weights (Glorot and Bengio 2010)."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(architecture.size, np.float32)
    for depth, (weights, _) in enumerate(architecture.layers(parameters)):
        fan_in, num_neurons = weights.shape
        limit = math.sqrt(
            6
            / (
                fan_in
                + num_neurons
                * (KERNEL_SIZE**2 if depth < len(architecture.filters) else 1)
            )
        )
        weights[:] = rng.uniform(-limit, limit, weights.shape)
    return Network(architecture, parameters)


def predict(network: Network, inputs: np.ndarray) -> np.ndarray:
    """Return the output probabilities with dropout disabled.

    Every block is padded to the same size, since matrix products of different shapes can differ in their
    last bit and identical rows must get identical scores regardless of their position.
    """
    arch = network.architecture
    steps = list(_steps(network, slopes=np.empty_like(network.parameters), random=None))
    outputs = np.empty((len(inputs), arch.outputs), network.parameters.dtype)
    block = np.zeros((arch.block_rows, arch.width), network.parameters.dtype)
    for start in range(0, len(inputs), len(block)):
        rows = inputs[start : start + len(block)]
        block[: len(rows)] = rows
        probabilities, _ = _forward(arch, steps, block)
        outputs[start : start + len(rows)] = probabilities[: len(rows)]
    return outputs


def gradient(
    network: Network,
    inputs: np.ndarray,
    labels: np.ndarray,
    random: np.random.Generator | None,
) -> np.ndarray:
    """Return the gradient of the batch's mean cross-entropy. `random` generates the dropout masks."""
    arch = network.architecture
    param_grads = np.zeros_like(network.parameters)
    steps = list(_steps(network, param_grads, random))
    targets = labels[:, None] == (np.arange(arch.outputs) if arch.outputs > 1 else 1)
    for start in range(0, len(inputs), arch.block_rows):
        rows = slice(start, start + arch.block_rows)
        probabilities, backward_fns = _forward(arch, steps, inputs[rows])
        grad = (probabilities - targets[rows]) / len(inputs)
        # Flush tiny gradients to zero: they do not help training, and subnormals make every product much slower.
        grad[np.abs(grad) < 1e-12] = 0
        for backward in reversed(backward_fns):
            if (grad := backward(grad)) is None:
                break
    return param_grads


def _steps(
    network: Network, slopes: np.ndarray, random: np.random.Generator | None
) -> Iterator[ForwardFn]:
    """Yield the forward functions in order. Their backward functions accumulate parameter gradients into `slopes`."""
    arch = network.architecture
    num_conv_layers = len(arch.filters)
    layers = zip(arch.layers(network.parameters), arch.layers(slopes))
    for depth, ((weights, biases), (weight_grads, bias_grads)) in enumerate(layers):
        if (
            random
            and depth >= num_conv_layers
            and (rate := arch.dropout[depth - num_conv_layers])
        ):
            yield partial(_apply_dropout, rate, random, depth > 0)
        elif depth:
            yield _relu
        if depth < num_conv_layers - 1:
            yield partial(convolve, weights, weight_grads, depth > 0)
        elif depth < num_conv_layers:
            # Max pooling commutes with the bias and ReLU, so pooling first cuts their work to a quarter.
            yield partial(convolve_and_pool, weights, weight_grads, depth > 0)
        else:
            yield _flatten
            yield partial(_dense_forward, weights, weight_grads, depth > 0)
        yield partial(_add_bias, biases, bias_grads)


def _forward(
    arch: Architecture, steps: list[ForwardFn], inputs: np.ndarray
) -> tuple[np.ndarray, list[BackwardFn]]:
    values = (inputs / arch.divisor).reshape(len(inputs), *arch.input_shape)
    backward_fns = []
    for step in steps:
        values, backward = step(values)
        backward_fns.append(backward)
    if arch.outputs == 1:
        return np.exp(-np.logaddexp(0, -values)), backward_fns
    exp_logits = np.exp(values - values.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True), backward_fns


def _dense_forward(
    weights: np.ndarray, slopes: np.ndarray, passes_back: bool, values: np.ndarray
) -> ForwardResult:
    def backward(grad: np.ndarray) -> np.ndarray | None:
        if passes_back and len(grad) >= MIN_SPARSE_BACKWARD_ROWS:
            is_active = (grad != 0).any(axis=0)
            if is_active.mean() <= MAX_ACTIVE_FRACTION:
                return _dense_backward_sparse(weights, slopes, values, grad, is_active)
        slopes[:] += values.T @ grad
        return grad @ weights.T if passes_back else None

    return values @ weights, backward


def _dense_backward_sparse(
    weights: np.ndarray,
    slopes: np.ndarray,
    values: np.ndarray,
    grad: np.ndarray,
    is_active: np.ndarray,
) -> np.ndarray:
    """Backpropagate through a dense layer, skipping inactive neurons, whose gradient is 0 in every row."""
    active_idx = np.flatnonzero(is_active)
    # Append one inactive neuron as a shared zero column for all inactive neurons.
    active_grad = grad.take(
        np.append(active_idx, is_active.argmin()), axis=1, mode="clip"
    )
    slopes += (values.T @ active_grad).take(
        np.where(is_active, is_active.cumsum() - 1, len(active_idx)),
        axis=1,
        mode="clip",
    )
    active_weights = weights.take(active_idx, axis=1, mode="clip")
    bounds = active_idx.searchsorted(
        range(0, len(is_active) + SUM_BLOCK_SIZE, SUM_BLOCK_SIZE)
    )
    return reduce(
        iadd,
        (
            active_grad[:, start:end] @ active_weights[:, start:end].T
            for start, end in pairwise(bounds)
        ),
    )


def _add_bias(
    biases: np.ndarray, slopes: np.ndarray, values: np.ndarray
) -> ForwardResult:
    def backward(grad: np.ndarray) -> np.ndarray:
        slopes[:] += (
            np.einsum("ij->j", grad.reshape(-1, len(biases)))
            if is_image
            else grad.sum(axis=0)
        )
        return grad

    # Images are special-cased because NumPy is slow when its inner loop spans only one pixel's channels.
    is_image = values.ndim > 2
    return (
        np.add(
            values,
            np.tile(biases, (*values.shape[1:-1], 1)) if is_image else biases,
            out=values,
        ),
        backward,
    )


def _relu(values: np.ndarray) -> ForwardResult:
    # Comparing against a row of zeros is faster than comparing against a scalar.
    np.maximum(values, np.zeros(values.shape[1:], values.dtype), out=values)
    return values, lambda grad: np.multiply(grad, values > 0, out=grad)


def _flatten(values: np.ndarray) -> ForwardResult:
    return values.reshape(len(values), -1), lambda grad: grad.reshape(values.shape)


def _apply_dropout(
    rate: float, random: np.random.Generator, with_relu: bool, values: np.ndarray
) -> ForwardResult:
    """Apply dropout in place. `with_relu` fuses the preceding ReLU into the mask, saving a pass in each direction."""
    keep_mask = random.random(values.shape, np.float32) >= rate
    if with_relu:
        keep_mask &= values > 0
    scaled_mask = keep_mask.view(np.uint8) * values.dtype.type(1 / (1 - rate))
    return np.multiply(values, scaled_mask, out=values), lambda grad: np.multiply(
        grad, scaled_mask, out=grad
    )
