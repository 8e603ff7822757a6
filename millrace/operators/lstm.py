"""NumPy routines for training LSTM networks inside Spark tasks.

The network is a sigmoid LSTM layer with a linear output, fed sequences of length one. The initial
state is zero, so the forget gate and recurrent weights have no effect. With ``s`` as the logistic
function, the network reduces to::

    y = bias + sum over units of v * s(wo * x + bo) * s(s(wi * x + bi) * s(wc * x + bc))

Weights are stored as a matrix with one column per network: a block of rows for each name in
``WEIGHT_NAMES``, with one row per unit, followed by the bias. This vectorises training across
networks, which keeps batch sizes as small as five efficient.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEIGHT_NAMES = ("wi", "wc", "wo", "bi", "bc", "bo", "v")

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7


def initial_weights(rng: np.random.Generator, units: int) -> np.ndarray:
    """Initialise one network with Glorot-uniform weights and zero biases."""
    gate_weights = rng.uniform(-1, 1, 3 * units) * np.sqrt(6 / (1 + 4 * units))
    output_weights = rng.uniform(-1, 1, units) * np.sqrt(6 / (units + 1))
    return np.concatenate([gate_weights, np.zeros(3 * units), output_weights, [0.0]])


def as_record(weights: np.ndarray) -> dict:
    """Convert one network's weights to the model table's ``units`` and ``bias`` fields."""
    unit_weights = weights[:-1].reshape(len(WEIGHT_NAMES), -1).T.tolist()
    units = [dict(zip(WEIGHT_NAMES, unit)) for unit in unit_weights]
    return {"units": units, "bias": float(weights[-1])}


def _logistic(z: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * z)


def evaluate(weights: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the outputs and their Jacobian w.r.t. the weights, for ``x`` of (pairs, networks)."""
    blocks = weights[:-1].reshape(len(WEIGHT_NAMES), -1, 1, weights.shape[1])
    gates = _logistic(blocks[:3] * x + blocks[3:6])
    v = blocks[6]
    input_gate, candidate, output_gate = gates
    cell = _logistic(input_gate * candidate)
    hidden = output_gate * cell
    d_cell = v * hidden * (1 - cell)
    d_bias = (
        np.array([d_cell * candidate, d_cell * input_gate, v * cell])
        * gates
        * (1 - gates)
    )
    d_bias = d_bias.reshape(-1, *x.shape)
    jacobian = np.concatenate([d_bias * x, d_bias, hidden, np.ones((1, *x.shape))])
    return (v * hidden).sum(axis=0) + weights[-1], jacobian


class _Adam:
    """Adam optimiser vectorised across networks. A step may update only the first n networks."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights = weights
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = np.zeros(weights.shape[1])

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights of the first ``gradient.shape[1]`` networks in place."""
        active = np.s_[..., : gradient.shape[1]]
        mean = self._mean[active]
        mean_square = self._square[active]
        steps = self._steps[active]
        steps += 1
        mean += (1 - _BETA_1) * (gradient - mean)
        mean_square += (1 - _BETA_2) * (gradient * gradient - mean_square)
        step_size = (
            self._learning_rate * np.sqrt(1 - _BETA_2**steps) / (1 - _BETA_1**steps)
        )
        self._weights[active] -= step_size * mean / (np.sqrt(mean_square) + _EPSILON)


def _to_padded_batches(series: Sequence[np.ndarray], batch_size: int) -> np.ndarray:
    """Zero-pad 2-D arrays, given longest first, into one (batch, column, row, series) array."""
    num_batches = math.ceil(len(series[0]) / batch_size)
    num_columns = series[0].shape[1]
    padded = np.zeros((num_columns, num_batches * batch_size, len(series)))
    for index, rows in enumerate(series):
        padded[:, : len(rows), index] = rows.T
    return padded.reshape(num_columns, num_batches, batch_size, len(series)).swapaxes(
        0, 1
    )


def train_each(
    pairs: Sequence[np.ndarray],
    randoms: Sequence[np.random.Generator],
    units: int,
    epochs: int,
    batch_size: int,
    learning_rate: float,
) -> np.ndarray:
    """Train one network per series with Adam on shuffled mini-batches and return the weights.

    ``pairs`` has one array of (x, y) rows per series, sorted longest first so that the series with
    batches remaining in an epoch always form a prefix. Each series uses its own random generator,
    so its network is independent of the other series trained with it.
    """
    weights = np.column_stack([initial_weights(rng, units) for rng in randoms])
    adam = _Adam(weights, learning_rate)
    # Compute each row's weight in its batch mean, for active series only. Padding has zero weight.
    masks = _to_padded_batches([np.ones((len(rows), 1)) for rows in pairs], batch_size)[
        :, 0
    ]
    active_masks = (mask[:, : np.count_nonzero(mask[0])] for mask in masks)
    row_weights = [mask / mask.sum(axis=0) for mask in active_masks]
    for _ in range(epochs):
        shuffled = [
            rows[rng.permutation(len(rows))] for rows, rng in zip(pairs, randoms)
        ]
        for (x, y), row_weight in zip(
            _to_padded_batches(shuffled, batch_size), row_weights
        ):
            active = np.s_[:, : row_weight.shape[1]]
            outputs, jacobian = evaluate(weights[active], x[active])
            adam.step(
                np.einsum(
                    "wrn,rn->wn", jacobian, 2 * row_weight * (outputs - y[active])
                )
            )
    return weights


def error_moments(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of one network's Jacobian, with the residuals as its last row.

    These matrices are additive across any partitioning of the pairs. The last entry is the sum of
    squared errors, the rest of the last row is half the gradient, and the remaining block is the
    Gauss-Newton curvature matrix.
    """
    outputs, jacobian = evaluate(weights[:, None], x[:, None])
    augmented = np.vstack([jacobian[:, :, 0], outputs[:, 0] - y])
    return augmented @ augmented.T
