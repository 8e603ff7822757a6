"""Tests for LSTM numerics against a full LSTM step, finite differences and reference Adam."""

import numpy as np
import pytest

from millrace.operators import lstm

X = np.linspace(-0.5, 1.5, 9)


def compute_outputs(weights, x):
    return lstm.evaluate(weights[:, None], x[:, None])[0][:, 0]


def numerical_gradient(loss_fn, weights):
    steps = np.eye(len(weights)) * 1e-6
    return np.array(
        [(loss_fn(weights + step) - loss_fn(weights - step)) / 2e-6 for step in steps]
    )


@pytest.fixture
def weights():
    return np.random.default_rng(5).normal(size=29)


def test_simplified_forward_pass_matches_full_lstm_step_from_zero_state(weights):
    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    network = lstm.as_record(weights)
    rng = np.random.default_rng(6)
    params = {
        name: np.array([u[name] for u in network["units"]])
        for name in lstm.WEIGHT_NAMES
    }
    params.update(wf=rng.normal(size=4), bf=rng.normal(size=4))
    hidden, cell = np.zeros((2, len(X), 4))
    input_gate, forget_gate, candidate, output_gate = (
        sigmoid(
            np.outer(X, params[f"w{gate}"]) + hidden @ recurrent + params[f"b{gate}"]
        )
        for gate, recurrent in zip("ifco", rng.normal(size=(4, 4, 4)))
    )
    hidden = output_gate * sigmoid(forget_gate * cell + input_gate * candidate)
    assert compute_outputs(weights, X) == pytest.approx(
        hidden @ params["v"] + network["bias"]
    )


def test_error_moments_contain_loss_and_gradient_and_are_additive(weights):
    def loss(params):
        return np.sum((compute_outputs(params, X) - X**2) ** 2)

    moments = lstm.error_moments(weights, X, X**2)
    assert moments[-1, -1] == pytest.approx(loss(weights))
    assert 2 * moments[-1, :-1] == pytest.approx(
        numerical_gradient(loss, weights), abs=1e-6
    )
    partial_moments = [lstm.error_moments(weights, x, x**2) for x in (X[:4], X[4:])]
    assert sum(partial_moments) == pytest.approx(moments)


def train_reference_adam(pairs, rng, epochs):
    """Train one network with Adam, using a batch size of 5 and finite-difference gradients."""
    weights = lstm.initial_weights(rng, 4)
    m = v = step = 0
    for _ in range(epochs):
        shuffled = pairs[rng.permutation(len(pairs))]
        for start in range(0, len(pairs), 5):
            x, y = shuffled[start : start + 5].T
            gradient = numerical_gradient(
                lambda w: np.mean((compute_outputs(w, x) - y) ** 2), weights
            )
            m = 0.9 * m + 0.1 * gradient
            v = 0.999 * v + 0.001 * gradient**2
            step += 1
            step_size = 0.001 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            weights = weights - step_size * m / (np.sqrt(v) + 1e-7)
    return weights


def test_vectorized_training_matches_training_each_network_separately():
    series = [
        np.random.default_rng(length).random((length, 2)) for length in (13, 10, 1)
    ]
    rngs = [np.random.default_rng(seed) for seed in range(3)]
    actual = lstm.train_each(
        series, rngs, 4, epochs=3, batch_size=5, learning_rate=0.001
    )
    for seed, pairs in enumerate(series):
        expected = train_reference_adam(pairs, np.random.default_rng(seed), epochs=3)
        assert actual[:, seed] == pytest.approx(expected, abs=1e-7)
