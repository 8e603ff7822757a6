"""One Gibbs sampling step for table counts in a Pitman-Yor Chinese restaurant process (Teh, 2006).

Predictions depend only on the customer count and table count of each dish, so table sizes are
marginalised out. With discount ``d``, the probability that the ``c`` customers of a dish occupy
``t`` tables is proportional to ``S(c, t) * (weight * base) ** t``, where ``S`` is the generalised
Stirling number, ``base`` is the dish's probability in the parent restaurant, and ``weight`` is the
restaurant's new-table weight, an auxiliary variable. Dishes are conditionally independent given
this weight, so even the largest restaurant can be resampled by many tasks in parallel.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from millrace.llm.arrays import is_run_start

TABULATED_CUSTOMERS = 128

_LONG_ROW_THRESHOLD = 256


def sample_new_table_weight(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary new-table weight, given its table count."""
    return discount * rng.standard_gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and rate (``weight * base``)."""
    tables = np.minimum(customers, 1)
    log_rates = np.log(np.maximum(rates, 1e-300))
    log_stirling = _log_stirling_numbers(discount)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= TABULATED_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    for dish_idx in np.split(
        exact_idx, np.flatnonzero(is_run_start(customers[exact_idx]))
    )[1:]:
        n_customers = customers[dish_idx[0]]
        weights = np.outer(np.arange(1.0, n_customers + 1), log_rates[dish_idx])
        weights += log_stirling[n_customers, 1 : n_customers + 1, None]
        weights -= weights.max(0)
        _cumsum_in_place(np.exp(weights, out=weights))
        below_draw = weights < rng.random(len(dish_idx)) * weights[-1]
        tables[dish_idx] = 1 + below_draw.sum(0, dtype=np.uint16)
    approx_idx = np.flatnonzero(customers > TABULATED_CUSTOMERS)
    if len(approx_idx):
        trials = customers[approx_idx] - 1
        tables[approx_idx] = 1 + rng.binomial(
            trials, _new_table_fraction(trials, log_rates[approx_idx], discount)
        )
    return tables


def _cumsum_in_place(weights: np.ndarray) -> None:
    """Replace each column with its cumulative sum. On long rows, ``cumsum`` is much slower."""
    if weights.shape[1] < _LONG_ROW_THRESHOLD:
        np.cumsum(weights, axis=0, out=weights)
    else:
        for prev_row, row in zip(weights, weights[1:]):
            row += prev_row


@lru_cache(maxsize=16)
def _log_stirling_numbers(discount: float) -> np.ndarray:
    log_stirling = np.full((TABULATED_CUSTOMERS + 1,) * 2, -np.inf)
    log_stirling[1, 1] = 0.0
    for c in range(1, TABULATED_CUSTOMERS):
        t = np.arange(1, c + 1)
        existing_table_term = log_stirling[c, t] + np.log(c - discount * t)
        log_stirling[c + 1, t] = np.logaddexp(
            existing_table_term, log_stirling[c, t - 1]
        )
        log_stirling[c + 1, c + 1] = 0.0
    return log_stirling


def _new_table_fraction(
    trials: np.ndarray, log_rates: np.ndarray, discount: float
) -> np.ndarray:
    """Approximate the expected fraction of customers after the first who open a new table.

    Intended for large counts. Uses the saddle point of the Stirling numbers' generating function:
    the ``x`` that solves ``trials = rate * x * (1 - x) ** (d - 1)`` gives
    ``rate * (1 - (1 - x) ** d) / d`` tables.
    """
    log_odds, step = np.zeros(len(trials)), 2.0**12
    for _ in range(48):
        log_x = -np.logaddexp(0, -log_odds)
        log_1mx = -np.logaddexp(0, log_odds)
        too_high = log_rates + log_x + (discount - 1) * log_1mx > np.log(trials)
        log_odds = log_odds + np.where(too_high, -step, step)
        step = step / 2
    return np.minimum(
        -np.exp(log_rates) * np.expm1(discount * log_1mx) / discount / trials, 1
    )
