"""Single-node reference implementation of the late-arrival classifier, solved to full precision."""

from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pandas as pd

from millrace.plans.flights.schema import FEATURES, FLIGHTS


def read_flights(data_dir):
    """Read all flights, indexed by ID, and add ``complete``, ``digest`` and ``label`` columns."""
    flights = pd.read_parquet(FLIGHTS.path(data_dir)).set_index("flight_id")
    flights = flights.replace([np.inf, -np.inf], np.nan)
    return flights.assign(
        complete=flights.notna().all(axis=1),
        digest=[
            md5(str(flight_id).encode()).hexdigest() for flight_id in flights.index
        ],
        label=(flights.arr_delay > 15).astype(int),
    )


def split(flights):
    """Split the flights with no missing values into training and test sets by ID hash."""
    complete = flights[flights.complete]
    return complete[complete.digest < "b333"], complete[complete.digest >= "b333"]


def encode(train, flights):
    """Encode features, dropping flights with missing inputs or categories unseen in ``train``."""
    frequency = train.carrier.value_counts()
    categories = {
        "carrier": sorted(frequency.index, key=lambda name: (-frequency[name], name))
    }
    for name in FEATURES.codes:
        if train[name].nunique() <= 20:
            categories[name] = sorted(
                train[name].unique(), key=lambda value: (value != 0, value)
            )
    features = flights[FEATURES.names].copy()
    for name, levels in categories.items():
        features[name] = features[name].map(
            {value: rank for rank, value in enumerate(levels)}
        )
    min_delay = train.dep_delay.min()
    max_delay = train.dep_delay.max()
    features["dep_delay"] = (features.dep_delay - min_delay) / (max_delay - min_delay)
    return features.astype(float).dropna()


def roc_auc(scores, labels):
    """Compute the area under the ROC curve using the rank-sum formula."""
    is_late = labels[scores.index] == 1
    n_pos, n_neg = is_late.sum(), (~is_late).sum()
    return (scores.rank()[is_late].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@dataclass
class ExactModel:
    """L2-regularised logistic regression, fitted on ``train`` with Newton's method."""

    train: pd.DataFrame
    penalty: float

    def __post_init__(self):
        features = encode(self.train, self.train)
        self.mean, self.deviation = features.mean(), features.std()
        design = self._design(features)
        labels = self.train.label.to_numpy()
        ridge = np.diag([self.penalty] * features.shape[1] + [0])
        self.weights = np.zeros(len(ridge))
        for _ in range(25):
            probs = 1 / (1 + np.exp(-design @ self.weights))
            gradient = design.T @ (probs - labels) / len(labels) + ridge @ self.weights
            hessian = (design.T * (probs * (1 - probs))) @ design / len(labels) + ridge
            self.weights -= np.linalg.solve(hessian, gradient)

    def _design(self, features):
        return (
            ((features - self.mean) / self.deviation).assign(intercept=1.0).to_numpy()
        )

    def probabilities(self, flights):
        """Predict the late-arrival probability of each flight that can be scored, indexed by ID."""
        features = encode(self.train, flights)
        return pd.Series(
            1 / (1 + np.exp(-self._design(features) @ self.weights)), features.index
        )
