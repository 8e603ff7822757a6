"""Fit, score, save and tune binary classifiers built on Spark ML estimators.

Training data must have no missing feature values and a ``label`` of 1 or 0. It is scanned several
times, so cache it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from math import ceil
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from millrace import storage
from millrace.concurrency import run_concurrently
from millrace.functions.numbers import logistic
from millrace.operators.features import FeatureColumns, FeatureEncoder
from millrace.operators.metrics import evaluate_model
from millrace.scratch import cached

# The optimiser relaunches every task on each iteration, so small partitions are coalesced.
_ROWS_PER_TASK = 40_000


class Candidate(NamedTuple):
    """Hyperparameters for an L2-regularised logistic regression on standardised features."""

    reg_param: float
    max_iter: int
    threshold: float = 0.5


def param_grid(
    reg_params: Sequence[float], max_iters: Sequence[int], thresholds: Sequence[float]
) -> list[Candidate]:
    """Return every hyperparameter combination, in tie-breaking order."""
    return [Candidate(*params) for params in product(reg_params, max_iters, thresholds)]


@dataclass(frozen=True)
class LogisticClassifier:
    """A fitted logistic regression and its feature encoder. Scoring does not use a UDF."""

    encoder: FeatureEncoder
    coefficients: Sequence[float]
    intercept: float
    reg_param: float
    max_iter: int
    threshold: float

    def margin(self) -> Column:
        """Return the log-odds of label 1, computed from the encoded ``features`` column."""
        features = col("features")
        terms = (features[i] * weight for i, weight in enumerate(self.coefficients))
        return sum(terms, lit(self.intercept))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``features``, ``margin``, the ``probability`` of label 1, and ``prediction``.

        Rows that cannot be encoded are kept, with nulls in all four columns.
        """
        margins = self.encoder.encode(df).withColumn("margin", self.margin())
        return _add_predictions(margins, lit(self.threshold))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its feature encoder to a new directory."""
        self.encoder.save(spark, f"{path}/features")
        model = {name: value for name, value in vars(self).items() if name != "encoder"}
        storage.write_metadata(spark, f"{path}/model.json", model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticClassifier:
        """Load a classifier written by ``save``."""
        encoder = FeatureEncoder.load(spark, f"{path}/features")
        return cls(encoder, **storage.read_metadata(spark, f"{path}/model.json"))


def _add_predictions(margins: DataFrame, threshold: Column) -> DataFrame:
    scored = margins.withColumn("probability", logistic("margin"))
    return scored.withColumn("prediction", (col("probability") > threshold).cast("int"))


@dataclass(frozen=True)
class EstimatorClassifier:
    """Any fitted probabilistic Spark ML classifier and its feature encoder."""

    encoder: FeatureEncoder
    model: Model

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``, dropping rows that cannot be encoded."""
        encoded = self.encoder.encode(df).filter("features IS NOT NULL")
        predictions = self.model.transform(encoded.withColumn("features", _as_vector()))
        return predictions.select(
            *df.columns,
            vector_to_array(col("probability"))[1].alias("probability"),
            col("prediction").cast("int"),
        )


def _as_vector() -> Column:
    return array_to_vector(col("features")).alias("features")


def _fit_models(
    train: DataFrame, columns: FeatureColumns, estimators: Sequence[Estimator]
) -> tuple[FeatureEncoder, list[Model]]:
    """Fit the encoder once, then fit the estimators concurrently if both classes are present."""
    spark = train.sparkSession
    label_stats = train.selectExpr("count(*)", "min(label) < max(label)")
    (n_rows, has_both_classes), encoder = run_concurrently(
        spark, [label_stats.first, partial(FeatureEncoder.fit, train, columns)]
    )
    if not has_both_classes:
        return encoder, []
    vectors = encoder.encode(train).select(_as_vector(), "label")
    with cached(vectors.coalesce(ceil(n_rows / _ROWS_PER_TASK))) as vectors:
        return encoder, run_concurrently(
            spark, [partial(e.fit, vectors) for e in estimators]
        )


def fit_logistic_each(
    train: DataFrame, columns: FeatureColumns, candidates: Sequence[Candidate]
) -> list[LogisticClassifier]:
    """Fit every candidate on the same features. Return an empty list if a class is missing."""
    estimators = [
        LogisticRegression(regParam=c.reg_param, maxIter=c.max_iter) for c in candidates
    ]
    encoder, models = _fit_models(train, columns, estimators)
    return [
        LogisticClassifier(encoder, m.coefficients.toArray().tolist(), m.intercept, *c)
        for m, c in zip(models, candidates)
    ]


def fit_logistic(
    train: DataFrame, columns: FeatureColumns, candidate: Candidate
) -> LogisticClassifier | None:
    """Fit the encoder and a logistic regression. Return None if a class is missing."""
    return next(iter(fit_logistic_each(train, columns, [candidate])), None)


def fit_estimator(
    train: DataFrame, columns: FeatureColumns, estimator: Estimator
) -> EstimatorClassifier | None:
    """Fit the encoder and any Spark ML classifier. Return None if a class is missing."""
    encoder, models = _fit_models(train, columns, [estimator])
    if not models:
        return None
    (model,) = models
    # Drop the training summary: it references the session, would be shipped with the model to every
    # scoring task, and fails to serialise once that session has observed a metric.
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(train.sparkSession._jvm.scala.Option.empty())
    return EstimatorClassifier(encoder, model)


def _score_classifiers(
    classifiers: Sequence[LogisticClassifier], df: DataFrame, first_trial: int = 0
) -> DataFrame:
    """Score ``df`` in one scan with classifiers that share an encoder, one ``trial`` each."""
    margins = posexplode(array(*(c.margin() for c in classifiers))).alias(
        "place", "margin"
    )
    threshold = lit([c.threshold for c in classifiers])[col("place")]
    scored = _add_predictions(
        classifiers[0].encoder.encode(df).select("label", margins), threshold
    )
    return scored.withColumn("trial", col("place") + first_trial)


def compare_classifiers(
    classifiers: Sequence[LogisticClassifier], test: DataFrame
) -> DataFrame:
    """Return the confusion matrix and ``auc`` per ``trial``. Classifiers must share an encoder."""
    return evaluate_model(_score_classifiers(classifiers, test), by=["trial"])


def cross_validate(
    train: DataFrame,
    columns: FeatureColumns,
    grid: Sequence[Candidate],
    fold_col: str,
    folds: int,
) -> dict[Candidate, float | None]:
    """Return each candidate's mean ROC AUC across folds, or None if a fold is missing a class.

    ``fold_col`` holds fold indices below ``folds``. The encoder is refitted for every fold. The
    threshold affects neither training nor AUC, so candidates that differ only in threshold share
    one fit.
    """
    unique_candidates = list(
        dict.fromkeys(Candidate(c.reg_param, c.max_iter) for c in grid)
    )

    def score_fold(fold: int) -> DataFrame | None:
        classifiers = fit_logistic_each(
            train.filter(col(fold_col) != fold), columns, unique_candidates
        )
        if not classifiers:
            return None
        return _score_classifiers(
            classifiers,
            train.filter(col(fold_col) == fold),
            fold * len(unique_candidates),
        )

    scored_folds = run_concurrently(
        train.sparkSession, [partial(score_fold, n) for n in range(folds)]
    )
    if any(scored is None for scored in scored_folds):
        return dict.fromkeys(grid)
    metrics = evaluate_model(reduce(DataFrame.unionByName, scored_folds), by=["trial"])
    auc_by_trial = dict(metrics.select("trial", "auc").collect())

    def compute_mean_auc(candidate: Candidate) -> float | None:
        index = unique_candidates.index(
            Candidate(candidate.reg_param, candidate.max_iter)
        )
        fold_aucs = [
            auc_by_trial.get(fold * len(unique_candidates) + index)
            for fold in range(folds)
        ]
        return None if None in fold_aucs else fmean(fold_aucs)

    return {candidate: compute_mean_auc(candidate) for candidate in grid}


def best_candidate(aucs: dict[Candidate, float | None]) -> Candidate:
    """Return the candidate with the highest AUC, breaking ties by grid order."""
    return max(
        aucs, key=lambda candidate: -1 if aucs[candidate] is None else aucs[candidate]
    )
