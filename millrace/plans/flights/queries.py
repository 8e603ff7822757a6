"""Queries that run the flight jobs and reports against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import metrics
from millrace.operators.columns import conform, non_finite_to_null
from millrace.operators.features import index_categories, index_strings
from millrace.operators.partitioning import ensure_parallelism
from millrace.plans.flights import jobs, preparation, reports
from millrace.plans.flights.schema import (
    EXPORT_COLUMNS,
    FEATURES,
    FLIGHTS,
    LIVE_SCORES_SCHEMA,
    TUNED_SCORES_SCHEMA,
)
from millrace.plans.replay import Replay
from millrace.sources.delimited import COMMA
from millrace.sources.tables import as_struct, local_table


def _stage_files(spark: SparkSession, data_dir: str, replay: Replay) -> str:
    flights = non_finite_to_null(FLIGHTS.read(spark, data_dir))
    return replay.deliver_delimited(flights, "flights", preparation.FLIGHT_DIALECT)


def _evaluate(spark: SparkSession, data_dir: str) -> jobs.Evaluation:
    replay = Replay(spark)
    source = _stage_files(spark, data_dir, replay)
    return jobs.train_and_score(
        spark, source, replay.path("scores"), replay.path("quarantine")
    )


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on flight files and return the test set scores."""
    return _evaluate(spark, data_dir).scores


def classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's row counts, confusion matrix, derived metrics and ROC AUC."""
    return _evaluate(spark, data_dir).report


def classifier_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed late rate of test flights in ten bins of predicted probability."""
    return metrics.calibration(_evaluate(spark, data_dir).scores, "true_label")


def tune_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the base and tuned classifiers on the same test set."""
    return jobs.tune_and_compare(spark, _stage_files(spark, data_dir, Replay(spark)))


def tuned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, save and reload the classifier, then score the test set."""
    replay = Replay(spark)
    source = _stage_files(spark, data_dir, replay)
    model_dir = replay.path("model")
    if not jobs.tune_and_save(spark, source, model_dir):
        return local_table(spark, [], TUNED_SCORES_SCHEMA)
    return jobs.score_test_flights(spark, source, model_dir)


def classifier_from_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split and score flights read from files with raw export headers."""
    replay = Replay(spark)
    exported = non_finite_to_null(FLIGHTS.read(spark, data_dir)).selectExpr(
        *(f"{column} AS {header}" for header, column in EXPORT_COLUMNS.items()),
        "'' AS Remark",
    )
    source = replay.deliver_delimited(exported, "export", COMMA)
    scored, _ = jobs.train_from_export(
        spark, source, replay.path("scores"), replay.path("refused")
    )
    return scored.drop("margin")


def read_inferred_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights from CSV files using schema inference."""
    source = _stage_files(spark, data_dir, Replay(spark))
    return conform(
        preparation.read_flights_inferred(spark, source), as_struct(FLIGHTS.schema)
    )


def late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's features and late-arrival label."""
    return preparation.with_label(FLIGHTS.read(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random 70/30 train/test split and return each flight's assignment."""
    flights = FLIGHTS.read(spark, data_dir)
    train, test = jobs.deliver_random_split(flights, Replay(spark).path("sets"))
    return train.selectExpr("flight_id", "'train' AS split", "label").unionByName(
        test.selectExpr("flight_id", "'test' AS split", "true_label AS label")
    )


def keyed_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and label counts for the 70/30 hash split on flight ID."""
    return reports.summarize_splits(FLIGHTS.read(spark, data_dir))


def carrier_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index carriers by descending frequency."""
    ranked = index_strings(FLIGHTS.read(spark, data_dir), "carrier")
    return ranked.selectExpr(
        "label AS carrier", "rows AS flights", "int(rank) AS carrier_index"
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which numeric features are categorical and index their values."""
    return index_categories(FLIGHTS.read(spark, data_dir), FEATURES.codes)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-element feature vector for each complete flight."""
    return reports.build_feature_vectors(FLIGHTS.read(spark, data_dir))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficient for each feature."""
    return reports.logistic_coefficients(
        ensure_parallelism(FLIGHTS.read(spark, data_dir))
    )


def cross_validation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC for all eight hyperparameter combinations."""
    return reports.cross_validation_grid(
        ensure_parallelism(FLIGHTS.read(spark, data_dir))
    )


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flights with a decision tree instead of logistic regression."""
    return reports.decision_tree_scores(
        ensure_parallelism(FLIGHTS.read(spark, data_dir))
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline rule that a late departure predicts a late arrival."""
    predictions = reports.predict_baseline(FLIGHTS.read(spark, data_dir))
    return metrics.classification_metrics(predictions)


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of departure delay as a raw score and as a binary prediction."""
    return reports.baseline_roc_auc(FLIGHTS.read(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC of departure delay per carrier."""
    predictions = reports.predict_baseline(FLIGHTS.read(spark, data_dir)).filter(
        "carrier IS NOT NULL"
    )
    return metrics.binned_roc_auc(predictions, "dep_delay", by=["carrier"])


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at each departure delay threshold and flag the best by F1."""
    predictions = reports.predict_baseline(FLIGHTS.read(spark, data_dir))
    return metrics.threshold_curve(predictions, "dep_delay")
