"""Jobs that train, tune and serve the late-arrival classifier."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, lit
from pyspark.sql.streaming import StreamingQuery

from millrace import storage
from millrace.concurrency import run_concurrently
from millrace.operators.classification import (
    Candidate,
    LogisticClassifier,
    best_candidate,
    compare_classifiers,
    cross_validate,
    fit_logistic,
    fit_logistic_each,
)
from millrace.operators.columns import conform
from millrace.operators.metrics import METRIC_NAMES, evaluate_model
from millrace.operators.splits import (
    IS_TEST,
    IS_TRAIN,
    random_fraction,
    random_split,
    split_counts,
)
from millrace.plans.flights.preparation import (
    HAS_INPUTS,
    IS_COMPLETE,
    prepare_examples,
    read_flights,
    read_flights_inferred,
    with_label,
    with_label_and_split,
)
from millrace.plans.flights.schema import (
    BASE_MODEL,
    COMPARISON_SCHEMA,
    FEATURES,
    FLIGHTS,
    LIVE_SCORES_SCHEMA,
    PREVIEW_ROWS,
    SETTINGS_SCHEMA,
    TEST_SCORES_SCHEMA,
    TRAIN_FRACTION,
    TUNED_SCORES_SCHEMA,
    TUNING_FOLDS,
    TUNING_GRID,
)
from millrace.scratch import cached, materialize
from millrace.sinks.quarantine import write_quarantine
from millrace.sinks.tables import append_load, create_table
from millrace.sources.tables import as_struct, local_table
from millrace.streaming.arrivals import read_parquet_stream
from millrace.streaming.loads import run_loads

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """Test set scores, a preview of the first 100 rows, and a metrics report."""

    scores: DataFrame
    preview: DataFrame
    report: DataFrame


def train_and_score(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> Evaluation:
    """Train the classifier on 70% of the flights in CSV files and evaluate it on the rest.

    Publishes the test set scores as the current version of ``target``. Incomplete flights and test
    flights with a category unseen in training are written to ``quarantine``. Logs the row counts,
    confusion matrix, ROC AUC and a preview of the scores. If the training set is missing either
    class, no model is fitted and nothing is scored.
    """
    columns = as_struct(TEST_SCORES_SCHEMA).names
    with cached(with_label_and_split(read_flights(spark, source))) as flights:
        complete = flights.filter(IS_COMPLETE)
        classifier = fit_logistic(complete.filter(IS_TRAIN), FEATURES, BASE_MODEL)
        scored = _score(classifier, flights)
        scores = scored.filter(f"{IS_TEST} AND {IS_COMPLETE} AND margin IS NOT NULL")
        scores = scores.withColumnRenamed("label", "true_label").select(columns)
        is_rejected = (
            "margin IS NULL OR label IS NULL" if classifier else f"NOT {IS_COMPLETE}"
        )
        reason = f"if({IS_COMPLETE}, 'unseen', 'incomplete') AS reason"
        # Complete training rows can't have unseen categories, so skip re-encoding them.
        rows_to_validate = scored.filter(f"{IS_TEST} OR NOT {IS_COMPLETE}")
        rejected = rows_to_validate.filter(is_rejected).selectExpr(
            *flights.columns, reason
        )
        path, counts, _ = run_concurrently(
            spark,
            [
                partial(storage.publish_version, spark, target, scores.write.parquet),
                partial(split_counts, complete),
                partial(write_quarantine, rejected, quarantine),
            ],
        )
    return _evaluate(spark.read.schema(TEST_SCORES_SCHEMA).parquet(path), counts)


def _score(classifier: LogisticClassifier | None, flights: DataFrame) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction``, which are null without a classifier."""
    outputs = as_struct("margin double, probability double, prediction int")
    if classifier:
        return classifier.score(flights).select(*flights.columns, *outputs.names)
    return flights.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in outputs}
    )


def _build_report(scores: DataFrame, label: str, counts: dict[str, int]) -> DataFrame:
    metrics = {"TrainRows": counts["train"], "TestRows": counts["test"]}
    metrics.update(zip([*METRIC_NAMES, "AUC"], evaluate_model(scores, label).first()))
    log.info("late-arrival classifier: %s", metrics)
    return local_table(
        scores.sparkSession, metrics.items(), "metric string, value double"
    )


def _evaluate(scores: DataFrame, counts: dict[str, int]) -> Evaluation:
    preview = scores.orderBy("flight_id").limit(PREVIEW_ROWS)
    report, preview_rows = run_concurrently(
        scores.sparkSession,
        [partial(_build_report, scores, "true_label", counts), preview.collect],
    )
    log.info("first scored flights:\n%s", "\n".join(map(str, preview_rows)))
    return Evaluation(scores, preview, report)


def train_from_export(
    spark: SparkSession, source: str, target: str, quarantine: str, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Train the classifier on a random 70% of the flights in raw exports and score the rest.

    Column types are inferred, and no ID column is required. Complete flights are published as the
    current version of ``target`` with their ``split``, plus ``probability`` and ``prediction`` for
    test rows the model can score. Incomplete flights are written to ``quarantine``. Returns the
    published flights and a metrics report in the same format as ``train_and_score``.
    """
    schema = as_struct(FLIGHTS.schema)[1:]
    inferred = read_flights_inferred(spark, source)
    flights = conform(inferred, schema, allow_drift=False, validate=True)
    # Materialize the random split so that all downstream steps see the same assignment.
    flights = materialize(random_split(with_label(flights), TRAIN_FRACTION, seed))
    complete = flights.filter(IS_COMPLETE)
    incomplete = flights.filter(f"NOT {IS_COMPLETE}")
    write_quarantine(incomplete.withColumn("reason", lit("incomplete")), quarantine)

    classifier = fit_logistic(complete.filter(IS_TRAIN), FEATURES, BASE_MODEL)
    scored = _score(None, complete.filter(IS_TRAIN)).union(
        _score(classifier, complete.filter(IS_TEST))
    )
    path = storage.publish_version(spark, target, scored.write.parquet)
    stored = spark.read.schema(scored.schema).parquet(path)
    return stored, _build_report(
        stored.filter("margin IS NOT NULL"), "label", split_counts(stored)
    )


def _tune(spark: SparkSession, source: str, seed: int) -> tuple[DataFrame, Candidate]:
    """Cross-validate on random training folds; return the complete flights and best candidate."""
    fold = floor(random_fraction(seed, "flight_id") * TUNING_FOLDS)
    complete = materialize(
        prepare_examples(read_flights(spark, source)).withColumn("fold", fold)
    )
    mean_aucs = cross_validate(
        complete.filter(IS_TRAIN), FEATURES, TUNING_GRID, "fold", TUNING_FOLDS
    )
    return complete, best_candidate(mean_aucs)


def tune_and_save(
    spark: SparkSession, source: str, model_dir: str, seed: int = 0
) -> bool:
    """Tune the classifier on flight CSV files, then refit the best model and save to ``model_dir``.

    Returns False without saving if the training set is missing either class.
    """
    complete, best_params = _tune(spark, source, seed)
    return _save(
        spark, fit_logistic(complete.filter(IS_TRAIN), FEATURES, best_params), model_dir
    )


def _save(
    spark: SparkSession, classifier: LogisticClassifier | None, model_dir: str
) -> bool:
    if classifier:
        storage.publish_version(spark, model_dir, partial(classifier.save, spark))
    return classifier is not None


def score_test_flights(spark: SparkSession, source: str, model_dir: str) -> DataFrame:
    """Score the test flights in CSV files with the saved classifier and add its hyperparameters.

    Flights with a category unseen in training are dropped.
    """
    classifier = LogisticClassifier.load(
        spark, storage.current_version(spark, model_dir)
    )
    scored = classifier.score(
        prepare_examples(read_flights(spark, source)).filter(IS_TEST)
    )
    return (
        scored.filter("features IS NOT NULL")
        .withColumns(
            {name: lit(getattr(classifier, name)) for name in Candidate._fields}
        )
        .withColumnRenamed("label", "true_label")
        .select(as_struct(TUNED_SCORES_SCHEMA).names)
    )


def tune_and_compare(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Tune the classifier on flight CSV files and compare it with the base model.

    Each candidate is cross-validated on random folds of the training set, determined by ``seed``,
    and the best is refitted on the full training set. Returns one row each for the base and tuned
    models, with metrics computed from each model's predictions on the same test set.
    """
    complete, best_params = _tune(spark, source, seed)
    classifiers = fit_logistic_each(
        complete.filter(IS_TRAIN), FEATURES, [BASE_MODEL, best_params]
    )
    if not classifiers:
        return local_table(spark, [], COMPARISON_SCHEMA)
    models = [(0, "base", *BASE_MODEL), (1, "tuned", *best_params)]
    return (
        local_table(spark, models, f"trial int, model string, {SETTINGS_SCHEMA}")
        .join(
            compare_classifiers(classifiers, complete.filter(IS_TEST)), "trial", "left"
        )
        .fillna(0, ["tp", "fp", "tn", "fn"])
        .selectExpr("*", "tp + fp + tn + fn AS test_rows", "tp + fn AS late_rows")
        .select(as_struct(COMPARISON_SCHEMA).names)
    )


def deliver_random_split(
    flights: DataFrame, target: str, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Randomly split all flights into train and test sets, write both, and read them back.

    The sets are written to the ``train`` and ``test`` directories of a new version of ``target``.
    The test label is renamed to ``true_label`` to prevent accidentally training on it. Logs both
    row counts.
    """
    spark = flights.sparkSession
    assigned = random_split(with_label(flights), TRAIN_FRACTION, seed, key="flight_id")
    splits = {
        "train": assigned.filter(IS_TRAIN).drop("split"),
        "test": assigned.filter(IS_TEST)
        .drop("split")
        .withColumnRenamed("label", "true_label"),
    }

    def write_splits(path: str) -> None:
        writes = (
            partial(df.write.parquet, f"{path}/{name}") for name, df in splits.items()
        )
        counts, *_ = run_concurrently(spark, [partial(split_counts, assigned), *writes])
        log.info("random split of the flights: %s", counts)

    path = storage.publish_version(spark, target, write_splits)
    train, test = (
        spark.read.schema(df.schema).parquet(f"{path}/{name}")
        for name, df in splits.items()
    )
    return train, test


def train_and_save(
    flights: DataFrame,
    model_dir: str,
    reg_param: float = BASE_MODEL.reg_param,
    max_iter: int = BASE_MODEL.max_iter,
    threshold: float = BASE_MODEL.threshold,
) -> bool:
    """Train the classifier and publish it with its encoder as the current version of ``model_dir``.

    Hyperparameters default to the base model's; pass tuned values to override them. Returns False
    without saving if the training set is missing either class.
    """
    with cached(prepare_examples(flights).filter(IS_TRAIN)) as train:
        classifier = fit_logistic(
            train, FEATURES, Candidate(reg_param, max_iter, threshold)
        )
    return _save(flights.sparkSession, classifier, model_dir)


def score_departures(
    spark: SparkSession,
    source: str,
    model_dir: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream flights from ``source`` and score each exactly once with the saved classifier.

    Writes one row per flight, with a ``status`` of ``scored``, ``incomplete`` (missing feature) or
    ``unseen`` (category not seen in training). The arrival delay is never read.
    """
    classifier = LogisticClassifier.load(
        spark, storage.current_version(spark, model_dir)
    )
    create_table(spark, table, LIVE_SCORES_SCHEMA, by_load=True)
    departures = read_parquet_stream(spark, source, FLIGHTS.schema).drop("arr_delay")
    scores = classifier.score(departures).selectExpr(
        "flight_id",
        f"""CASE WHEN NOT {HAS_INPUTS} THEN 'incomplete'
                 WHEN features IS NULL THEN 'unseen'
                 ELSE 'scored' END AS status""",
        "probability",
        "prediction",
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        append_load(batch, table, load_id)

    return run_loads(scores, process_batch, checkpoint, every)
