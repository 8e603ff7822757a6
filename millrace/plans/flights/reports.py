"""Reports on the classifier's input data, the rule-based baseline and fitted models."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.numbers import is_finite, threshold_label
from millrace.operators import metrics
from millrace.operators.classification import (
    best_candidate,
    cross_validate,
    fit_estimator,
    fit_logistic,
)
from millrace.operators.features import FeatureEncoder
from millrace.operators.splits import IS_TRAIN, in_hash_sample
from millrace.plans.flights.preparation import (
    IS_COMPLETE,
    prepare_examples,
    with_label,
    with_label_and_split,
)
from millrace.plans.flights.schema import (
    BASE_MODEL,
    FEATURES,
    LATE_MINUTES,
    SETTINGS_SCHEMA,
    TRAIN_FRACTION,
    TREE_DEPTH,
    TUNING_GRID,
)
from millrace.scratch import cached
from millrace.sources.tables import local_table

# Number of bins for a feature's candidate splits; each bin holds under 1% of the flights.
_TREE_BINS = 128


def summarize_splits(flights: DataFrame) -> DataFrame:
    """Count the total, complete and late flights in each hash-based split."""
    counts = (
        with_label_and_split(flights)
        .groupBy("split")
        .agg(
            expr("count(*) AS flights"),
            expr(f"count_if({IS_COMPLETE}) AS usable"),
            expr(f"count_if({IS_COMPLETE} AND label = 1) AS late"),
        )
    )
    return counts.selectExpr("*", "try_divide(late, usable) AS late_share")


def build_feature_vectors(flights: DataFrame) -> DataFrame:
    """Build a feature vector for each complete flight, or null if it has an unseen category."""
    complete = prepare_examples(flights)
    encoder = FeatureEncoder.fit(complete.filter(IS_TRAIN), FEATURES)
    return encoder.encode(complete).select("flight_id", "split", "label", "features")


def predict_baseline(flights: DataFrame) -> DataFrame:
    """Predict late arrival from late departure, keeping only flights with both delays finite."""
    labeled = with_label(
        flights.filter(is_finite("dep_delay") & is_finite("arr_delay"))
    )
    return labeled.withColumn("prediction", threshold_label("dep_delay", LATE_MINUTES))


def baseline_roc_auc(flights: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of departure delay as a raw score and as a binary prediction."""
    wide_scores = predict_baseline(flights).selectExpr(
        "label", "dep_delay raw", "prediction hard"
    )
    scores = wide_scores.unpivot("label", ["raw", "hard"], "score_kind", "score")
    score_kinds = local_table(
        flights.sparkSession, [("raw",), ("hard",)], "score_kind string"
    )
    aucs = metrics.roc_auc(scores, "score", by=["score_kind"])
    return score_kinds.join(aucs, "score_kind", "left").fillna(
        0, ["positives", "negatives"]
    )


def logistic_coefficients(flights: DataFrame) -> DataFrame:
    """Return the base model's raw and standardized coefficients and its intercept."""
    terms = []
    with cached(prepare_examples(flights).filter(IS_TRAIN)) as train:
        classifier = fit_logistic(train, FEATURES, BASE_MODEL)
        if classifier:
            stddev_exprs = (
                f"stddev_samp(features[{i}])" for i in range(len(FEATURES.names))
            )
            stddevs = classifier.encoder.encode(train).selectExpr(*stddev_exprs).first()
            weights = classifier.coefficients
            terms = [
                (n, w, std, w * std)
                for n, w, std in zip(FEATURES.names, weights, stddevs)
            ]
            terms.append(("intercept", classifier.intercept, None, None))
    schema = "term string, coefficient double, feature_std double, standardised double"
    return local_table(flights.sparkSession, terms, schema)


def cross_validation_grid(flights: DataFrame) -> DataFrame:
    """Compute each tuning candidate's mean ROC AUC over two folds assigned by flight ID hash."""
    fold = in_hash_sample("flight_id", TRAIN_FRACTION / 2).cast("int")
    with cached(
        prepare_examples(flights).filter(IS_TRAIN).withColumn("fold", fold)
    ) as train:
        mean_aucs = cross_validate(train, FEATURES, TUNING_GRID, "fold", folds=2)
    best_params = best_candidate(mean_aucs)
    return local_table(
        flights.sparkSession,
        [
            (*candidate, auc, candidate == best_params)
            for candidate, auc in mean_aucs.items()
        ],
        f"{SETTINGS_SCHEMA}, mean_auc double, best boolean",
    )


def decision_tree_scores(flights: DataFrame, seed: int = 0) -> DataFrame:
    """Score both splits with a decision tree, excluding test flights with an unseen category."""
    complete = prepare_examples(flights)
    tree = DecisionTreeClassifier(maxDepth=TREE_DEPTH, maxBins=_TREE_BINS, seed=seed)
    with cached(complete.filter(IS_TRAIN)) as train:
        classifier = fit_estimator(train, FEATURES, tree)
        scored = (
            classifier.score(complete)
            if classifier
            else _score_single_leaf(train, complete)
        )
    return scored.select("flight_id", "split", "label", "probability", "prediction")


def _score_single_leaf(train: DataFrame, complete: DataFrame) -> DataFrame:
    """Predict the only label in a single-class training set, as a single-leaf tree would."""
    label = train.selectExpr("coalesce(max(label), 0)").first()[0]
    encoded = (
        FeatureEncoder.fit(train, FEATURES)
        .encode(complete)
        .filter("features IS NOT NULL")
    )
    return encoded.selectExpr(
        "*", f"double({label}) AS probability", f"{label} AS prediction"
    )
