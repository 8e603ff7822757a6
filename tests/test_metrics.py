"""Tests for classification metrics, checked against brute-force pairwise comparison."""

import random
from itertools import product

import pytest

from millrace.operators import metrics
from millrace.session import temporary_settings
from millrace.sources.tables import local_table
from tests.support import assert_rows

SCHEMA = "kind string, margin double, label int"


def brute_force_auc(rows):
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives, negatives = (
        [score for _, score, label in rows if label == target] for target in (1, 0)
    )
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    )
    return (
        concordant / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(4)
    labels = [int(rng.random() < 0.3) for _ in range(1_500)]
    return {
        "smooth": [("smooth", rng.gauss(label, 1), label) for label in labels],
        "tied": [("tied", float(rng.randrange(3) + label), label) for label in labels],
        "constant": [("constant", 0.0, 0), ("constant", -0.0, 1)],
        "rare": [("rare", n / 100, int(n == 700)) for n in range(1_000)],
        None: [(None, 1.0, 1)],
    }


@pytest.fixture
def scored(spark, groups):
    return local_table(spark, [row for rows in groups.values() for row in rows], SCHEMA)


@pytest.mark.parametrize(
    ("measure", "tolerance"),
    [
        (lambda df: metrics.roc_auc(df, "margin", by=["kind"]), 1e-12),
        (lambda df: metrics.binned_roc_auc(df, "margin", by=["kind"]), 3e-3),
        (
            lambda df: metrics.evaluate_model(
                df.selectExpr("*", "0 prediction"), by=["kind"]
            ),
            1e-12,
        ),
    ],
    ids=["exact", "binned", "of a model"],
)
def test_roc_auc_matches_brute_force(spark, scored, groups, measure, tolerance):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = dict(measure(scored).select("kind", "auc").collect())
    expected = {kind: brute_force_auc(rows) for kind, rows in groups.items()}
    assert actual == pytest.approx(expected, abs=tolerance)


def test_metrics_match_hand_computed_values(spark):
    rows = [(0.9, 1), (0.8, 1), (0.7, 0), (0.4, 1), (0.4, 0), (0.1, 0), (None, 1)]
    df = local_table(spark, rows, "margin double, label int")
    scored_df = df.selectExpr(
        "*", "int(margin > 0.5) AS prediction", "margin AS probability"
    )
    assert_rows(
        metrics.evaluate_model(scored_df), [(2, 1, 2, 1, 2 / 3, 2 / 3, 2 / 3, 7.5 / 9)]
    )
    assert_rows(
        metrics.calibration(scored_df, bands=2),
        [(0, 3, 0.3, 1 / 3), (1, 3, 0.8, 2 / 3)],
    )


def test_auc_distinguishes_large_and_nearly_equal_margins(spark):
    for low, high in ((25.0, 30.0), (1.0, 1.0 + 1e-9)):
        df = local_table(spark, [("k", low, 0), ("k", high, 1)], SCHEMA)
        assert (
            metrics.evaluate_model(df.selectExpr("*", "1 AS prediction")).first().auc
            == 1.0
        )


def test_metric_is_null_when_denominator_is_zero(spark):
    actual_df = metrics.classification_metrics(
        spark.sql("SELECT 0 AS prediction, 1 AS label")
    )
    expected = {
        "TP": 0,
        "FP": 0,
        "TN": 0,
        "FN": 1,
        "Precision": None,
        "Recall": 0,
        "F1": None,
    }
    assert dict(actual_df.collect()) == expected


def test_threshold_curve_breaks_f1_ties_by_lowest_threshold(spark):
    rows = list(zip(map(float, range(5)), [0, 1, 0, 0, 1]))
    curve_df = metrics.threshold_curve(
        local_table(spark, rows, "score double, label int"), "score"
    )
    assert_rows(
        curve_df.filter("f1 > 0.6").select("threshold", "best"),
        [(0.0, True), (3.0, False)],
    )
