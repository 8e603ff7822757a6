"""Evaluation metrics for binary classifiers. Labels and predictions are 1 or 0."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, desc, explode, expr, lit

from millrace.functions.sql_text import identifier
from millrace.operators.ordering import running_totals

METRIC_NAMES = ("TP", "FP", "TN", "FN", "Precision", "Recall", "F1")

# F1 is computed from counts so that equal scores also compare equal as doubles. As with the
# precision/recall formula, it is undefined when there are no true positives.
_RATE_EXPRS = (
    "try_divide(tp, tp + fp) AS precision",
    "try_divide(tp, tp + fn) AS recall",
    "if(tp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS f1",
)

_CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}

# Aggregates a bounded number of rows, each with the positives (``ones``) and negatives (``zeros``)
# at one score ``level``. A positive outranks negatives at lower levels and ties at the same level.
_AREA_UNDER_CURVE = """try_divide(
    aggregate(
        sort_array(collect_list((level, ones, zeros))),
        (0D AS wins, 0D AS below),
        (sums, point) -> (sums.wins + point.ones * (sums.below + point.zeros / 2) AS wins,
                          sums.below + point.zeros AS below)
    ).wins,
    double(sum(ones)) * sum(zeros)) AS auc"""


def _cell_counts(prediction: str, label: str) -> list[Column]:
    prediction_sql = identifier(prediction)
    label_sql = identifier(label)
    return [
        expr(
            f"count_if({prediction_sql} = {predicted} AND {label_sql} = {actual}) AS {name}"
        )
        for name, (predicted, actual) in _CONFUSION_CELLS.items()
    ]


def confusion_matrix(
    df: DataFrame,
    prediction: str = "prediction",
    label: str = "label",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute tp, fp, tn, fn, precision, recall and f1 per group. Division by zero yields null."""
    return (
        df.groupBy(*by)
        .agg(*_cell_counts(prediction, label))
        .selectExpr("*", *_RATE_EXPRS)
    )


def evaluate_model(
    scored_df: DataFrame, label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``confusion_matrix`` and exact ``auc`` of ``margin`` per group, in one pass."""
    cells_df = scored_df.groupBy(*by, "margin").agg(*_cell_counts("prediction", label))
    counts_df = cells_df.selectExpr("*", "tp + fn AS positives", "fp + tn AS negatives")
    cumulative_df = running_totals(counts_df, [*by, "margin"], ["negatives"])
    return _aggregate_auc(cumulative_df, by, _CONFUSION_CELLS).selectExpr(
        *by, *_CONFUSION_CELLS, *_RATE_EXPRS, "auc"
    )


def classification_metrics(
    df: DataFrame, prediction: str = "prediction", label: str = "label"
) -> DataFrame:
    """Unpivot the seven ``confusion_matrix`` metrics into rows of ``metric`` and ``value``."""
    matrix = confusion_matrix(df, prediction, label).toDF(*METRIC_NAMES)
    return matrix.unpivot([], matrix.columns, "metric", "value")


def _labelled_scores(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    scores_df = df.selectExpr(
        *by, f"{identifier(score)} AS score", f"{identifier(label)} AS label"
    )
    return scores_df.filter("score IS NOT NULL AND label IS NOT NULL")


def _counts_by_score(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score and add their running totals."""
    counts_df = (
        _labelled_scores(df, score, label, by)
        .groupBy(*by, "score")
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
        )
    )
    return running_totals(counts_df, [*by, "score"], ["positives", "negatives"])


def roc_auc(
    df: DataFrame, score: str, label: str = "label", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC ``auc`` per group.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as one half.
    """
    return _aggregate_auc(_counts_by_score(df, score, label, by), by)


def _aggregate_auc(
    df: DataFrame, by: Sequence[str], count_cols: Iterable[str] = ()
) -> DataFrame:
    """Aggregate per-score counts into totals and ``auc`` for each group.

    Pairs are counted from running totals rather than enumerated. The running totals span all
    groups, so the contribution of preceding groups is subtracted.
    """
    count_cols = ["positives", "negatives", *count_cols]
    # Use decimals because pair counts can overflow 64-bit integers.
    negatives_below = expr("CAST(negatives_so_far - negatives AS decimal(15, 0))")
    totals_df = (
        df.withColumn("below", negatives_below)
        .groupBy(*by)
        .agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols),
            expr("sum(positives * (2 * below + negatives)) AS wins_twice"),
            expr("min(below) AS before"),
        )
    )
    u_statistic = "double(wins_twice - 2 * before * positives) / 2"
    return totals_df.selectExpr(
        *by,
        *count_cols,
        f"try_divide({u_statistic}, double(positives) * negatives) auc",
    )


def binned_roc_auc(
    df: DataFrame,
    score: str,
    label: str = "label",
    by: Sequence[str] = (),
    bins: int = 1_000,
) -> DataFrame:
    """Approximate ``roc_auc`` in one pass, using a curve of at most ``bins`` points per group.

    Mergeable sketches reduce each class to ``bins / 2`` evenly spaced quantiles, and AUC is
    computed from the two sets of quantiles. The error is below ``3 / bins`` regardless of score
    distribution, ties or class imbalance.
    """
    num_quantiles = bins // 2
    percentiles = ", ".join(
        repr((i + 0.5) / num_quantiles) for i in range(num_quantiles)
    )
    quantiles = expr(
        f"percentile_approx(score, array({percentiles}), {4 * bins}) AS quantiles"
    )
    quantiles_df = (
        _labelled_scores(df, score, label, by)
        .groupBy(*by, "label")
        .agg(expr("count(*) AS rows"), quantiles)
    )
    curves_df = (
        quantiles_df.withColumn("level", explode("quantiles"))
        .groupBy(*by, "level")
        .agg(
            expr("sum(label * rows) AS ones"), expr("sum((1 - label) * rows) AS zeros")
        )
    )
    return curves_df.groupBy(*by).agg(
        expr(f"sum(ones) div {num_quantiles} AS positives"),
        expr(f"sum(zeros) div {num_quantiles} AS negatives"),
        expr(_AREA_UNDER_CURVE),
    )


def threshold_curve(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Compute the confusion matrix with each distinct score as the ``threshold``.

    Scores above the threshold predict 1. ``best`` flags the threshold with the highest F1, with
    ties going to the lowest threshold.
    """
    counts_df = _counts_by_score(df, score, label).selectExpr(
        "score AS threshold",
        "positives_total - positives_so_far AS tp",
        "negatives_total - negatives_so_far AS fp",
        "negatives_so_far AS tn",
        "positives_so_far AS fn",
    )
    curve_df = counts_df.selectExpr("*", *_RATE_EXPRS)
    best = curve_df.filter("f1 IS NOT NULL").orderBy(desc("f1"), "threshold").first()
    return curve_df.withColumn(
        "best", col("threshold") == best.threshold if best else lit(False)
    )


def calibration(
    scored_df: DataFrame, label: str = "label", bands: int = 10
) -> DataFrame:
    """Compute the row count, mean ``probability`` and positive rate per probability ``band``.

    Bands are equal-width bins numbered from 0. For a well-calibrated model, ``predicted`` and
    ``observed`` agree.
    """
    band = expr(f"least(int(probability * {bands:d}), {bands - 1:d}) AS band")
    return (
        scored_df.dropna(subset=["probability", label])
        .groupBy(band)
        .agg(
            count("*").alias("rows"),
            avg("probability").alias("predicted"),
            avg(label).alias("observed"),
        )
    )
