"""Daily time series operators: resampling, holdout splits, scaling and next-step pairs.

``by`` lists the key columns that identify a series. Ticks are pre-aggregated by day before the
shuffle. Each series then has one row per day regardless of tick volume, so window partitions are
bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    row_number,
    when,
)

from millrace.functions.dates import epoch_to_date
from millrace.functions.numbers import finite_or_null, is_finite
from millrace.functions.text import ColumnOrName, as_column


def bounded_mean(value_col: str) -> Column:
    """Return the mean, clamped between the minimum and maximum.

    Floating-point error could otherwise make the mean of identical values differ from them, and
    scaling would amplify that difference into a spurious signal in a constant series.
    """
    return least(greatest(avg(value_col), F.min(value_col)), F.max(value_col))


def daily_mean(
    ticks: DataFrame, epoch_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``ticks`` and ``finite`` counts and the ``mean`` per series and UTC ``day``.

    The mean covers finite values only. Ticks with a null series key or timestamp are dropped, and
    missing days are not filled in.
    """
    dated_df = ticks.dropna(subset=[*by, epoch_col]).select(
        *by,
        epoch_to_date(epoch_col).alias("day"),
        finite_or_null(value_col).alias("value"),
    )
    return dated_df.groupBy(*by, "day").agg(
        expr("count(*) AS ticks"),
        expr("count(value) AS finite"),
        bounded_mean("value").alias("mean"),
    )


def holdout_last(
    df: DataFrame, order_by: str, test_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` and a ``split`` that holds out each series' last rows as test."""
    window = Window.partitionBy(*by).orderBy(order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    length = count("*").over(unbounded_window)
    numbered_df = df.withColumns(
        {"position": row_number().over(window), "_length": length}
    )
    split = expr(f"if(position > _length - {test_size:d}, 'test', 'train')")
    return numbered_df.withColumn("split", split).drop("_length")


def with_lead_columns(
    df: DataFrame, order_by: str, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``next_<column>`` from the series' next row, regardless of gaps; null on its last row."""
    window = Window.partitionBy(*by).orderBy(order_by)
    return df.withColumns({f"next_{name}": lead(name).over(window) for name in columns})


def next_step_pairs(
    df: DataFrame, order_by: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each value (``x``) with the next in its series (``y``), so n rows yield n - 1 pairs."""
    pairs_df = with_lead_columns(df, order_by, [order_by, value_col], by).filter(
        isnotnull(f"next_{order_by}")
    )
    return pairs_df.withColumnsRenamed({value_col: "x", f"next_{value_col}": "y"})


def fit_scaler(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``<value_col>_min`` and ``<value_col>_max``, computed over each series' training rows.

    Series with no training rows are dropped.
    """
    window = Window.partitionBy(*by)
    train_value = when(col("split") == "train", col(value_col))
    bounds = {
        f"{value_col}_min": F.min(train_value).over(window),
        f"{value_col}_max": F.max(train_value).over(window),
    }
    return df.withColumns(bounds).filter(isnotnull(f"{value_col}_min"))


def _range(min_col: str, max_col: str) -> Column:
    return when(col(max_col) == col(min_col), 1.0).otherwise(
        col(max_col) - col(min_col)
    )


def scale(value: ColumnOrName, min_col: str, max_col: str) -> Column:
    """Apply min-max scaling without clipping. A zero range is treated as 1."""
    return (as_column(value) - col(min_col)) / _range(min_col, max_col)


def unscale(value: ColumnOrName, min_col: str, max_col: str) -> Column:
    """Apply the inverse of ``scale``."""
    return as_column(value) * _range(min_col, max_col) + col(min_col)


def coverage_stats(
    ticks: DataFrame, epoch_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each series' UTC ``days`` with a finite value and measure the gaps between them.

    Also returns ``first_day``, ``last_day``, ``missing_days`` and ``longest_gap``, which are null
    for a series with no such days.
    """
    day = when(is_finite(value_col), epoch_to_date(epoch_col)).alias("day")
    days_df = ticks.dropna(subset=list(by)).select(*by, day).distinct()
    previous_day = lag("day").over(Window.partitionBy(*by).orderBy("day"))
    return (
        days_df.withColumn("previous", previous_day)
        .groupBy(*by)
        .agg(
            expr("int(count(day)) AS days"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("int(datediff(max(day), min(day)) + 1 - count(day)) AS missing_days"),
            expr("max(datediff(day, coalesce(previous + 1, day))) AS longest_gap"),
        )
    )
