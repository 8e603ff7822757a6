"""Transform ticks into daily prices and training pairs for each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, lit

from millrace.operators import timeseries
from millrace.operators.columns import conform, rename_like
from millrace.operators.forecasting import SCALER_COLUMNS
from millrace.operators.splits import IS_TRAIN
from millrace.plans.prices.schema import (
    FEED_SERIES,
    HOLDOUT_DAYS,
    SERIES_KEY,
    TICK_FILE_SCHEMA,
)
from millrace.sources.delimited import COMMA, Dialect, infer_types, read_delimited
from millrace.sources.tables import as_struct

# Series names are matched exactly, so a quoted empty string is a valid name rather than null.
TICK_DIALECT = Dialect(separator=",", escape='"', keep_empty=True)


def read_ticks(
    spark: SparkSession, source: str, default_series: str = FEED_SERIES
) -> DataFrame:
    """Read tick CSV files, matching columns by header name and ignoring extra columns.

    Header matching ignores case and underscores, and accepts ``Timestamp`` for ``epoch_seconds``.
    If there is no series column, all rows are assigned to ``default_series``. Empty fields are read
    as null; a value that cannot be cast to its column's type fails the job.
    """
    schema = as_struct(TICK_FILE_SCHEMA)
    ticks = rename_like(read_delimited(spark, source, TICK_DIALECT), schema.names)
    if "epoch_seconds" not in ticks.columns:
        ticks = ticks.withColumnRenamed("Timestamp", "epoch_seconds")
    if "series" not in ticks.columns:
        ticks = ticks.withColumn("series", lit(default_series))
    return conform(ticks, schema, allow_drift=False, validate=True)


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read ``Timestamp`` and ``Weighted_Price`` from a feed's CSV exports as a single series.

    Types are inferred, so timestamps may have fractional seconds. Other columns are ignored.
    """
    raw_ticks = read_delimited(spark, source, COMMA).select(
        "Timestamp", "Weighted_Price"
    )
    return conform(raw_ticks, infer_types(raw_ticks)).select(
        lit(FEED_SERIES).alias("series"),
        floor("Timestamp").alias("epoch_seconds"),
        col("Weighted_Price").cast("double").alias("weighted_price"),
    )


def aggregate_daily_prices(ticks: DataFrame) -> DataFrame:
    """Compute the tick count, non-null price count and nullable mean per series and UTC day."""
    daily_prices = timeseries.daily_mean(
        ticks, "epoch_seconds", "weighted_price", SERIES_KEY
    )
    return daily_prices.toDF("series", "day", "tick_count", "priced_ticks", "price")


def priced_days(ticks: DataFrame) -> DataFrame:
    """Return ``series``, ``day`` and ``price`` for each day with a non-null price."""
    return (
        aggregate_daily_prices(ticks)
        .filter("price IS NOT NULL")
        .select("series", "day", "price")
    )


def split_days(ticks: DataFrame) -> DataFrame:
    """Number the priced days in ``day_no`` and hold out each series' last days as the test set."""
    days = timeseries.holdout_last(priced_days(ticks), "day", HOLDOUT_DAYS, SERIES_KEY)
    return days.selectExpr("series", "day", "position AS day_no", "price", "split")


def scaled_days(days: DataFrame) -> DataFrame:
    """Add the training split's min/max bounds and the ``scaled`` and ``restored`` prices."""
    return (
        timeseries.fit_scaler(days, "price", SERIES_KEY)
        .withColumn("scaled", timeseries.scale("price", *SCALER_COLUMNS))
        .withColumn("restored", timeseries.unscale("scaled", *SCALER_COLUMNS))
    )


def training_pairs(days: DataFrame) -> DataFrame:
    """Pair each scaled price ``x`` in the training split with the next price ``y``."""
    train_days = scaled_days(days.filter(IS_TRAIN))
    pairs = timeseries.next_step_pairs(train_days, "day", "scaled", SERIES_KEY)
    return pairs.select("series", "day", "next_day", "x", "y", *SCALER_COLUMNS)


def check_readiness(ticks: DataFrame) -> DataFrame:
    """Report each series' gaps, which training skips, and whether it has enough days to train."""
    coverage = timeseries.coverage_stats(
        ticks, "epoch_seconds", "weighted_price", SERIES_KEY
    )
    return (
        coverage.withColumnRenamed("days", "priced_days")
        .withColumn(
            "training_pairs", expr(f"greatest(priced_days - {HOLDOUT_DAYS + 1}, 0)")
        )
        .withColumn("trainable", expr("training_pairs > 0"))
    )
