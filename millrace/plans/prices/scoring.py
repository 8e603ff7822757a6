"""Scoring with saved models, implemented as a join on the series plus a column expression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit, posexplode, transform, when

from millrace.functions.json_values import JSON_VALUE, numbers_or_null
from millrace.operators.columns import compute_once
from millrace.operators.forecasting import (
    SCALER_COLUMNS,
    forecast,
    forecast_each,
    forecast_path,
)
from millrace.operators.json_parsing import parse_json
from millrace.operators.splits import IS_TEST
from millrace.operators.timeseries import with_lead_columns
from millrace.plans.prices.schema import FORECAST_DAYS, SERIES_KEY, SMOKE_REQUEST

IS_SCORABLE = "status = 'ok'"

_STATUS = "CASE WHEN prices IS NULL THEN 'invalid' WHEN units IS NULL THEN 'no_model' ELSE 'ok' END"


def holdout_forecasts(days: DataFrame, models: DataFrame) -> DataFrame:
    """Return the one-step forecast and the actual next price for each observed holdout price."""
    test_days = with_lead_columns(days.filter(IS_TEST), "day", ["price"], SERIES_KEY)
    return test_days.join(models, "series").select(
        "series", "day", "price", forecast("price").alias("forecast"), "next_price"
    )


def backtest(days: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's holdout MAE and RMSE, and the MAE of a naive previous-price baseline."""
    pairs = holdout_forecasts(days, models).filter("next_price IS NOT NULL")
    errors = pairs.selectExpr(
        "series", "forecast - next_price AS error", "price - next_price AS naive"
    )
    return errors.groupBy("series").agg(
        expr("int(count(*)) AS pairs"),
        expr("avg(abs(error)) AS mae"),
        expr("sqrt(avg(error * error)) AS rmse"),
        expr("avg(abs(naive)) AS naive_mae"),
    )


def recursive_forecasts(
    days: DataFrame, models: DataFrame, horizon: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast ``horizon`` days past each series' latest price, feeding forecasts back as input."""
    latest_prices = days.groupBy("series").agg(
        expr("max(day) AS last_day"), expr("max_by(price, day) AS price")
    )
    forecast_steps = posexplode(forecast_path("price", horizon)).alias(
        "step", "forecast"
    )
    forecasts = latest_prices.join(models, "series").select(
        "series", "last_day", forecast_steps
    )
    return forecasts.selectExpr(
        "series", "step + 1 AS horizon", "last_day + step + 1 AS day", "forecast"
    )


def score_smoke_request(models: DataFrame, output_col: str) -> DataFrame:
    """Return each model's scaler and its forecast for each smoke test ``instance``."""
    inputs = models.withColumn("instance", explode(lit(list(SMOKE_REQUEST))))
    return inputs.select(
        "series", "instance", *SCALER_COLUMNS, forecast("instance").alias(output_col)
    )


def match_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Parse each request's ``prices``, join its model and set ``status``: invalid, no_model or ok.

    A body is valid if ``instances`` is a non-empty array containing only finite JSON numbers.
    """
    parsed = parse_json(
        requests, "body", f"struct<instances: array<{JSON_VALUE}>>", into="request"
    )
    with_prices = compute_once(parsed, "prices", numbers_or_null("request.instances"))
    matched_requests = with_prices.drop("request", "well_formed").join(
        models, "series", "left"
    )
    return matched_requests.withColumn("status", expr(_STATUS))


def replies(matched_requests: DataFrame) -> DataFrame:
    """Build one response per request, with a ``[forecast]`` per instance if it is scorable."""
    predictions = transform(forecast_each("prices"), lambda price: array(price))
    predictions_or_null = when(expr(IS_SCORABLE), predictions).alias("predictions")
    return matched_requests.select("request_id", "status", predictions_or_null)


def score_instances(matched_requests: DataFrame) -> DataFrame:
    """Return one forecast row per scorable instance, flagging prices outside the training range."""
    scorable_requests = matched_requests.filter(IS_SCORABLE)
    instances = scorable_requests.selectExpr(
        "*", "posexplode(prices) AS (instance_no, price)"
    )
    return instances.select(
        "request_id",
        "instance_no",
        "price",
        forecast("price").alias("forecast"),
        expr("price NOT BETWEEN price_min AND price_max AS out_of_range"),
    )


def get_rejected_requests(matched_requests: DataFrame) -> DataFrame:
    """Return the requests that cannot be scored, with the rejection reason."""
    return matched_requests.filter(f"NOT ({IS_SCORABLE})").selectExpr(
        "request_id", "received_at", "series", "body", "status AS reason"
    )


def compute_range_drift(matched_requests: DataFrame) -> DataFrame:
    """Count input prices outside the training range for each model with scorable requests.

    The network's output is bounded, so it cannot track prices far outside that range. A high
    ``outside_share`` therefore indicates that the model needs retraining.
    """
    inputs = matched_requests.filter(IS_SCORABLE).select(
        "series", *SCALER_COLUMNS, explode("prices").alias("price")
    )
    counts = inputs.groupBy("series").agg(
        expr("count(*) AS instances"),
        expr("count_if(price < price_min) AS below_range"),
        expr("count_if(price > price_max) AS above_range"),
    )
    return counts.selectExpr(
        "*", "(below_range + above_range) / instances AS outside_share"
    )
