"""Jobs that maintain daily prices and train, release and serve the forecasting models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from millrace import storage
from millrace.functions.dates import epoch_to_date
from millrace.functions.json_values import json_encode
from millrace.functions.numbers import is_finite
from millrace.operators.forecasting import (
    SCALER_COLUMNS,
    FITTED_SCHEMA,
    MODEL_SCHEMA,
    fit_models,
    fit_shared_model,
    forecast,
    load_models,
    save_models,
)
from millrace.operators.timeseries import bounded_mean
from millrace.plans.prices import scoring
from millrace.plans.prices.preparation import (
    read_feed,
    read_ticks,
    scaled_days,
    split_days,
    training_pairs,
)
from millrace.plans.prices.schema import (
    PREDICTION_SCHEMA,
    DAILY_SCHEMA,
    RESPONSE_SCHEMA,
    REQUESTS,
    TICKS,
)
from millrace.scratch import cached, materialize
from millrace.sinks.fan_out import fan_out
from millrace.sinks.files import write_json
from millrace.sinks.quarantine import write_quarantine
from millrace.sinks.tables import append_load, create_table
from millrace.sinks.upsert import UpsertTable
from millrace.streaming.arrivals import read_parquet_stream
from millrace.streaming.loads import run_loads


def train_models(ticks: DataFrame, model_dir: str, seed: int = 0) -> DataFrame:
    """Train and save a model for each series with at least one training pair.

    Returns the saved models with their training errors.
    """
    save_models(fit_models(training_pairs(split_days(ticks)), seed), model_dir)
    return load_models(ticks.sparkSession, model_dir, FITTED_SCHEMA)


def train_and_predict(
    spark: SparkSession, source: str, model_dir: str, seed: int = 0
) -> DataFrame:
    """Train and save a model per series from tick files, then forecast the holdout set."""
    days = materialize(split_days(read_ticks(spark, source)))
    save_models(fit_models(training_pairs(days), seed), model_dir)
    return scoring.holdout_forecasts(days, load_models(spark, model_dir))


def forecast_single_feed(
    spark: SparkSession, source: str, model_dir: str, seed: int = 0
) -> DataFrame:
    """Train and save a single model from a feed's exports, then generate next-day forecasts.

    Returns each daily price with the saved network weights and its next-day forecast. The weights
    and forecast are null if there are too few days to train on.
    """
    days = materialize(split_days(read_feed(spark, source)))
    save_models(fit_models(training_pairs(days), seed), model_dir)
    return days.join(load_models(spark, model_dir), "series", "left").select(
        "day", "price", "split", forecast("price").alias("forecast"), "units", "bias"
    )


def release(
    spark: SparkSession, source: str, model_dir: str, seed: int = 0
) -> DataFrame:
    """Train models from tick files, then save and reload them.

    Returns each model's smoke test predictions before saving and after reloading.
    """
    with cached(
        fit_models(training_pairs(split_days(read_ticks(spark, source))), seed)
    ) as trained:
        before = materialize(
            scoring.score_smoke_request(trained, "trained_prediction").drop(
                *SCALER_COLUMNS
            )
        )
        save_models(trained, model_dir)
    after = scoring.score_smoke_request(
        load_models(spark, model_dir), "loaded_prediction"
    )
    joined = before.join(after, ["series", "instance"], "left")
    return joined.select(
        "series", "instance", *SCALER_COLUMNS, "trained_prediction", "loaded_prediction"
    )


def retrain(
    ticks: DataFrame, serving_dir: str, model_dir: str, seed: int = 0
) -> DataFrame:
    """Retrain every series, replacing a serving model only if the new one outperforms it.

    Models are compared by mean absolute error (MAE) on the holdout set. The better model for each
    series, or its only model, is published in the current version of ``model_dir``, which may be
    the same as ``serving_dir``. Returns both MAEs per series and whether its model was replaced.
    """
    days = materialize(split_days(ticks))
    serving = load_models(ticks.sparkSession, serving_dir)
    retrained = materialize(
        fit_models(training_pairs(days), seed).select(serving.columns)
    )

    def evaluate(models: DataFrame, mae_column: str) -> DataFrame:
        errors = scoring.backtest(days, models).select(
            "series", col("mae").alias(mae_column)
        )
        return models.select("series").join(errors, "series", "left")

    joined = evaluate(serving, "serving_mae").join(
        evaluate(retrained, "new_mae"), "series", "full"
    )
    replaced_expr = "coalesce(new_mae < serving_mae, new_mae IS NOT NULL) AS replaced"
    outcomes = materialize(joined.selectExpr("*", replaced_expr))
    replaced = outcomes.filter("replaced")
    retained = serving.join(replaced, "series", "left_anti")
    save_models(
        retained.unionByName(retrained.join(replaced, "series", "left_semi")), model_dir
    )
    return outcomes


def train_shared_model(ticks: DataFrame, model_dir: str, seed: int = 0) -> DataFrame:
    """Train one network on the training pairs of all series and return its state after each epoch.

    The final network is saved with each series' scaler in the standard model table format.
    """
    days = materialize(split_days(ticks))
    epochs = fit_shared_model(training_pairs(days), seed)
    weights_json = epochs.select(
        max_by(json_encode(struct("units", "bias")), "epoch")
    ).first()[0]
    if weights_json is not None:
        scalers = (
            scaled_days(days).select("series", "price_min", "price_max").distinct()
        )
        models = scalers.withColumn(
            "network", from_json(lit(weights_json), MODEL_SCHEMA)
        )
        save_models(
            models.select(*scalers.columns, "network.units", "network.bias"), model_dir
        )
    return epochs


def answer_requests(requests: DataFrame, model_dir: str, target: str) -> DataFrame:
    """Batch score requests with the saved models, writing one JSON response per request.

    The responses are published as the current version of ``target``, then read back and returned.
    """
    spark = requests.sparkSession
    responses = scoring.replies(
        scoring.match_requests(requests, load_models(spark, model_dir))
    )
    path = storage.publish_version(spark, target, partial(write_json, responses))
    return spark.read.json(path, RESPONSE_SCHEMA)


def answer_arriving_requests(
    spark: SparkSession,
    source: str,
    model_dir: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score streaming requests exactly once, appending one row per instance.

    Each micro-batch reloads the current models. Rejected requests are written to ``quarantine``.
    """
    create_table(spark, table, PREDICTION_SCHEMA, by_load=True)

    def process_batch(requests: DataFrame, load_id: str) -> None:
        fan_out(
            scoring.match_requests(
                requests, load_models(requests.sparkSession, model_dir)
            ),
            lambda matched: append_load(
                scoring.score_instances(matched), table, load_id
            ),
            lambda matched: write_quarantine(
                scoring.get_rejected_requests(matched), quarantine, load_id
            ),
        )

    return run_loads(
        read_parquet_stream(spark, source, REQUESTS.schema),
        process_batch,
        checkpoint,
        every,
    )


def daily_table(path: str) -> UpsertTable:
    """Return the upsert table maintained by ``keep_daily_prices``."""
    return UpsertTable(path, DAILY_SCHEMA, key=("series", "day"))


def keep_daily_prices(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate the tick stream and upsert the results into the daily price table.

    There is no watermark, so late-arriving ticks always update their day. The state store holds one
    small row per series and day, and each micro-batch merges only the days that changed.
    """
    ticks = read_parquet_stream(spark, source, TICKS.schema).dropna(
        subset=["series", "epoch_seconds"]
    )
    days = (
        ticks.filter(is_finite("weighted_price"))
        .groupBy("series", epoch_to_date("epoch_seconds").alias("day"))
        .agg(
            expr("count(*) AS priced_ticks"),
            bounded_mean("weighted_price").alias("price"),
            expr("max(received_at) AS last_received_at"),
        )
    )
    return run_loads(days, daily_table(target).merge, checkpoint, every, "update")
