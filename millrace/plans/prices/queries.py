"""Queries that run the price jobs and reports against the stored tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.partitioning import ensure_parallelism
from millrace.plans.prices import jobs, preparation, scoring
from millrace.plans.prices.schema import MODELS, REQUESTS, TICKS
from millrace.plans.replay import Replay
from millrace.sources.delimited import COMMA


def _stage_files(spark: SparkSession, data_dir: str, replay: Replay) -> str:
    ticks = TICKS.read(spark, data_dir).drop("received_at")
    return replay.deliver_delimited(ticks, "ticks", preparation.TICK_DIALECT)


def daily_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per series and UTC day."""
    return preparation.aggregate_daily_prices(TICKS.read(spark, data_dir))


def daily_mean_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks out of order, restarting midway, and return the daily price table."""
    replay = Replay(spark)
    for landing_dir in replay.arrivals(TICKS.read(spark, data_dir), "ticks"):
        jobs.keep_daily_prices(
            spark, landing_dir, replay.path("daily"), replay.path("checkpoint")
        )
    return jobs.daily_table(replay.path("daily")).read(spark)


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' gaps and whether it has enough days to train a model."""
    return preparation.check_readiness(TICKS.read(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each series' daily prices chronologically and hold out the last 30."""
    return preparation.split_days(TICKS.read(spark, data_dir))


def min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each daily price by its series' training range, then invert the scaling."""
    scaled = preparation.scaled_days(holdout_split(spark, data_dir))
    return scaled.select(
        "series", "day", "price_min", "price_max", "scaled", "restored"
    )


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each scaled training price with the next one."""
    pairs = preparation.training_pairs(holdout_split(spark, data_dir))
    return pairs.drop("price_min", "price_max")


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models on tick files and return their forecasts for the holdout set."""
    replay = Replay(spark)
    source = _stage_files(spark, data_dir, replay)
    return jobs.train_and_predict(spark, source, replay.path("models"))


def single_feed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat all ticks as a single feed and return its daily prices, model and forecasts."""
    replay = Replay(spark)
    feed_export = TICKS.read(spark, data_dir).selectExpr(
        "epoch_seconds AS Timestamp",
        "received_at AS Received",
        "weighted_price AS Weighted_Price",
    )
    source = replay.deliver_delimited(feed_export, "feed", COMMA)
    return jobs.forecast_single_feed(spark, source, replay.path("model"))


def release_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new model's smoke test predictions before saving and after reloading."""
    replay = Replay(spark)
    return jobs.release(
        spark, _stage_files(spark, data_dir, replay), replay.path("models")
    )


def fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per series and return its weights, scaler and training error."""
    return jobs.train_models(TICKS.read(spark, data_dir), Replay(spark).path("models"))


def retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain each series' model and report whether it beats the saved one on the holdout set."""
    ticks = TICKS.read(spark, data_dir)
    return jobs.retrain(ticks, MODELS.path(data_dir), Replay(spark).path("models"))


def fit_shared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single network on all series and return its weights and error after each epoch."""
    return jobs.train_shared_model(
        TICKS.read(spark, data_dir), Replay(spark).path("models")
    )


def holdout_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one step ahead from each of the last 30 observed days using the saved models."""
    return scoring.holdout_forecasts(
        holdout_split(spark, data_dir), MODELS.read(spark, data_dir)
    )


def backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each saved model on the last 30 days against a naive previous-price baseline."""
    return scoring.backtest(
        holdout_split(spark, data_dir), MODELS.read(spark, data_dir)
    )


def recursive_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 30 days using the saved models."""
    days = preparation.priced_days(TICKS.read(spark, data_dir))
    return scoring.recursive_forecasts(days, MODELS.read(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each forecast request."""
    requests = ensure_parallelism(REQUESTS.read(spark, data_dir))
    return jobs.answer_requests(
        requests, MODELS.path(data_dir), Replay(spark).path("replies")
    )


def range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of request prices outside each saved model's training range."""
    requests = ensure_parallelism(REQUESTS.read(spark, data_dir))
    return scoring.compute_range_drift(
        scoring.match_requests(requests, MODELS.read(spark, data_dir))
    )
