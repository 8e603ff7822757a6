"""Tests for the price forecasting models, compared with a naive last-price baseline."""

import math

import numpy as np
import pytest

from millrace.operators.forecasting import fit_models, load_models, save_models
from millrace.plans.prices import expected_sql, jobs, queries
from millrace.plans.prices.schema import MODELS, REQUESTS, TICKS
from millrace.sources.tables import local_table
from millrace.storage import current_version
from tests.odd_tables import SECONDS_PER_DAY, at
from tests.support import (
    assert_rows,
    remove_last_commit,
    write_to_inbox,
    run_sql,
    write_files,
)


def network(model, x):
    """Compute a model row's forward pass on scaled prices, as a NumPy reference."""

    def sigmoid(z):
        return 1 / (1 + np.exp(-z))

    return model.bias + sum(
        u.v
        * sigmoid(u.wo * x + u.bo)
        * sigmoid(sigmoid(u.wi * x + u.bi) * sigmoid(u.wc * x + u.bc))
        for u in model.units
    )


def assert_error_metrics(model, pairs):
    assert model.pairs == len(pairs)
    assert model.train_mse == pytest.approx(
        ((network(model, pairs.x) - pairs.y) ** 2).mean()
    )
    assert model.naive_mse == pytest.approx(((pairs.x - pairs.y) ** 2).mean())


def expected(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def build_constant_model(spark, price):
    return local_table(spark, [("s", 0.0, 1.0, [], price)], MODELS.schema)


def test_training_error_on_long_series_is_close_to_naive_baseline(spark, data_dir):
    models_df = queries.fit_models(spark, data_dir).where("pairs >= 250")
    assert models_df.selectExpr("avg(train_mse - naive_mse)").first()[0] <= 0.01


def test_holdout_error_is_close_to_naive_baseline(spark, data_dir):
    daily_prices = expected(expected_sql.HOLDOUT_SPLIT, data_dir)
    train_stats = (
        daily_prices[daily_prices.split == "train"]
        .groupby("series")
        .price.agg(["size", "min", "max"])
    )
    holdout = (
        daily_prices[daily_prices.split == "test"]
        .join(train_stats, on="series")
        .query("size >= 2")
    )
    predictions = queries.train_and_predict(spark, data_dir).toArrow().to_pandas()
    columns = ["series", "day", "price"]
    assert_rows(predictions[columns].values.tolist(), holdout[columns].values.tolist())
    assert np.isfinite(predictions.forecast).all()
    eval_set = (
        predictions.join(train_stats, on="series")
        .query("size > 250 and min <= price <= max")
        .dropna()
    )
    excess_error = (eval_set.forecast - eval_set.next_price).abs() - (
        eval_set.price - eval_set.next_price
    ).abs()
    assert (
        excess_error / (eval_set["max"] - eval_set["min"]).replace(0, 1)
    ).mean() <= 0.06


def test_retrain_replaces_serving_model_only_if_new_model_is_better(spark, replay):
    series_lengths = {"perfect": 40, "poor": 40, "new": 40, "short": 20}
    ticks = [
        (name, day * SECONDS_PER_DAY, 7.0, at(0))
        for name, num_days in series_lengths.items()
        for day in range(num_days)
    ]
    forecasts = {"perfect": 7.0, "poor": 99.0, "short": 99.0, "idle": 1.0}
    serving_models = [(name, 0.0, 1.0, [], price) for name, price in forecasts.items()]
    model_dir = replay.path("models")
    save_models(local_table(spark, serving_models, MODELS.schema), model_dir)
    result_df = jobs.retrain(
        local_table(spark, ticks, TICKS.schema), model_dir, model_dir
    )
    assert_rows(
        result_df.selectExpr(
            "series", "serving_mae", "new_mae IS NOT NULL", "replaced"
        ),
        [
            ("perfect", 0.0, True, False),
            ("poor", 92.0, True, True),
            ("new", None, True, True),
            ("short", 92.0, False, False),
            ("idle", None, False, False),
        ],
    )
    saved_df = load_models(spark, model_dir).selectExpr(
        "series", "size(units) = 4 AS is_new"
    )
    assert_rows(saved_df, result_df.select("series", "replaced").collect())


def test_shared_model_loss_decreases_and_model_is_saved_for_every_series(
    spark, replay, data_dir
):
    pairs = expected(expected_sql.TRAINING_PAIRS, data_dir)
    epochs = jobs.train_shared_model(
        TICKS.read(spark, data_dir), replay.path("models")
    ).collect()
    assert [row.epoch for row in epochs] == list(range(1, 101))
    for row in epochs:
        assert_error_metrics(row, pairs)
    losses = [row.train_mse for row in epochs]
    last_epoch = epochs[-1]
    assert losses == sorted(losses, reverse=True)
    assert last_epoch.train_mse <= last_epoch.naive_mse + 0.005
    saved_models = load_models(spark, replay.path("models")).collect()
    assert {model.series for model in saved_models} >= set(pairs.series)
    assert all(
        (model.units, model.bias) == (last_epoch.units, last_epoch.bias)
        for model in saved_models
    )


def test_csv_without_series_column_is_forecast_as_default_series(
    spark, replay, tmp_path
):
    ticks = "".join(
        f"{day * SECONDS_PER_DAY},1,{day}\n{day * SECONDS_PER_DAY + 60},NaN,NaN\n"
        for day in range(40)
    )
    source = write_files(
        tmp_path, {"ticks.csv": "Timestamp,Open,Weighted_Price\n" + ticks}
    )
    result_df = jobs.train_and_predict(spark, source, replay.path("models")).select(
        "series", "price"
    )
    assert_rows(result_df, [("default", float(day)) for day in range(10, 40)])


def test_each_response_is_a_json_object_with_predictions(spark, replay):
    save_models(build_constant_model(spark, 7.0), replay.path("models"))
    requests_df = local_table(
        spark, [(1, at(0), "s", '{"instances": [4, 5]}')], REQUESTS.schema
    )
    jobs.answer_requests(requests_df, replay.path("models"), replay.path("replies"))
    responses_df = spark.read.text(current_version(spark, replay.path("replies")))
    assert_rows(
        responses_df, [('{"request_id":1,"status":"ok","predictions":[[7.0],[7.0]]}',)]
    )


def test_late_tick_updates_daily_price_exactly_once(spark, replay, tmp_path):
    target = replay.path("daily")
    checkpoint = replay.path("checkpoint")
    batches = [
        [("s", 0, 1.0, at(0)), ("s", 1, 2.0, at(0))],
        [("s", 400 * SECONDS_PER_DAY, 9.0, at(1))],
        [("s", SECONDS_PER_DAY - 1, 6.0, at(2))],
    ]
    for ticks in batches:
        jobs.keep_daily_prices(
            spark, write_to_inbox(tmp_path, TICKS, ticks), target, checkpoint
        )
        remove_last_commit(checkpoint)
    daily_df = jobs.daily_table(target).read(spark).drop("series", "day")
    assert_rows(daily_df, [(3, 3.0, at(2)), (1, 9.0, at(1))])
