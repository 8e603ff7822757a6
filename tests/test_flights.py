"""Tests for the flight delay classifiers, checked against an exact reference solver."""

import math

import numpy as np
import pytest

from millrace.plans.flights import preparation, queries
from millrace.plans.flights.schema import FLIGHTS, TUNING_GRID
from tests.exact_classifier import ExactModel, encode, read_flights, split
from tests.support import (
    assert_rows,
    store,
    write_files,
)


def to_pandas_by_id(df):
    return df.toArrow().to_pandas().set_index("flight_id").sort_index()


def assert_close_scores(actual, expected):
    assert list(actual.index) == sorted(expected.index)
    assert (actual.probability - expected).abs().max() < 0.01
    assert (actual.prediction == (actual.probability > 0.5)).all()


def test_tuned_model_matches_reference_after_save_and_load(spark, data_dir):
    train, test = split(read_flights(data_dir))
    actual = to_pandas_by_id(queries.tuned_predictions(spark, data_dir))
    (params,) = set(
        actual[["reg_param", "max_iter", "threshold"]].itertuples(index=False)
    )
    assert params in TUNING_GRID and params.threshold == 0.4
    expected = ExactModel(train, params.reg_param).probabilities(test)
    assert list(actual.index) == sorted(expected.index)
    assert (actual.probability - expected).abs().max() < 0.01
    assert (actual.prediction == (actual.probability > 0.4)).all()
    assert actual.true_label.tolist() == test.label[actual.index].tolist()


@pytest.fixture(params=[0, 40], ids=["no flights", "one label"])
def untrainable(request, tmp_path):
    rows = [(i, 1, 1, "AA", 1, 1, float(i), 99.0) for i in range(request.param)]
    return store(tmp_path, FLIGHTS, rows)


def test_empty_or_single_class_data_yields_null_auc_and_single_leaf_tree(
    spark, untrainable
):
    grid = queries.cross_validation_grid(spark, untrainable).collect()
    assert [(row.mean_auc, row.best) for row in grid] == [(None, True)] + [
        (None, False)
    ] * 7
    scored_df = queries.decision_tree(spark, untrainable).select(
        "probability", "prediction"
    )
    assert_rows(scored_df, [(1.0, 1)] * FLIGHTS.read(spark, untrainable).count())


def test_read_flights_maps_header_aliases_and_generates_missing_ids(spark, tmp_path):
    header = "Year,DayofMonth,DayOfWeek,Carrier,OriginAirportID,DestAirportID,DepDelay,ArrDelay\n"
    source = write_files(
        tmp_path, {"flights.csv": header + "2013,19,5,DL,11,13,-3,\n" * 2}
    )
    flights_df = preparation.read_flights(spark, source)
    assert flights_df.select("flight_id").distinct().count() == 2
    assert_rows(flights_df.drop("flight_id"), [(19, 5, "DL", 11, 13, -3.0, None)] * 2)
