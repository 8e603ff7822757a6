"""Tests for column pruning and shuffles in physical plans, which determine how queries scale."""

import re

import pytest

from millrace import scratch
from millrace.database import Database
from millrace.plans.consumption import queries as consumption
from millrace.plans.flights import queries as flights
from millrace.plans.prices import queries as prices
from millrace.plans.prices import scoring
from millrace.session import temporary_settings
from tests.support import get_physical_plan, query_name

# Per query: the expected columns scanned from its large table, and the expected shuffle count.
PLAN_BUDGETS = {
    consumption.totals_by_activity: ({"code_naf", "annee", "filiere", "conso"}, 2),
    consumption.quantiles_by_activity: ({"code_naf", "conso"}, 2),
    consumption.match_audit: ({"code_naf"}, 1),
    flights.baseline_metrics: ({"dep_delay", "arr_delay"}, 1),
    prices.daily_mean_price: ({"series", "epoch_seconds", "weighted_price"}, 1),
    prices.training_pairs: ({"series", "epoch_seconds", "weighted_price"}, 2),
    prices.backtest_errors: ({"series", "epoch_seconds", "weighted_price"}, 2),
}


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=query_name)
def test_reports_prune_columns_and_partially_aggregate_before_shuffle(
    spark, data_dir, query
):
    expected_columns, expected_shuffles = PLAN_BUDGETS[query]
    plan = get_physical_plan(query(spark, data_dir))
    above_scan, _, scan = plan.partition("FileScan parquet [")
    assert set(re.findall(r"(\w+)#", scan.partition("]")[0])) == expected_columns
    assert "partial_" in above_scan.rpartition("Exchange")[2]
    assert len(re.findall(r"\bExchange", plan)) == expected_shuffles


def test_uses_skew_join_when_models_exceed_broadcast_threshold(spark):
    requests_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS request_id",
        "string(if(id % 3 = 0, 0, id)) AS series",
        "to_json(named_struct('instances', array(sqrt(id)))) AS body",
    )
    unit_sql = ", ".join(
        f"1D AS {name}" for name in ("wi", "bi", "wc", "bc", "wo", "bo", "v")
    )
    models_df = spark.range(60_000).selectExpr(
        "string(id) series",
        "0D price_min",
        "1D price_max",
        f"array(({unit_sql})) units",
        "0D bias",
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_settings(spark, skew_conf):
        responses_df = scoring.replies(scoring.match_requests(requests_df, models_df))
        assert {row.status for row in responses_df.collect()} == {"ok"}
    assert "skew=true" in get_physical_plan(responses_df)


def test_cluster_does_not_fall_back_to_local_storage(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.embedded(spark, "anywhere")
