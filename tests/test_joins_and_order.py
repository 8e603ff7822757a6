"""Tests for joins, running totals and partitioning, using reference results and skewed keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import count, spark_partition_id

from millrace.operators import ordering, partitioning, splits
from millrace.session import temporary_settings
from millrace.sources.tables import local_table
from tests.support import assert_rows, get_physical_plan

KEYS = [None, "", " ", "01", "01", "01 ", "1", "a", "A"]

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def sides(spark):
    rows = list(enumerate(KEYS))
    return [
        local_table(spark, rows, f"{id_col} int, key string")
        for id_col in ("l_no", "r_no")
    ]


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(3)
    amounts = [rng.choice([None, 0, 1, 2**40]) for _ in range(1_000)]
    rows = [(max(i, 400), i, amount) for i, amount in enumerate(amounts)]
    rng.shuffle(rows)
    df = local_table(spark, rows, "time int, place int, amount bigint")
    with temporary_settings(spark, NO_COALESCE_CONF):
        totals_df = ordering.running_totals(df, ["time", "place"], ["amount"])
        partition_counts = (
            totals_df.groupBy(spark_partition_id())
            .agg(count("amount_so_far"))
            .collect()
        )
    cumulative_sums = list(accumulate(amount or 0 for amount in amounts))
    expected = [
        (i, total, cumulative_sums[-1]) for i, total in enumerate(cumulative_sums)
    ]
    assert_rows(totals_df.select("place", "amount_so_far", "amount_total"), expected)
    assert len(partition_counts) > 3


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    rows = [("a", None, "old"), ("a", 1, "new"), (None, None, "only")]
    df = local_table(spark, rows, "key string, version int, value string")
    latest_df = ordering.latest_per_key(df, ["key"], ["version"])
    assert "Partial" in get_physical_plan(latest_df).partition("Exchange")[2]
    assert_rows(latest_df, rows[1:])


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    facts_df = spark.range(100)
    lookup_df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        facts_df.join(partitioning.prepare_lookup_table(lookup_df), "id")
    )
    oversized_df = partitioning.prepare_lookup_table(lookup_df, limit_bytes=10)
    assert "Broadcast" not in get_physical_plan(facts_df.join(oversized_df, "id"))


def test_uses_skew_join_when_lookup_table_exceeds_broadcast_limit(spark):
    ids_df = spark.range(0, 60_000, 1, 8)
    facts_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = partitioning.prepare_lookup_table(
        facts_df.select("key").distinct(), limit_bytes=10
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_settings(spark, skew_conf):
        joined_df = facts_df.join(lookup_df, "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_ensure_parallelism_repartitions_only_when_most_cores_are_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 100 * cores, 1, cores)
    assert partitioning.ensure_parallelism(balanced_df) is balanced_df
    if cores > 2:
        for df in (balanced_df.coalesce(1), balanced_df.filter("id < 2")):
            assert "RoundRobinPartitioning" in get_physical_plan(
                partitioning.ensure_parallelism(df)
            )


def test_seeded_split_by_key_is_independent_of_partitioning(spark):
    def get_assignments(df, seed):
        return dict(splits.random_split(df, 0.7, seed, key="id").collect())

    df = spark.range(2_000)
    assert (
        get_assignments(df, 1)
        == get_assignments(df.repartition(3), 1)
        != get_assignments(df, 2)
    )


def test_split_without_key_assigns_each_row_once(spark):
    counts = splits.split_counts(splits.random_split(spark.range(10_000), 0.7, seed=1))
    assert counts["train"] + counts["test"] == 10_000
    assert counts["train"] == pytest.approx(7_000, abs=250)
