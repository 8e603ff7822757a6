"""Queries that run the JSON export jobs and reports on the stored tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.partitioning import ensure_parallelism
from millrace.plans.consumption.schema import ACTIVITIES
from millrace.plans.envelopes import jobs, reports
from millrace.plans.envelopes.schema import EXPORTS
from millrace.plans.replay import Replay


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all exports, restarting the stream between batches, and return the flat table."""
    replay = Replay(spark)
    table = replay.table("flat")
    for landing_dir in replay.arrivals(EXPORTS.read(spark, data_dir), "uploads"):
        jobs.ingest_on_arrival(
            spark,
            landing_dir,
            table,
            replay.path("quarantine"),
            replay.path("checkpoint"),
            "parquet",
        )
    return jobs.read_flat_table(spark, table)


def backfill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the flat table from the latest upload of each file and return its non-null cells."""
    replay = Replay(spark)
    table = replay.table("flat")
    jobs.backfill(EXPORTS.read(spark, data_dir), table, replay.path("quarantine"))
    return jobs.read_flat_table(spark, table).selectExpr(
        "file_id", "record_no", "inline(cells) AS (column_name, value)"
    )


def latest_record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exports and return each record's latest version, regardless of arrival order."""
    replay = Replay(spark)
    target = replay.path("latest")
    for landing_dir in replay.arrivals(EXPORTS.read(spark, data_dir), "uploads"):
        jobs.upsert_latest_records(
            spark,
            landing_dir,
            target,
            replay.path("quarantine"),
            replay.path("checkpoint"),
            "parquet",
        )
    return jobs.latest_record_table(target).read(spark).drop("record_no")


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's validation status and its record and key counts."""
    return reports.validate_files(ensure_parallelism(EXPORTS.read(spark, data_dir)))


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key under ``fields`` with its occurrence and non-null counts."""
    return reports.compute_key_statistics(
        ensure_parallelism(EXPORTS.read(spark, data_dir))
    )


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which export introduced each column of the flat table."""
    return reports.build_schema_history(
        ensure_parallelism(EXPORTS.read(spark, data_dir))
    )


def records_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumption records in the exports, enriched with their activity titles."""
    return reports.label_consumption_records(
        ensure_parallelism(EXPORTS.read(spark, data_dir)),
        ACTIVITIES.read(spark, data_dir),
    )
