"""Queries that run the consumption jobs and reports on the stored tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.concurrency import run_concurrently
from millrace.operators import profiling
from millrace.operators.columns import conform, empty_to_null, text_schema
from millrace.operators.partitioning import ensure_parallelism
from millrace.plans.consumption import reports
from millrace.plans.consumption.schema import (
    ACTIVITIES,
    CONSUMPTION,
    CONSUMPTION_COLUMNS,
    CONSUMPTION_LINES,
    JSON_FIELD_ORDER,
    TEXT_WIDTH,
)
from millrace.plans.envelopes.jobs import load_record_files
from millrace.plans.replay import Replay, to_stored_path
from millrace.sources.json_records import read_json_records
from millrace.sources.text import read_folder

# The highest-cardinality consumption columns, used to partition reads of a relational table.
_HIGH_CARDINALITY_COLUMNS = ("conso", "pdl", "code_naf", "operateur")


def _stage_files(spark: SparkSession, data_dir: str, replay: Replay) -> list[str]:
    """Stage the consumption and activity tables as delimited files and return their directories."""
    staging_tasks = [
        partial(replay.deliver_delimited, table.read(spark, data_dir), table.name)
        for table in (CONSUMPTION, ACTIVITIES)
    ]
    return run_concurrently(spark, staging_tasks)


def _stage_lines(spark: SparkSession, data_dir: str, replay: Replay) -> list[str]:
    """Stage the raw consumption and activity lines as text files and return their directories."""
    consumption = CONSUMPTION_LINES.read(spark, data_dir).select("line")
    activities = ACTIVITIES.read(spark, data_dir).selectExpr(
        "array_join(array(*), ';', '')"
    )
    return run_concurrently(
        spark,
        [
            partial(replay.deliver_text, consumption, "consumption"),
            partial(replay.deliver_text, activities, "activities"),
        ],
    )


def folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the export directory tree and return each line read with its source file path."""
    root = Replay(spark).deliver_tree(
        CONSUMPTION_LINES.read(spark, data_dir), "exports"
    )
    lines = read_folder(spark, root, skip_lines=0, allow_no_files=True)
    return lines.select(to_stored_path("file_path").alias("file_path"), "line")


def match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consumption rows that the inner join drops or duplicates, per activity code."""
    return reports.audit_join_matches(
        CONSUMPTION.read(spark, data_dir), ACTIVITIES.read(spark, data_dir)
    )


def join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export's join row counts under header-based and positional parsing."""
    return reports.reconcile_joins(
        CONSUMPTION_LINES.read(spark, data_dir), ACTIVITIES.read(spark, data_dir)
    )


def totals_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact consumption totals per activity, year and energy type."""
    return reports.totals_by_activity(
        CONSUMPTION.read(spark, data_dir), ACTIVITIES.read(spark, data_dir)
    )


def quantiles_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 consumption per activity."""
    return reports.quantiles_by_activity(
        CONSUMPTION.read(spark, data_dir), ACTIVITIES.read(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, lengths and distinct values of each consumption column."""
    return profiling.profile_columns(CONSUMPTION.read(spark, data_dir), TEXT_WIDTH)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for each consumption column."""
    return profiling.infer_column_types(CONSUMPTION.read(spark, data_dir))
