"""Jobs that load JSON exports into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.dates import parse_instant
from millrace.functions.json_values import as_text, json_encode, string_or_null
from millrace.functions.maps import filled_cells
from millrace.operators.nested import OTHER_FIELDS, flatten_fields, gather_fields
from millrace.operators.partitioning import prepare_lookup_table, ensure_parallelism
from millrace.plans.envelopes.parsing import (
    IS_LOADABLE,
    IS_READABLE,
    explode_records,
    parse_exports,
    extract_table_records,
)
from millrace.plans.envelopes.schema import (
    LATEST_RECORD_SCHEMA,
    LINEAGE_SCHEMA,
    FULL_RECORD_TYPE,
)
from millrace.sinks import tables
from millrace.sinks.fan_out import fan_out
from millrace.sinks.files import LOAD_ID
from millrace.sinks.quarantine import write_quarantine
from millrace.sinks.upsert import UpsertTable
from millrace.sources.json_records import read_flat_records
from millrace.sources.tables import as_struct
from millrace.streaming.arrivals import UploadFormat, start_upload_stream
from millrace.streaming.loads import run_loads


def _get_distinct_keys(exports: DataFrame) -> DataFrame:
    return (
        exports.filter(IS_LOADABLE)
        .selectExpr("explode(column_names) AS key")
        .distinct()
    )


def _append_records(exports: DataFrame, table: str, load_id: str | None = None) -> None:
    spark = exports.sparkSession
    columns = tables.key_columns(spark, table)
    has_overflow_map = OTHER_FIELDS in spark.table(table).columns
    rows = flatten_fields(
        extract_table_records(exports), "fields", columns, keep_others=has_overflow_map
    )
    tables.append_load(rows, table, load_id)


def _get_rejected_files(exports: DataFrame, accept_condition: str) -> DataFrame:
    return exports.filter(f"NOT ({accept_condition})").selectExpr(
        "file_id", "status AS reason", "content"
    )


def load_record_files(
    spark: SparkSession,
    source: str,
    table: str,
    array_files: bool = False,
    if_exists: tables.IfExists = "error",
) -> None:
    """Load a directory of JSON records into a table with one string column per ``fields`` key.

    Use this job for trusted exports of any size: records stream through the tasks, and
    malformed JSON fails the job before anything is written.
    """
    tables.write_table(read_flat_records(spark, source, array_files), table, if_exists)


def ingest_on_arrival(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    upload_format: UploadFormat = "files",
    every: str | None = None,
) -> StreamingQuery:
    """Stream JSON exports into a flat table, adding a string column for each new key.

    Every record becomes a row, even if it has no fields. A file that can't be fully loaded is
    written to ``quarantine`` in its entirety. Once the table reaches its column limit, additional
    keys are stored in an overflow map.
    """
    tables.create_table(spark, table, LINEAGE_SCHEMA, by_load=True)

    def load_batch(files: DataFrame, load_id: str) -> None:
        def append_exports(exports: DataFrame) -> None:
            tables.add_key_columns(table, _get_distinct_keys(exports))
            _append_records(exports, table, load_id)

        def quarantine_rejects(exports: DataFrame) -> None:
            write_quarantine(
                _get_rejected_files(exports, IS_LOADABLE), quarantine, load_id
            )

        fan_out(parse_exports(files), append_exports, quarantine_rejects)

    start_query = partial(run_loads, load=load_batch)
    return start_upload_stream(
        spark, source, upload_format, start_query, checkpoint, every
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per bucket and file name, i.e. the version currently in storage.

    Only file metadata is shuffled to find superseded uploads. As long as there are few of those,
    file contents are not shuffled.
    """
    metadata = uploads.select("bucket_name", "file_name", "arrived_at", "file_id")
    latest = metadata.groupBy("bucket_name", "file_name").agg(
        expr("max_by(file_id, struct(arrived_at, file_id)) AS file_id")
    )
    superseded_ids = metadata.select("file_id").join(latest, "file_id", "left_anti")
    return ensure_parallelism(uploads).join(
        prepare_lookup_table(superseded_ids), "file_id", "left_anti"
    )


def backfill(
    uploads: DataFrame, table: str, quarantine: str, append: bool = False
) -> None:
    """Create the flat table in one batch from the files currently in storage.

    Key columns are sorted by name. Raises ``FileExistsError`` if the table already exists, unless
    ``append`` is set.
    """
    spark = uploads.sparkSession
    if not append and spark.catalog.tableExists(table):
        raise FileExistsError(f"the table {table} exists")

    def load_exports(exports: DataFrame) -> None:
        if spark.catalog.tableExists(table):
            tables.add_key_columns(table, _get_distinct_keys(exports))
        else:
            lineage = as_struct(LINEAGE_SCHEMA)
            key_fields = tables.new_key_fields(
                _get_distinct_keys(exports), [], [*lineage.names, LOAD_ID]
            )
            tables.create_table(
                spark, table, StructType([*lineage, *key_fields]), False, by_load=True
            )
        _append_records(exports, table)

    fan_out(
        parse_exports(get_latest_uploads(uploads).select("file_id", "content")),
        load_exports,
        lambda exports: write_quarantine(
            _get_rejected_files(exports, IS_LOADABLE), quarantine
        ),
    )


def read_flat_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a flat table into a fixed schema, with each row's non-null fields in ``cells``."""
    rows = tables.read_loads(spark, table)
    nested = gather_fields(rows, tables.key_columns(spark, table), "cells")
    return nested.withColumn("cells", filled_cells("cells"))


def latest_record_table(path: str) -> UpsertTable:
    """Return the latest-record upsert table, versioned by event time, file ID, then position."""
    return UpsertTable(
        path,
        LATEST_RECORD_SCHEMA,
        key=("datasetid", "recordid"),
        version=("record_time", "file_id", "record_no"),
    )


def _extract_record_versions(exports: DataFrame) -> DataFrame:
    return explode_records(exports.filter(IS_READABLE)).select(
        string_or_null("datasetid").alias("datasetid"),
        string_or_null("recordid").alias("recordid"),
        parse_instant(as_text("record_timestamp")).alias("record_time"),
        "file_id",
        "record_no",
        coalesce(filled_cells("fields"), array()).alias("cells"),
    )


def upsert_latest_records(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    upload_format: UploadFormat = "files",
    every: str | None = None,
) -> StreamingQuery:
    """Upsert incoming JSON exports into a table that keeps the latest version of each record.

    Arrival order doesn't matter: an older version never overwrites a newer one. Unreadable
    files and records missing either ID are written to ``quarantine``.
    """
    has_ids = "datasetid IS NOT NULL AND recordid IS NOT NULL"

    def load_batch(files: DataFrame, load_id: str) -> None:
        def upsert_records(exports: DataFrame) -> None:
            latest_record_table(target).merge(
                _extract_record_versions(exports).filter(has_ids), load_id
            )

        def quarantine_rejects(exports: DataFrame) -> None:
            missing_id_records = _extract_record_versions(exports).filter(
                f"NOT ({has_ids})"
            )
            record_json = json_encode(
                struct("datasetid", "recordid", "record_time", "cells")
            )
            rejected_records = missing_id_records.select(
                "file_id",
                "record_no",
                lit("no_id").alias("reason"),
                record_json.alias("content"),
            )
            rejects = rejected_records.unionByName(
                _get_rejected_files(exports, IS_READABLE), allowMissingColumns=True
            )
            write_quarantine(rejects, quarantine, load_id)

        fan_out(
            parse_exports(files, FULL_RECORD_TYPE), upsert_records, quarantine_rejects
        )

    start_query = partial(run_loads, load=load_batch)
    return start_upload_stream(
        spark, source, upload_format, start_query, checkpoint, every
    )
