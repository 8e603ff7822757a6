"""Tests for ingesting JSON exports from files on disk. Malformed documents are synthetic."""

import json
import os
import time

import pytest
from pyspark.errors import AnalysisException

from millrace.plans.envelopes import jobs, reports
from millrace.plans.envelopes.schema import EXPORTS
from millrace.sources.tables import local_table
from tests.odd_tables import EDGE_CASE_STRINGS, at, export
from tests.support import assert_rows, remove_last_commit, write_files


def uploads(spark, *contents):
    rows = [
        (n, "bucket", f"{n}.json", at(n), content) for n, content in enumerate(contents)
    ]
    return local_table(spark, rows, EXPORTS.schema)


def test_export_exceeding_column_limit_loads_all_fields(spark, replay, tmp_path):
    table = replay.table("wide")
    checkpoint = replay.path("checkpoint")
    wide_fields = {f"key {i:05d}": str(i) for i in range(10_001)}
    batches = [{"first": "1"}, wide_fields, {"first": "2", "neighbour": "3"}]
    for i, fields in enumerate(batches):
        source = write_files(tmp_path, {f"{i}.json": export(("r", None, fields))})
        jobs.ingest_on_arrival(
            spark, source, table, replay.path("quarantine"), checkpoint
        )
    rows = sorted(jobs.read_flat_table(spark, table).collect())
    assert [dict(row.cells) for row in rows] == batches
    assert len(spark.table(table).columns) > 1_000


def test_export_exceeding_variant_size_limit_is_valid(spark):
    record_sql = """'{"fields": {"a": "' || repeat('x', 1000 + int(id)) || '"}}'"""
    content_sql = (
        f"'[' || repeat({record_sql} || ',', 135000) || {record_sql} || ']' AS content"
    )
    files_df = spark.range(1).selectExpr("id AS file_id", content_sql)
    assert_rows(reports.validate_files(files_df), [(0, "ok", 135_001, 1, 0)])


def test_backfill_supports_reserved_and_special_character_keys(spark, replay):
    keys = [
        "*",
        "_metadata",
        "_values",
        "fields",
        "cells",
        "location",
        "ß",
        "ss",
        "ı",
        "i",
    ]
    fields = {
        key: key
        for key in [*keys, *filter(None, EDGE_CASE_STRINGS)]
        if key == key.lower()
    }
    table = replay.table("flat")
    jobs.backfill(
        uploads(spark, export(("r", None, fields))), table, replay.path("quarantine")
    )
    assert dict(jobs.read_flat_table(spark, table).first().cells) == fields


def test_array_file_load_creates_table_or_evolves_schema(spark, replay, tmp_path):
    table = replay.table("flat")
    first_dir = write_files(tmp_path / "1", {"f.json": export(("r", None, {"a": "x"}))})
    second_dir = write_files(tmp_path / "2", {"f.json": export(("r", None, {"b": 2}))})
    jobs.load_record_files(spark, first_dir, table, array_files=True)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        jobs.load_record_files(spark, second_dir, table, array_files=True)
    jobs.load_record_files(
        spark, second_dir, table, array_files=True, if_exists="evolve"
    )
    assert_rows(spark.table(table), [("x", None), (None, "2")])


def test_upsert_ignores_late_arriving_older_version(spark, replay, tmp_path):
    target = replay.path("latest")
    checkpoint = replay.path("checkpoint")
    batches = [
        {
            "1.json": export(
                ("r", "2024-01-01T11:00:00Z", {"v": "new"}), (1, None, {"v": "lost"})
            )
        },
        {
            "2.json": export(("r", "2024-01-01T12:00:00+02:00", {"v": "old"})),
            "3.json": "[1]",
        },
    ]
    for files in batches:
        source = write_files(tmp_path, files)
        jobs.upsert_latest_records(
            spark, source, target, replay.path("quarantine"), checkpoint
        )
        remove_last_commit(checkpoint)
    latest_df = jobs.latest_record_table(target).read(spark)
    assert_rows(latest_df.select("recordid", "cells"), [("r", [("v", "new")])])
    rejected_rows = (
        spark.read.parquet(replay.path("quarantine")).orderBy("reason").collect()
    )
    assert [row.reason for row in rejected_rows] == ["no_id", "not_objects"]
    assert json.loads(rejected_rows[0].content)["cells"] == [
        {"name": "v", "value": "lost"}
    ]


def test_upsert_breaks_timestamp_ties_by_latest_upload(spark, replay, tmp_path):
    target = replay.path("latest")
    checkpoint = replay.path("checkpoint")
    for mtime, name in enumerate("bca", start=1):
        source = write_files(tmp_path, {name: export(("r", None, {"v": name}))})
        os.utime(tmp_path / name, (mtime, mtime))
    jobs.upsert_latest_records(
        spark, source, target, replay.path("quarantine"), checkpoint
    )
    assert_rows(
        jobs.latest_record_table(target).read(spark).select("cells"), [([("v", "a")],)]
    )


def test_nonstandard_json_files_are_flagged_as_malformed(spark):
    files_df = uploads(
        spark, "[{},]", "[{'fields': {}}]", '[{"fields": {"a": NaN}}]', "[] []"
    )
    assert_rows(reports.validate_files(files_df).select("status"), [("malformed",)] * 4)
