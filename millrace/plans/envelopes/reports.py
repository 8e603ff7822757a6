"""Reports that profile the JSON exports without loading them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr

from millrace.functions.text import ascii_lower
from millrace.operators.joins import lookup_join
from millrace.operators.nested import columns_for_keys, flatten_fields
from millrace.operators.ordering import running_totals
from millrace.plans.envelopes.parsing import (
    IS_LOADABLE,
    IS_READABLE,
    explode_records,
    parse_exports,
)
from millrace.scratch import materialize

_CONSUMPTION_FIELDS = ("code_naf", "operateur", "annee", "filiere", "conso")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's status, plus record, key and empty-record counts for loadable files."""
    empty_records_expr = (
        "filter(records.fields, fields -> fields IS NULL OR size(fields) = 0)"
    )
    return parse_exports(files).selectExpr(
        "file_id",
        "status",
        f"if({IS_LOADABLE}, size(records), NULL) AS records",
        f"if({IS_LOADABLE}, size(keys), NULL) AS key_count",
        f"if({IS_LOADABLE}, size({empty_records_expr}), NULL) AS empty_records",
    )


def compute_key_statistics(files: DataFrame) -> DataFrame:
    """Count the records, files and non-null values for each key under ``fields``.

    ``case_clash`` flags keys that differ from another key only in case.
    """
    exports = parse_exports(files).filter(IS_READABLE)
    # Prepend each file's distinct keys as a synthetic record at position 0. Files can then be
    # counted like records, and partial aggregation shuffles only one row per key from each task.
    field_maps = exports.selectExpr(
        "posexplode(array_prepend(records.fields, map_from_arrays(keys, keys))) AS (number, fields)"
    )
    entries = field_maps.selectExpr("number", "explode(fields) AS (field_key, value)")
    statistics = entries.groupBy("field_key").agg(
        expr("count_if(number > 0) AS records"),
        expr("count_if(number > 0 AND value IS NOT NULL) AS filled"),
        expr("count_if(number = 0) AS files"),
    )
    case_variant_count = count("*").over(Window.partitionBy(ascii_lower("field_key")))
    return statistics.withColumn("case_clash", case_variant_count > 1)


def build_schema_history(files: DataFrame) -> DataFrame:
    """Find the file that introduces each flat table column when files are loaded in arrival order.

    ``schema_version`` is the running count of files that introduced a column, and ``rows_before``
    is the number of rows loaded before the column existed.
    """
    loadable = parse_exports(files).filter(IS_LOADABLE)
    summaries = materialize(
        loadable.selectExpr(
            "arrived_at", "file_id", "size(records) AS rows", "column_names"
        )
    )
    schema_changes = (
        summaries.selectExpr(
            "explode(column_names) AS column_name", "arrived_at", "file_id"
        )
        .groupBy("column_name")
        .agg(expr("min_by(file_id, struct(arrived_at, file_id)) AS file_id"))
        .groupBy("file_id")
        .agg(expr("collect_list(column_name) AS new_columns"), expr("1 AS versions"))
    )
    file_history = summaries.drop("column_names").join(
        schema_changes, "file_id", "left"
    )
    return running_totals(
        file_history, ["arrived_at", "file_id"], ["rows", "versions"]
    ).selectExpr(
        "explode(new_columns) AS column_name",
        "int(versions_so_far) AS schema_version",
        "file_id AS first_file_id",
        "arrived_at AS first_arrived_at",
        "rows_so_far - rows AS rows_before",
    )


def label_consumption_records(files: DataFrame, activities: DataFrame) -> DataFrame:
    """Return records with a known activity code, enriched with the code's line number and title."""
    records = explode_records(parse_exports(files).filter(IS_READABLE))
    flattened = flatten_fields(
        records.select("file_id", "record_no", "fields"),
        "fields",
        columns_for_keys(_CONSUMPTION_FIELDS),
    )
    return lookup_join(flattened, activities, "code_naf", "code").drop("code")
