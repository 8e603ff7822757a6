"""Parse uploaded files into records. Each file is parsed once and accepted or rejected in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    transform,
    transform_keys,
    when,
)

from millrace.functions.text import ascii_lower
from millrace.operators.columns import compute_once
from millrace.operators.json_parsing import parse_json
from millrace.plans.envelopes.schema import FIELDS_ONLY_TYPE

# Files whose keys differ only in case are readable, but can't load into case-insensitive columns.
IS_LOADABLE = "status = 'ok'"
IS_READABLE = "status IN ('ok', 'key_clash')"

_STATUS = """
    CASE WHEN NOT well_formed THEN 'malformed'
         WHEN records IS NULL THEN 'not_array'
         WHEN exists(records, record -> record IS NULL) THEN 'not_objects'
         WHEN size(column_names) < size(keys) THEN 'key_clash'
         ELSE 'ok' END"""

_KEYS = "array_distinct(flatten(transform(array_compact(records.fields), f -> map_keys(f))))"


def parse_exports(files: DataFrame, record_type: str = FIELDS_ONLY_TYPE) -> DataFrame:
    """Parse each file's ``content``.

    Adds ``records``, their distinct field ``keys``, the lowercased keys as ``column_names``, and
    a ``status``: malformed, not_array, not_objects, key_clash or ok. ``content`` is set to null
    for files whose status is ok.
    """
    parsed = parse_json(files, "content", f"array<{record_type}>", into="records")
    return (
        compute_once(parsed, "keys", expr(_KEYS))
        .withColumn("column_names", array_distinct(transform("keys", ascii_lower)))
        .withColumn("status", expr(_STATUS))
        .withColumn("content", expr(f"if({IS_LOADABLE}, NULL, content)"))
        .drop("well_formed")
    )


def explode_records(exports: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode exports into one row per record.

    Each row has ``file_id``, a 1-based ``record_no``, the record's top-level fields and
    ``extra_columns``.
    """
    records = exports.selectExpr(
        "file_id", "posexplode(records) AS (position, record)", *extra_columns
    )
    return records.selectExpr(
        "file_id", "position + 1 AS record_no", "record.*", *extra_columns
    )


def extract_table_records(exports: DataFrame) -> DataFrame:
    """Return the records from loadable files, with their ``fields`` keyed by column name."""
    loadable = exports.filter(IS_LOADABLE).withColumn(
        "mixed_case", expr("keys != column_names")
    )
    normalized_fields = transform_keys("fields", lambda key, _: ascii_lower(key))
    fields = (
        when(col("mixed_case"), normalized_fields)
        .otherwise(col("fields"))
        .alias("fields")
    )
    return explode_records(loadable, "mixed_case").select(
        "file_id", "record_no", fields
    )
