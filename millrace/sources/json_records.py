"""Readers for JSON records whose ``fields`` object has dynamic keys.

Files are JSON Lines by default, which can be split across tasks. With ``array_files``, each file is
a single JSON array of records. All values are read as strings. Malformed JSON fails the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, MapType, StringType, StructType

from millrace.operators.columns import SchemaError, text_schema
from millrace.operators.nested import columns_for_keys, discover_keys, flatten_fields
from millrace.sources.text import require_files

_FIELDS_MAP_TYPE = MapType(StringType(), StringType())
_PARSER_LIMITS = ("maxStringLen", "maxNumLen", "maxNestingDepth")


def read_json(
    spark: SparkSession, path: str, schema: StructType, array_files: bool = False
) -> DataFrame:
    """Read one row per JSON object, with the parser's size limits lifted."""
    require_files(spark, path)
    return spark.read.options(**dict.fromkeys(_PARSER_LIMITS, 2**31 - 1)).json(
        path,
        schema=schema,
        multiLine=array_files,
        mode="FAILFAST",
        allowSingleQuotes=False,
        allowNonNumericNumbers=False,
        recursiveFileLookup=True,
    )


def read_json_records(
    spark: SparkSession,
    path: str,
    array_files: bool = False,
    fields: DataType = _FIELDS_MAP_TYPE,
) -> DataFrame:
    """Read each record's ``fields`` object, as a map by default, or null if it is missing."""
    return read_json(spark, path, StructType().add("fields", fields), array_files)


def read_flat_records(
    spark: SparkSession, path: str, array_files: bool = False
) -> DataFrame:
    """Read records and flatten ``fields`` into one column per key, discovered in a first pass."""
    records = read_json_records(spark, path, array_files)
    keys, has_more = discover_keys(records, "fields")
    columns = columns_for_keys(keys)
    if not columns:
        raise SchemaError(f"no record in {path} has a key under 'fields'")
    if has_more or any(key != name for key, name in columns.items()):
        return flatten_fields(records, "fields", columns, has_more)
    # When all keys are valid column names, parsing directly into columns is twice as fast.
    return read_json_records(spark, path, array_files, text_schema(columns)).select(
        "fields.*"
    )
