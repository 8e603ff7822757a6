"""Column expressions for parsed JSON values.

Values of any JSON type are represented as a ``JSON_VALUE`` struct. ``text`` holds the content of a
string, null for JSON null, and compact JSON otherwise, which preserves numeric precision.
``quoted`` is true for strings, which distinguishes numeric strings from numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    isnotnull,
    lit,
    size,
    to_json,
    transform,
    when,
)

from millrace.functions.numbers import finite_or_null
from millrace.functions.text import ColumnOrName, as_column

JSON_VALUE = "struct<text:string,quoted:boolean>"


def json_encode(value: ColumnOrName) -> Column:
    """Serialize a struct, map or array to compact JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def as_text(value: ColumnOrName) -> Column:
    """Return strings unchanged, JSON null as null, and other values as compact JSON."""
    return as_column(value)["text"]


def string_or_null(value: ColumnOrName) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return when(as_column(value)["quoted"], as_text(value))


def json_unless_string(value: ColumnOrName) -> Column:
    """Return compact JSON for non-string values (including JSON null), or null for strings."""
    return when(~as_column(value)["quoted"], coalesce(as_text(value), lit("null")))


def number_or_null(value: ColumnOrName) -> Column:
    """Cast a finite JSON number to double. Other values, including the string "1", become null."""
    return finite_or_null(json_unless_string(value).try_cast("double"))


def numbers_or_null(values: ColumnOrName) -> Column:
    """Cast a non-empty array of only finite JSON numbers to doubles; return null otherwise."""
    numbers = transform(values, number_or_null)
    return when((size(values) > 0) & forall(numbers, isnotnull), numbers)
