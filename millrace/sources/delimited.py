"""Readers for delimited files with a header.

Files are split into records by the ``records`` module. A path with no files raises an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    concat,
    from_csv,
    lit,
    lower,
    raise_error,
    transform,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.sql_text import identifier
from millrace.functions.text import matches_fully, split_quoted
from millrace.operators.columns import compute_once, text_schema, unique_names
from millrace.operators.headers import bind_fields, header_layouts, undeclared_columns
from millrace.operators.nested import flatten_fields
from millrace.operators.partitioning import prepare_lookup_table
from millrace.scratch import cached
from millrace.sources.records import read_records
from millrace.sources.tables import as_struct
from millrace.sources.text import read_header_lines

# Candidate types for schema inference, narrowest first, with the regex their values must match.
_INTEGER_PATTERN = "[-+]?[0-9]{1,19}"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INFERRED_TYPES = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[-+]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?|Inf|Infinity)|NaN",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN}(?:[T ][0-9].*)?",
}


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file. Values are quoted with ``"`` and are never trimmed.

    ``keep_empty`` distinguishes a quoted empty string from null; otherwise both are null.
    """

    separator: str
    escape: str
    keep_empty: bool = False

    @property
    def options(self) -> dict[str, str | bool]:
        """The options shared by Spark's CSV reader and writer."""
        return {
            "sep": self.separator,
            "escape": self.escape,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


SEMICOLON = Dialect(separator=";", escape="\\")
COMMA = Dialect(separator=",", escape='"')

# Spark reads a quoted empty string as null unless nullValue is set to something else. This sentinel
# is a Unicode noncharacter, so it should not occur in input data.
_NULL_SENTINEL = "\ufffe"


def _read_raw_records(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    return read_records(spark, path, dialect.separator, dialect.escape)


def _with_fields(
    records: DataFrame, schema: StructType, dialect: Dialect, strict: bool = False
) -> DataFrame:
    options = {
        **dialect.options,
        "nullValue": _NULL_SENTINEL if dialect.keep_empty else "",
        "mode": "FAILFAST" if strict else "PERMISSIVE",
    }
    return compute_once(
        records, "fields", from_csv("record", lit(schema.json()), options)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    dialect: Dialect = SEMICOLON,
    schema: StructType | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read files that share a header, using ``schema`` if given and string columns otherwise.

    A header mismatch fails the scan to prevent misaligned columns. With ``strict``, a record that
    doesn't match the schema also fails the scan; otherwise its malformed fields are set to null.
    """
    records = _read_raw_records(spark, path, dialect)
    names = split_quoted("record", dialect.separator)
    if schema is None:
        (header,) = records.filter("is_header").select(names).first() or [[""]]
        schema = text_schema(unique_names(header))
    else:
        schema = as_struct(schema)
        header = schema.names
    header_matches = transform(names, lower) == transform(lit(header), lower)
    error_message = concat("file_uri", lit(" has another header: "), "record")
    is_data = when(~F.col("is_header"), True).when(
        ~header_matches, raise_error(error_message)
    )
    return _with_fields(records.filter(is_data), schema, dialect, strict).select(
        "fields.*"
    )


def _compatible_types_mask(col: Column) -> Column:
    """Return a bitmask of the candidate types that can represent the string value."""
    bits = (
        when(
            matches_fully(col, pattern) & col.try_cast(dtype).isNotNull(), 1 << i
        ).otherwise(0)
        for i, (dtype, pattern) in enumerate(_INFERRED_TYPES.items())
    )
    numeric_mask = 0b111
    return when(matches_fully(col, "-?[0-9]{1,9}"), numeric_mask).when(
        col.isNotNull(), sum(bits)
    )


def infer_schema(
    spark: SparkSession, path: str, dialect: Dialect = COMMA
) -> StructType:
    """Infer a schema from the header names and the narrowest type that fits each column."""
    return infer_types(read_delimited(spark, path, dialect))


def infer_types(df: DataFrame) -> StructType:
    """Infer the narrowest type for each string column. All-null columns remain strings."""
    columns = [F.col(identifier(name)) for name in df.columns]
    masks = df.agg(
        *(bit_and(_compatible_types_mask(column)) for column in columns)
    ).first()

    def get_narrowest_type(mask: int | None) -> str:
        candidates = (
            dtype for i, dtype in enumerate(_INFERRED_TYPES) if (mask or 0) >> i & 1
        )
        return next(candidates, "string")

    return df.select(
        *(c.cast(get_narrowest_type(mask)) for c, mask in zip(columns, masks))
    ).schema


def read_with_schema_drift(
    spark: SparkSession,
    path: str,
    declared: Sequence[str],
    dialect: Dialect = SEMICOLON,
) -> DataFrame:
    """Read files whose headers may differ as string columns, parsing each by its own header.

    Declared columns come first and are null for files that lack them. Undeclared columns from all
    files follow, sorted by name. For duplicate column names, the first occurrence is used. Records
    are read once, regardless of the number of distinct headers.
    """
    records = _read_raw_records(spark, path, dialect).filter("NOT is_header")
    names = split_quoted("line", dialect.separator).alias("names")
    with cached(read_header_lines(spark, path).select("file_uri", names)) as headers:
        header_stats = headers.selectExpr(
            "min(names)", "max(names)", "max(size(names))"
        )
        min_header, max_header, width = header_stats.first()
        if min_header == max_header and set(min_header or ()) <= set(declared):
            return _read_with_uniform_header(
                records, min_header or [""], declared, dialect
            )
        undeclared, has_more = undeclared_columns(headers, declared)
        layouts = prepare_lookup_table(header_layouts(headers, declared))
    df = _parse_by_position(records, width, dialect).selectExpr(
        "file_uri", "array(fields.*) AS fields"
    )
    aligned_df = bind_fields(df.join(layouts, "file_uri"), declared)
    return flatten_fields(aligned_df, "extras", undeclared, keep_others=has_more)


def _parse_by_position(records: DataFrame, width: int, dialect: Dialect) -> DataFrame:
    return _with_fields(
        records, text_schema(f"_{index}" for index in range(width)), dialect
    )


def _read_with_uniform_header(
    records: DataFrame, header: list[str], declared: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Use a simple projection when all files share a header with no undeclared columns."""
    fields = (
        f"fields._{header.index(name)}" if name in header else "NULL"
        for name in declared
    )
    df = _parse_by_position(records, len(header), dialect)
    return df.selectExpr(*(f"string({field})" for field in fields)).toDF(*declared)
