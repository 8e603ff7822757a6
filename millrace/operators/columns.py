"""Column and schema operations on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    lit,
)
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions.numbers import finite_or_null, shortest_decimal
from millrace.functions.sql_text import identifier
from millrace.functions.text import single_quoted


class SchemaError(ValueError):
    """Raised when data does not match, or cannot be conformed to, the expected schema."""


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


def unique_names(requested: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Return a valid, unique column name for each of ``requested``, unchanged where possible.

    Spark column names are case-insensitive, so a name that matches a ``reserved`` or earlier name,
    ignoring case, gets a numeric suffix. Empty names and names that would trigger SQL variable
    substitution get an underscore.
    """
    seen = {name.upper().casefold() for name in reserved}
    names = []
    for name in requested:
        base_name = name.replace("${", "$_{") or "_"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names.append(next(c for c in candidates if c.upper().casefold() not in seen))
        seen.add(names[-1].upper().casefold())
    return names


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence. Rows are unchanged."""
    first_positions: dict[str, int] = {}
    for position, name in enumerate(df.columns):
        first_positions.setdefault(name, position)
    by_position = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    deduplicated = by_position.selectExpr(
        *(f"_{position}" for position in first_positions.values())
    )
    return deduplicated.toDF(*unique_names(first_positions))


def rename_like(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename columns to match ``names`` where they differ only in case or underscores."""
    canonical_names = {name.lower().replace("_", ""): name for name in names}
    return df.toDF(
        *(
            canonical_names.get(name.lower().replace("_", ""), name)
            for name in df.columns
        )
    )


def conform(
    df: DataFrame, schema: StructType, allow_drift: bool = True, validate: bool = False
) -> DataFrame:
    """Reorder and cast columns to conform to ``schema``, matching by exact name.

    Missing columns are filled with nulls, or raise ``SchemaError`` if ``validate`` is set. Extra
    columns are appended if ``allow_drift`` is set and dropped otherwise.
    """
    missing = [name for name in schema.names if name not in df.columns]
    if validate and missing:
        raise SchemaError(f"declared columns are missing: {missing}")
    cast_exprs = [
        f"CAST({'NULL' if f.name in missing else identifier(f.name)} "
        f"AS {f.dataType.simpleString()})"
        for f in schema
    ]
    extra_columns = [
        name for name in df.columns if allow_drift and name not in schema.names
    ]
    names = unique_names([*schema.names, *extra_columns])
    return df.selectExpr(*cast_exprs, *map(identifier, extra_columns)).toDF(*names)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with nulls in every string column."""
    quoted = [(identifier(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in quoted
        )
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with nulls, as file formats and databases treat them differently."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: finite_or_null(identifier(name)) for name in float_columns}
    )


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Predicate pushdown through a plain projection inlines the column's expression into every filter
    that references it. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def render_rows(df: DataFrame) -> DataFrame:
    """Format each row as a tuple string in a ``line`` column, such as ``('a', 1.5, None)``."""
    renderers = {"string": single_quoted, "double": shortest_decimal}
    cells = []
    for name, dtype in df.dtypes:
        column = col(identifier(name))
        text = renderers[dtype](column) if dtype in renderers else column.cast("string")
        cells.append(coalesce(text, lit("None")))
    return df.select(concat(lit("("), concat_ws(", ", *cells), lit(")")).alias("line"))
