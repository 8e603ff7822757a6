"""Data profiling and type inference for string columns.

Each report takes one pass, in which each task emits one small partial aggregate per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    octet_length,
    when,
    xxhash64,
)

from millrace.functions.text import matches_fully
from millrace.sources.tables import local_table

# 2^14 HyperLogLog registers give the distinct count a standard error of 0.8%.
_SKETCH_BITS = 14


def _aggregate_per_column(df: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate ``value`` per ``column_name``. The aggregates are null if the input is empty."""
    exploded_df = df.selectExpr("posexplode(array(*)) AS (position, value)")
    stats_df = exploded_df.groupBy("position").agg(
        *(m.alias(name) for name, m in measures.items())
    )
    names_df = local_table(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    return names_df.join(stats_df, "position", "left").drop("position")


def profile_columns(df: DataFrame, width: int) -> DataFrame:
    """Compute each column's maximum length and its null, empty, overlong and distinct counts.

    Lengths are in code points, and a value is overlong if it exceeds ``width``. Only the distinct
    count is approximate.
    """
    value = col("value")
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
    is_overlong = (octet_length(value) > width) & (length(value) > width)
    profile_df = _aggregate_per_column(
        df,
        null_values=count_if(value.isNull()),
        empty_values=count_if(value == ""),
        max_length=F.max(length(value)),
        **{f"over_{width}": count_if(is_overlong)},
        approx_distinct=hll_sketch_estimate(sketch),
    )
    return profile_df.fillna(
        0, [name for name in profile_df.columns if name != "max_length"]
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column."""
    value = col("value")
    # A cheap range check avoids running the regular expressions on clearly non-numeric text.
    may_be_number = (value >= "-") & (value < ":")
    has_point = value.contains(".")
    counts_df = _aggregate_per_column(
        df,
        filled=count_if(value != ""),
        integers=count_if(
            may_be_number & ~has_point & matches_fully(value, "-?[0-9]{1,18}")
        ),
        decimals=count_if(
            may_be_number & has_point & matches_fully(value, r"-?[0-9]+\.[0-9]+")
        ),
    )
    return counts_df.fillna(0).selectExpr(
        "*",
        """CASE WHEN filled = 0 THEN 'string'
                WHEN integers = filled THEN 'bigint'
                WHEN integers + decimals = filled THEN 'double'
                ELSE 'string' END AS inferred_type""",
    )
