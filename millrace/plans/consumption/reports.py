"""Audits of the activity join, and consumption metrics per activity.

Each report aggregates the facts by code before joining the activity lookup table. This avoids join
skew from hot keys and double counting from duplicate lookup codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.numbers import parse_amount
from millrace.operators.headers import bind_by_header, file_headers
from millrace.operators.positional import name_pieces, split_lines
from millrace.plans.consumption.schema import CONSUMPTION_COLUMNS

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def get_activity_titles(activities: DataFrame) -> DataFrame:
    """Return one row per non-empty activity code, with ``code_naf`` and its minimum title."""
    valid_activities = activities.filter("code != ''").withColumnRenamed(
        "code", "code_naf"
    )
    return valid_activities.groupBy("code_naf").agg(expr("min(int_v2_40c) AS title"))


def audit_join_matches(consumption: DataFrame, activities: DataFrame) -> DataFrame:
    """Count the inner join's input and output rows for each code on either side.

    ``status`` indicates whether the code's records are matched once, duplicated, or dropped because
    the join key is missing or unknown. Null codes are counted under the empty string.
    """
    fact_keys = consumption.selectExpr(
        "coalesce(code_naf, '') AS code", "true AS is_fact"
    )
    lookup_keys = activities.selectExpr(
        "coalesce(code, '') AS code", "false AS is_fact"
    )
    counts = (
        fact_keys.unionByName(lookup_keys)
        .groupBy("code")
        .agg(
            expr("count_if(is_fact) AS conso_rows"),
            expr("count_if(NOT is_fact) AS naf_rows"),
        )
    )
    return counts.selectExpr(
        "*",
        "if(code = '', 0, conso_rows * naf_rows) AS joined_rows",
        """CASE WHEN code = '' THEN 'no_key'
                WHEN naf_rows = 0 THEN 'unknown'
                WHEN conso_rows = 0 THEN 'unused'
                WHEN naf_rows > 1 THEN 'multiplied'
                ELSE 'matched' END AS status""",
    )


def reconcile_joins(lines: DataFrame, activities: DataFrame) -> DataFrame:
    """Compare each file's join row counts under header-based and positional parsing.

    A difference indicates quoted delimiters, header drift or empty join keys in that file.
    """
    by_header = bind_by_header(lines, file_headers(lines), ["code_naf"]).selectExpr(
        "file_path", "code_naf", "true AS by_header"
    )
    by_position = name_pieces(
        split_lines(lines), CONSUMPTION_COLUMNS, ["file_path"]
    ).selectExpr("file_path", "code_naf", "false AS by_header")
    key_counts = (
        by_header.unionByName(by_position)
        .groupBy("file_path", "code_naf", "by_header")
        .count()
    )
    lookup_counts = activities.groupBy(expr("coalesce(code, '') AS code_naf")).agg(
        expr("count(*) AS listings")
    )
    joined_rows_expr = "count * coalesce(listings, 0)"
    return (
        key_counts.join(lookup_counts, "code_naf", "left")
        .groupBy("file_path")
        .agg(
            expr(f"sum(if(by_header, {joined_rows_expr}, 0)) AS header_rows"),
            expr(f"sum(if(by_header, 0, {joined_rows_expr})) AS position_rows"),
        )
        .selectExpr("*", "position_rows - header_rows AS difference")
    )


def totals_by_activity(consumption: DataFrame, activities: DataFrame) -> DataFrame:
    """Return record and valid-amount counts and exact sums per known code, year and energy type."""
    totals = (
        consumption.filter("code_naf != ''")
        .withColumn("amount", parse_amount("conso"))
        .groupBy("code_naf", "annee", "filiere")
        .agg(
            expr("count(*) AS records"),
            expr("count(amount) AS amounts"),
            expr("sum(amount) AS total"),
        )
    )
    return totals.join(get_activity_titles(activities), "code_naf").select(
        "code_naf", "annee", "filiere", "title", "records", "amounts", "total"
    )


def quantiles_by_activity(consumption: DataFrame, activities: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per known code from merged quantile sketches."""
    quantiles_expr = f"percentile_approx(double(amount), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    quantiles = (
        consumption.filter("code_naf != ''")
        .withColumn("amount", parse_amount("conso"))
        .groupBy("code_naf")
        .agg(expr("count(amount) AS amounts"), expr(f"{quantiles_expr} AS found"))
        .filter("amounts > 0")
    )
    return quantiles.join(get_activity_titles(activities), "code_naf").selectExpr(
        "code_naf",
        "title",
        "amounts",
        "found[0] AS p50",
        "found[1] AS p90",
        "found[2] AS p99",
    )
