"""Tests for column expressions, checked against the Python standard library where possible."""

import base64
import csv
import io
import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from millrace.functions import dates, numbers, sql_text, text
from millrace.session import temporary_settings
from millrace.sources.tables import local_table
from tests.odd_tables import EDGE_CASE_STRINGS

NON_NULL_STRINGS = [value for value in EDGE_CASE_STRINGS if value is not None]


@pytest.fixture
def evaluate(spark):
    """Apply a column expression to a list of values."""

    def apply(expression, values, data_type="string"):
        df = local_table(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return apply


@pytest.fixture
def assert_maps(evaluate):
    """Assert that a column expression maps each key of a dictionary to its value."""

    def check(expression, cases, data_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return check


@pytest.mark.parametrize("separator", [";", "\n", "|", ".", "\\"])
def test_split_literal_preserves_empty_fields(evaluate, separator):
    values = [*NON_NULL_STRINGS, f"{separator}a{separator}{separator}"]
    actual = evaluate(lambda value: text.split_literal(value, separator), values)
    assert actual == [value.split(separator) for value in values]


def test_split_quoted_parses_csv_writer_output(evaluate):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a;"\\ é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    options = {
        "delimiter": ";",
        "escapechar": "\\",
        "doublequote": False,
        "quoting": csv.QUOTE_ALL,
    }
    csv.writer(buffer, **options).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(lambda line: text.split_quoted(line, ";"), lines) == records


def test_split_quoted_preserves_unquoted_and_malformed_fields(assert_maps):
    cases = {
        r'a\b;5" disk; "x"': ["a\\b", '5" disk', ' "x"'],
        '"open;b': ['"open', "b"],
        '"";': ["", ""],
    }
    assert_maps(lambda line: text.split_quoted(line, ";"), cases)


def test_split_quoted_handles_very_long_field(evaluate):
    field = '\\"' * 200_000
    assert evaluate(lambda line: text.split_quoted(line, ";"), [f'"{field}"']) == [
        ['"' * 200_000]
    ]


def test_ascii_lower_preserves_non_ascii_letters(assert_maps):
    assert_maps(
        text.ascii_lower, {"ÉcOLE": "École", "İ": "İ", "low": "low", None: None}
    )


def test_matches_fully_rejects_trailing_newline(assert_maps):
    assert_maps(
        lambda value: text.matches_fully(value, "a|b"),
        {"a": True, "a\n": False, "ab": False},
    )


def test_dates_and_hours_use_utc_regardless_of_session_time_zone(spark, assert_maps):
    date_cases = {
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        86_400: date(1970, 1, 2),
    }
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_maps(dates.epoch_to_date, date_cases, "bigint")
        assert_maps(
            lambda seconds: unix_seconds(dates.utc_hour(timestamp_seconds(seconds))),
            {-1: -3_600, 3_599: 0, 3_600: 3_600},
            "bigint",
        )


def test_parse_instant_requires_seconds_and_time_zone(assert_maps):
    noon = datetime(2024, 2, 29, 12, tzinfo=timezone.utc).timestamp()
    cases = {
        "2024-02-29T12:00:00Z": noon,
        "2024-02-29T14:30:00.25+02:30": noon + 0.25,
        "2024-02-29T12:00:00": None,
        "2024-02-29T12:00Z": None,
        "2024-02-29 12:00:00Z": None,
        "2023-02-29T12:00:00Z": None,
    }
    assert_maps(lambda value: dates.parse_instant(value).cast("double"), cases)


def test_threshold_label_is_null_for_null_or_non_finite_values(evaluate):
    values = [15.0, 15.5, -1.0, None, math.nan, math.inf]
    labels = evaluate(
        lambda value: numbers.threshold_label(value, 15), values, "double"
    )
    assert labels == [0, 1, 0, None, None, None]


def test_parse_amount_returns_exact_decimal_or_null(assert_maps):
    valid = {
        " -1,50 ": Decimal("-1.5"),
        "9" * 15 + ".000001": Decimal("9" * 15 + ".000001"),
    }
    invalid = dict.fromkeys(
        ["", "1.", ".5", "+1", "1e3", "1 000", "\t1", "9" * 16, "٣"]
    )
    assert_maps(numbers.parse_amount, valid | invalid)


def test_shortest_decimal_matches_python_repr_value(evaluate):
    values = [12.0, 0.1 + 0.2, -0.001, 2e23, 1e23, 1.5e-7, 1.7976931348623157e308]
    formatted = evaluate(numbers.shortest_decimal, values, "double")
    assert list(map(Decimal, formatted)) == [Decimal(repr(value)) for value in values]
    assert formatted[:3] == ["12.0", "0.30000000000000004", "-0.001"]


def test_sql_literals_round_trip_edge_case_strings(spark):
    assert (
        spark.sql(f"SELECT {sql_text.literal_array(NON_NULL_STRINGS)}").first()[0]
        == NON_NULL_STRINGS
    )
