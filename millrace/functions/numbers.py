"""Numeric expressions for finiteness checks, labelling, parsing and formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    format_string,
    lit,
    regexp_replace,
    replace,
    trim,
    when,
)

from millrace.functions.text import ColumnOrName, as_column, matches_fully


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is finite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), as_column(number))


def threshold_label(number: ColumnOrName, threshold: float) -> Column:
    """Return 1 if strictly above ``threshold``, else 0. Null or non-finite input returns null."""
    return (finite_or_null(number) > threshold).cast("int")


def logistic(number: ColumnOrName) -> Column:
    """Convert log-odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + exp(-as_column(number)))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an exact decimal with a decimal point or comma; return null for invalid input.

    Leading and trailing spaces are ignored. Up to 15 integer and 6 fractional digits are accepted.
    The result is ``decimal(28, 6)``, which Spark widens to ``decimal(38, 6)`` when summed.
    """
    amount = replace(trim(text), lit(","), lit(".")).try_cast("decimal(28, 6)")
    return when(matches_fully(text, " *-?[0-9]{1,15}([.,][0-9]{1,6})? *"), amount)


def shortest_decimal(number: ColumnOrName) -> Column:
    """Format a double as the shortest round-trip string with at least one fractional digit.

    Before Java 19 the JVM prints extra digits for some numbers in scientific notation (2e23 as
    1.9999999999999998E23), so 15 and 16 significant digits are tried for those first.
    """
    number = as_column(number)
    default_text = number.cast("string")
    text = when(~default_text.contains("E"), default_text)
    for pattern in ("%.14E", "%.15E"):
        candidate = regexp_replace(format_string(pattern, number), r"(?<=\d)0+E", "E")
        text = text.when(candidate.try_cast("double") == number, candidate)
    return text.otherwise(default_text)
