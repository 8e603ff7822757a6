"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    try_to_timestamp,
    unix_seconds,
    when,
)

from millrace.functions.text import ColumnOrName, matches_fully

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600

_ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"


def epoch_to_date(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(
        floor(try_divide(seconds, lit(SECONDS_PER_DAY))).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the hour in UTC."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, SECONDS_PER_HOUR))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with seconds and ``Z`` or an offset; return null otherwise."""
    return when(matches_fully(text, _ISO_INSTANT), try_to_timestamp(text))
