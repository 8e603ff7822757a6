"""String expressions for splitting, matching and case folding."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    transform,
    translate,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``^...$``, this does not ignore a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def has_ascii_upper(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains an uppercase ASCII letter."""
    return as_column(text).rlike("[A-Z]")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(has_ascii_upper(text), lowered).otherwise(as_column(text))


def split_literal(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal ``separator``, ignoring quoting. Keep empty fields, even trailing ones."""
    return split(text, re.sub(r"[.$|()\[{^?*+\\]", r"\\\g<0>", separator), -1)


def split_quoted(text: ColumnOrName, separator: str) -> Column:
    """Split a delimited line into any number of fields on a single-character separator.

    Double-quoted fields may contain the separator and backslash-escaped quotes or backslashes,
    and are unquoted and unescaped. Fields with malformed quoting are returned unchanged.
    """
    escaped_sep = re.escape(separator)
    quoted_re = r'"(?:[^"\\]++|\\(?s:.))*+"'
    fields = regexp_extract_all(
        concat(text, lit(separator)),
        lit(f"({quoted_re}|[^{escaped_sep}]*+){escaped_sep}"),
        1,
    )

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, r'\A"|"\z|\\(["\\])', "$1")
        return when(
            field.startswith('"') & matches_fully(field, quoted_re), unquoted
        ).otherwise(field)

    has_quote = contains(text, lit('"'))
    return when(has_quote, transform(fields, unquote)).otherwise(
        split_literal(text, separator)
    )


def single_quoted(text: ColumnOrName) -> Column:
    """Wrap ``text`` in single quotes, escaping backslashes, single quotes and line breaks."""
    escaped = regexp_replace(text, r"[\\']", r"\\$0")
    one_line = regexp_replace(regexp_replace(escaped, r"\n", r"\\n"), r"\r", r"\\r")
    return concat(lit("'"), one_line, lit("'"))
