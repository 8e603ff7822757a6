"""Column expressions for finding, merging and redacting text spans.

A span is a struct with zero-based ``start`` (inclusive) and ``end`` (exclusive) offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    concat,
    element_at,
    exists,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_SUM_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def _short_running_sums(values: Column, initial: Column) -> Column:
    def append_sum(sums: Column, value: Column) -> Column:
        return concat(sums, F.array(element_at(sums, -1) + value))

    return aggregate(values, F.array(initial).cast("array<int>"), append_sum)


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return aggregate(values, lit(0), lambda acc, value: acc + value)


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so long arrays are summed in blocks.
    """

    def split_blocks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(_SUM_BLOCK))
        return transform(starts, lambda start: F.slice(array, start, _SUM_BLOCK))

    def sum_from_offsets(blocks: Column, offsets: Column) -> Column:
        sums = transform(
            blocks, lambda block, i: _short_running_sums(block, offsets[i])
        )
        return flatten(transform(sums, lambda block: F.slice(block, 2, _SUM_BLOCK)))

    def accumulate_blocks(blocks: Column) -> Column:
        block_offsets = _short_running_sums(transform(blocks, total), lit(0))
        return let(block_offsets, lambda offsets: sum_from_offsets(blocks, offsets))

    return let(let(values, split_blocks), accumulate_blocks)


def find_matches(text: Column, pattern: str, prefilters: Sequence[str] = ()) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``. Matches must not be empty.

    Each match is a span in code points with its ``value`` and the text ``before`` and ``after`` it,
    up to the adjacent match. If every match contains one of the ``prefilters`` substrings, passing
    them skips the regex search for texts that contain none.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        strides = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            running_sums(strides),
            lambda end, i: struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda g: build_spans(values, g)),
        )

    matches = let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    if prefilters:
        matches = when(
            exists(lit(list(prefilters)), lambda s: text.contains(s)), matches
        )
    return coalesce(matches, F.array())


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps from ``0`` to ``length`` not covered by ``spans``, which may overlap.

    There is one gap before the first covered range and one after each, and only the first and last
    gaps may be empty. Starts and ends are sorted independently, so a gap occurs wherever an end
    precedes the next start.
    """
    spans = coalesce(spans, F.array())
    gap_starts = concat(F.array(lit(0)), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["start"]), F.array(length))
    gaps = zip_with(
        gap_starts, gap_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, size(spans))
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` and return them in order."""

    def invert_gaps(gaps: Column) -> Column:
        return transform(
            F.slice(gaps, 2, size(gaps)),
            lambda gap, i: struct(
                gaps[i]["end"].alias("start"), gap["start"].alias("end")
            ),
        )

    return let(complement_spans(spans, lit(0)), invert_gaps)


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return total(transform(spans, lambda span: span["end"] - span["start"]))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, breaking ties by the position of their ``kind`` in ``kinds``."""

    def add_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"].alias("start"), rank.alias("place"), span.alias("span")
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def redact(text: Column, spans: Column, mask: str = "[redacted]") -> Column:
    """Replace each contiguous range of code points that ``spans`` cover with ``mask``."""

    def apply_mask(chars: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_chars = F.slice(chars, gap["start"] + 1, gap["end"] - gap["start"])
            return array_join(gap_chars, "")

        return array_join(
            transform(complement_spans(spans, size(chars)), extract_gap), mask
        )

    return when(size(spans) > 0, let(split(text, ""), apply_mask)).otherwise(text)
