"""Tests that compressed file output preserves the original content."""

import gzip
from pathlib import Path

import pytest
from millrace.sinks import files
from millrace.sources.delimited import Dialect, read_delimited
from millrace.sources.tables import local_table
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows


def read_compressed_lines(output_dir):
    """Return the sorted lines of the gzip part files, asserting a compression ratio above 4:1."""
    parts = [path.read_bytes() for path in Path(output_dir).glob("part-*")]
    decompressed = b"".join(map(gzip.decompress, parts))
    assert 4 * sum(map(len, parts)) < len(decompressed)
    return sorted(decompressed.splitlines())


@pytest.mark.parametrize("keep_empty", [False, True])
def test_gzip_delimited_file_round_trips_edge_case_strings(spark, replay, keep_empty):
    dialect = Dialect(";", "\\", keep_empty)
    path = replay.path("out")
    rows = [(left, right) for left in EDGE_CASE_STRINGS for right in EDGE_CASE_STRINGS]
    files.write_delimited(
        local_table(spark, rows, "a string, b string"), path, dialect, "gzip"
    )
    expected = (
        rows if keep_empty else [(left or None, right or None) for left, right in rows]
    )
    assert_rows(read_delimited(spark, path, dialect), expected)
