"""Test helpers for comparing results and building small inputs."""

import math
import re
import uuid
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from millrace.sources.tables import as_struct


def plain(value):
    """Normalize a Spark or DuckDB value to nested tuples, with timestamps as epoch microseconds."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return "(" + ",".join(map(_sort_key, value)) + ")"
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_rows(actual, expected):
    """Assert that a DataFrame or list of rows matches the expected rows, ignoring order."""
    rows = actual.collect() if hasattr(actual, "collect") else actual
    actual_rows, expected_rows = (
        sorted(map(plain, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _close(left, right), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, expected.to_pylist())


def store(data_dir, table, rows):
    """Write rows to the table's Parquet file in ``data_dir`` and return the directory."""
    schema = to_arrow_schema(as_struct(table.schema))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table.path(str(data_dir)))
    return str(data_dir)


def write_to_inbox(inbox, table, rows):
    """Write table rows as Parquet in a new subdirectory of ``inbox`` and return the inbox path."""
    batch_dir = Path(inbox, uuid.uuid4().hex)
    batch_dir.mkdir(parents=True)
    store(batch_dir, table, rows)
    return str(inbox)


def write_files(root, files):
    """Write text files verbatim from a mapping of relative path to content and return ``root``."""
    for name, content in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(root)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df):
    """Run ``assert_scalable`` on the DataFrame's physical plan."""
    assert_scalable(get_physical_plan(df))


def assert_scalable(plan):
    """Assert that a plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan


def query_name(query):
    """Return a test id for the query, such as ``prices.holdout_split``."""
    return f"{query.__module__.split('.')[-2]}.{query.__name__}"


def remove_last_commit(checkpoint):
    """Delete a streaming checkpoint's last commit to simulate a crash just before that commit."""
    commits_dir = Path(checkpoint.removeprefix("file:"), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
