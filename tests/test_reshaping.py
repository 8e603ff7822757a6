"""Tests for operators on columns, nested values and raw lines."""

import pytest

from millrace.operators import columns
from millrace.operators.columns import SchemaError
from millrace.sources.tables import as_struct, local_table
from tests.support import assert_rows


def test_unique_names_renames_duplicate_and_invalid_names():
    raw_names = ["a", "A", "a_2", "", "id", "${x}"]
    assert columns.unique_names(raw_names, ["ID"]) == [
        "a",
        "A_2",
        "a_2_2",
        "_",
        "id_2",
        "$_{x}",
    ]


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    deduplicated_df = columns.drop_duplicate_columns(
        spark.sql("SELECT 1 a, 2 `b.c`, 3 a, 4 A FROM range(2)")
    )
    assert deduplicated_df.columns == ["a", "b.c", "A_2"]
    assert_rows(deduplicated_df, [(1, 2, 4)] * 2)


def test_conform_reorders_casts_and_adds_missing_columns(spark):
    df = spark.sql("SELECT 'x' extra, '2' b")
    schema = as_struct("a string, b int")
    assert columns.conform(df, schema).first().asDict() == {
        "a": None,
        "b": 2,
        "extra": "x",
    }
    assert columns.conform(df, schema, allow_drift=False).columns == ["a", "b"]
    with pytest.raises(SchemaError, match="missing"):
        columns.conform(df, schema, validate=True)


def test_rows_are_rendered_as_tuples(spark):
    df = local_table(
        spark, [("it's\n\\", 12.0, 3), (None,) * 3], "a string, b double, c int"
    )
    assert_rows(
        columns.render_rows(df), [(r"('it\'s\n\\', 12.0, 3)",), ("(None, None, None)",)]
    )
