"""Tests for reading files and relational tables."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from millrace.database import Database
from millrace.operators.partitioning import repartition_by_file_size
from millrace.session import temporary_settings
from millrace.sinks.file_tree import write_file_tree
from millrace.sinks.files import write_delimited
from millrace.sources import delimited, text, uploads
from millrace.sources.delimited import Dialect
from millrace.sources.json_records import read_flat_records, read_json_records
from millrace.sources.tables import local_table
from tests.event_log import recording
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows, write_files

SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "1000"}


@pytest.mark.parametrize("keep_empty", [False, True])
@pytest.mark.parametrize(("separator", "escape"), [(";", "\\"), (",", '"')])
def test_edge_case_string_pairs_round_trip_through_delimited_file(
    spark, replay, separator, escape, keep_empty
):
    dialect = Dialect(separator, escape, keep_empty)
    rows = [(left, right) for left in EDGE_CASE_STRINGS for right in EDGE_CASE_STRINGS]
    write_delimited(
        local_table(spark, rows, "a string, b string"), replay.path("out"), dialect
    )
    expected = (
        rows if keep_empty else [(left or None, right or None) for left, right in rows]
    )
    assert_rows(delimited.read_delimited(spark, replay.path("out"), dialect), expected)


@pytest.mark.parametrize(
    "read",
    [text.read_lines, text.read_folder, delimited.read_delimited, read_json_records],
)
def test_source_without_data_files_raises(spark, tmp_path, read):
    write_files(tmp_path, {"deep/_SUCCESS": ""})
    for path in (tmp_path, tmp_path / "absent", tmp_path / "*.csv"):
        with pytest.raises(FileNotFoundError):
            read(spark, str(path))


def test_header_mismatch_between_files_raises(spark, tmp_path):
    root = write_files(tmp_path, {"1.csv": "a;b\n1;2\n", "2.csv": "b;a\n2;1\n"})
    with pytest.raises(SparkRuntimeException, match="header"):
        delimited.read_delimited(spark, root).collect()


def test_schema_drift_reader_uses_per_file_headers(spark, tmp_path):
    files = {
        "1.csv": 'a;b\n1;"two\nlines"\n',
        "year=2021/2.csv": 'b;"x;y";a;a\n2;extra;1;ignored\n;;3\n',
        "3.csv": "A\nupper;surplus\n",
    }
    result_df = delimited.read_with_schema_drift(
        spark, write_files(tmp_path, files), ["a", "b"]
    )
    assert result_df.columns == ["a", "b", "A_2", "x;y"]
    expected = [
        ("1", "two\nlines", None, None),
        ("1", "2", None, "extra"),
        ("3", None, None, None),
        (None, None, "upper", None),
    ]
    assert_rows(result_df, expected)


def test_schema_drift_reader_conforms_single_irregular_header(spark, tmp_path):
    root = write_files(tmp_path, {"1.csv": "\ufeffz;b;b\r\n1;2;3\r\n"})
    assert delimited.read_with_schema_drift(
        spark, root, ["a", "b"]
    ).first().asDict() == {
        "a": None,
        "b": "2",
        "z": "1",
    }


def test_headers_are_read_without_a_scan_unless_a_file_is_compressed(spark, tmp_path):
    root = write_files(tmp_path / "in", {"a b+%.csv": "\n \nx;y\r\n1;2\n"})
    with recording(spark, tmp_path) as metrics:
        assert_rows(text.read_header_lines(spark, root).select("line"), [("x;y",)])
        assert_rows(
            text.read_header_lines(spark, root, line_no=2).select("line"), [(" ",)]
        )
    assert metrics.text_bytes == 0
    (tmp_path / "in" / "b.gz").write_bytes(gzip.compress(b"y;x\n4;3"))
    assert_rows(
        delimited.read_with_schema_drift(spark, root, ["x", "y"]),
        [("1", "2"), ("3", "4")],
    )


def test_types_are_inferred_from_all_files(spark, tmp_path):
    files = {"1.csv": "a,b,c\n1,1,1\n", "2.csv": "a,b,c\n9999999999,0.5,x\n"}
    schema = delimited.infer_schema(spark, write_files(tmp_path, files))
    assert schema.simpleString() == "struct<a:bigint,b:double,c:string>"


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "a b/big+1": [f"line {n}" if n % 7 else "" for n in range(900)],
        "small": ["x"] * 4,
    }
    write_files(
        tmp_path, {path: "\n".join(lines) + "\n" for path, lines in files.items()}
    )
    files["packed.gz"] = ["1", "2", "3", "4"]
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"1\n2\n3\n4"))
    expected = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line_no > 3
    ]
    with temporary_settings(spark, SMALL_PARTITIONS_CONF):
        lines_df = text.read_folder(spark, str(tmp_path), skip_lines=2)
    assert lines_df.sparkSession is spark and lines_df.rdd.getNumPartitions() > len(
        files
    )
    assert_rows(lines_df, expected)


def test_write_file_tree_preserves_content_with_skewed_file_sizes(spark, replay):
    files = {
        "hot/é.csv": [str(n) for n in range(30_000)],
        "a": ["", "x"],
        "z/y": ["only"],
    }
    rows = [
        (path, n, line) for path, lines in files.items() for n, line in enumerate(lines)
    ]
    lines_df = local_table(
        spark, rows[::-1], "file_path string, line_no bigint, line string"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert write_file_tree(lines_df, root := replay.path("tree")) == 3
    files_df = uploads.read_whole_files(uploads.list_tree(spark, root), root)
    contents = dict(files_df.select("file_path", "content").collect())
    assert contents == {path: "\n".join(lines) + "\n" for path, lines in files.items()}


def test_write_file_tree_finalizes_files_with_at_least_one_task_per_core(
    spark, replay, tmp_path
):
    lines_df = spark.range(400).selectExpr(
        "string(id) AS file_path", "1L AS line_no", "'x' AS line"
    )
    with recording(spark, tmp_path) as metrics:
        assert write_file_tree(lines_df, replay.path("tree")) == 400
    *_, num_finalize_tasks = (
        num_tasks
        for operators, num_tasks in metrics.stages
        if "MapInArrow" in operators
    )
    assert num_finalize_tasks >= spark.sparkContext.defaultParallelism


def test_repartition_by_file_size_balances_partitions_and_isolates_large_file(spark):
    files_df = spark.range(1_000).selectExpr(
        "id", "if(id = 7, 500000000L, 1000000L) AS size"
    )
    by_partition = repartition_by_file_size(files_df, "size", "id").groupBy(
        spark_partition_id()
    )
    largest, *others = sorted(
        by_partition.agg(F.sum("size")).collect(), key=lambda row: -row[1]
    )
    assert (
        largest[1] == 500_000_000 and len(others) >= 3 and others[0][1] <= 400_000_000
    )


def test_write_file_tree_rejects_path_traversal(spark, replay):
    lines_df = spark.sql("SELECT '../outside' AS file_path, 1L AS line_no, 'x' AS line")
    with pytest.raises(Exception, match="not a path inside the tree"):
        write_file_tree(lines_df, replay.path("tree"))


def test_json_array_files_keep_records_without_fields(spark, tmp_path):
    content = '[{"fields": {"a": "x", "b": 2}},\n {"fields": {}}, {"recordid": "r"}]'
    result_df = read_json_records(
        spark, write_files(tmp_path, {"1.json": content}), array_files=True
    )
    assert [row.fields for row in result_df.collect()] == [
        {"a": "x", "b": "2"},
        {},
        None,
    ]


@pytest.mark.parametrize("key", ["a.b", "A"])
def test_flat_records_have_a_string_column_for_any_key(spark, tmp_path, key):
    content = (
        f'{{"fields": {{"a": [1]}}}}\n{{"fields": {{"{key}": 2}}}}\n{{"fields": null}}'
    )
    flat_df = read_flat_records(spark, write_files(tmp_path, {"1.json": content}))
    actual = [dict(zip(sorted(["a", key]), row)) for row in flat_df.collect()]
    assert actual == [
        {"a": "[1]", key: None},
        {"a": None, key: "2"},
        {"a": None, key: None},
    ]


def test_truncated_json_file_raises_instead_of_returning_empty_record(spark, tmp_path):
    root = write_files(tmp_path, {"1.json": '[{"fields": {"a": '})
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_json_records(spark, root, array_files=True).collect()


def test_database_loads_from_session_config_and_hides_password_in_repr(spark):
    # The URL and password are dummy test values.
    settings = {"url": "jdbc:x://db.invalid", "password": "made-up", "connections": "3"}
    assert Database.from_session(spark) is None
    with temporary_settings(
        spark, {f"spark.millrace.jdbc.{k}": v for k, v in settings.items()}
    ):
        database = Database.from_session(spark)
    assert database == Database("jdbc:x://db.invalid", {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)
