"""Line-based readers for text files.

Directories are read recursively without partition discovery, so names such as ``year=2021`` add no
column. As usual in Spark, names starting with ``_`` or ``.`` are hidden and empty files produce no
rows.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import any_value, bool_or, col, expr

from millrace import storage
from millrace.functions.sql_text import literal
from millrace.operators.partitioning import prepare_lookup_table
from millrace.session import clone_session
from millrace.sources.tables import local_table

# File extensions that Spark recognizes as compressed.
COMPRESSED_SUFFIX_PATTERN = r"\.(?i:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def require_files(spark: SparkSession, path: str) -> None:
    """Raise if there are no files at ``path``. Spark would silently read an empty directory."""
    if not storage.has_files(spark, path):
        raise FileNotFoundError(f"no input file at {path}")


def scan_text(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read the files at ``path`` recursively with Spark's built-in text reader."""
    require_files(spark, path)
    return spark.read.text(path, recursiveFileLookup=True, **options)


def relative_path(
    spark: SparkSession, root: str, uri: str = "_metadata.file_path"
) -> Column:
    """Convert the file URI in the column ``uri`` to a path relative to ``root``.

    If ``root`` is a single file or a glob pattern, return the file's full path.
    """
    prefix = literal(storage.to_uri(spark, root).rstrip("/") + "/")
    encoded = (
        f"if(startswith({uri}, {prefix}), substr({uri}, length({prefix}) + 1), {uri})"
    )
    return expr(f"url_decode(replace({encoded}, '+', '%2B'))")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_uri`` and ``line`` for every line, including headers."""
    return scan_text(spark, path).selectExpr(
        "_metadata.file_path AS file_uri", "value AS line"
    )


def _is_arrow_readable(files: DataFrame) -> bool:
    """Return whether Arrow can access the files' storage and no file needs a Hadoop codec."""
    compressed_expr = bool_or(col("file_uri").rlike(COMPRESSED_SUFFIX_PATTERN))
    sample_uri, any_compressed = files.agg(
        any_value("arrow_uri"), compressed_expr
    ).first()
    try:
        file_system, file_path = FileSystem.from_uri(sample_uri or "")
        return not any_compressed and file_system.get_file_info(file_path).is_file
    except (pa.ArrowException, OSError):
        return False


def read_header_lines(
    spark: SparkSession, path: str, line_no: int | None = None
) -> DataFrame:
    """Return the ``file_uri`` and header ``line`` of each file.

    The header is line ``line_no``, or the first non-blank line by default. Tasks open each file
    with Arrow and stop at that line. Falls back to a full scan if Arrow cannot read the files.
    """

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for uri in batch["arrow_uri"].to_pylist():
                file_system, file_path = FileSystem.from_uri(uri)
                stream = file_system.open_input_stream(file_path, compression=None)
                with io.TextIOWrapper(stream, "utf-8-sig", "replace") as reader:
                    lines = (line.removesuffix("\n") for line in reader)
                    non_blank_lines = (line for line in lines if line.strip(" "))
                    candidates = (
                        islice(lines, line_no - 1, None) if line_no else non_blank_lines
                    )
                    results.append(next(candidates, None))
            yield batch.select(["file_uri"]).append_column(
                "line", pa.array(results, pa.string())
            )

    require_files(spark, path)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_uri",
        "regexp_replace(file_uri, '^s3[an]:', 's3:') arrow_uri",
    )
    if _is_arrow_readable(files):
        return files.mapInArrow(read_headers, "file_uri string, line string").dropna()
    predicate = (
        f"line_no = {line_no:d}" if line_no else "block = 0 AND trim(line) != ''"
    )
    lines = _numbered_lines(spark, path).filter(predicate)
    headers = lines.groupBy("file_uri").agg(expr("min_by(line, line_no) AS line"))
    return _bind_to_session(spark, headers)


def _bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``, relying on a union inheriting the session of its left side."""
    return local_table(spark, [], df.schema).union(df)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    # Both passes must use identical file splits. Splits depend on the reading session's config and,
    # by default, on the number of executors. Either could change between passes.
    parallelism = str(spark.sparkContext.defaultParallelism)
    session = clone_session(spark, {"spark.sql.files.minPartitionNum": parallelism})
    lines = scan_text(session, path).selectExpr(
        "_metadata.file_path AS file_uri",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    block_counts = lines.groupBy("file_uri", "block").agg(
        expr("count(*) AS lines"), expr("max(place) AS last_place")
    )
    block_offsets = block_counts.select(
        "file_uri",
        "block",
        relative_path(spark, path, "file_uri").alias("file_path"),
        expr(
            "sum(lines) OVER (PARTITION BY file_uri ORDER BY block) - last_place AS shift"
        ),
    )
    joined_df = lines.join(prepare_lookup_table(block_offsets), ["file_uri", "block"])
    return joined_df.withColumn("line_no", expr("place + shift"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``line`` with its 1-based ``line_no`` and ``file_path`` relative to ``path``.

    Large files are read in parallel blocks. A first pass counts the lines in each block to compute
    the line number offsets for the second pass, so the lines never need to be sorted.
    """
    return _bind_to_session(
        spark, _numbered_lines(spark, path).select("file_path", "line_no", "line")
    )


def read_folder(
    spark: SparkSession,
    path: str,
    skip_lines: int = 0,
    header: bool = True,
    allow_no_files: bool = False,
) -> DataFrame:
    """Read numbered lines recursively, skipping ``skip_lines`` lines and then any header per file.

    Raises if there are no files, unless ``allow_no_files`` is set.
    """
    if allow_no_files and not storage.has_files(spark, path):
        return local_table(spark, [], "file_path string, line_no bigint, line string")
    return read_numbered_lines(spark, path).filter(f"line_no > {skip_lines + header:d}")
