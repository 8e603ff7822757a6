"""Write files to paths taken from a column, which Spark's built-in writers do not support.

Each file is renamed to its final path only once it is complete, so tasks are safe to retry.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from millrace import storage
from millrace.functions.text import ColumnOrName, as_column
from millrace.operators.partitioning import repartition_by_file_size

_COPY_BUFFER_BYTES = 8 * 1024 * 1024


def write_file_tree(
    lines: DataFrame, root: str, path_col: ColumnOrName = "file_path"
) -> int:
    """Write each file to its ``file_path`` under ``root``, with lines ordered by ``line_no``.

    Lines are sorted into evenly sized range partitions, regardless of file boundaries. A file
    within a single partition only needs a rename; otherwise its part files are concatenated.

    ``root`` must not already exist. To override the output path, pass an expression on
    ``file_path`` as ``path_col``. Returns the number of files written.
    """
    spark = lines.sparkSession
    if storage.exists(spark, root):
        raise FileExistsError(root)
    terminated_lines = lines.selectExpr("file_path", "line_no", r"line || '\n' AS text")
    return _write_tree(terminated_lines, root, path_col)


def write_whole_files(files: DataFrame, root: str) -> int:
    """Write each ``content`` to its ``file_path`` under ``root``, overwriting any existing file."""
    text_rows = files.selectExpr("file_path", "0 AS line_no", "content AS text")
    return _write_tree(text_rows, root, "file_path")


def _write_tree(text_rows: DataFrame, root: str, path_col: ColumnOrName) -> int:
    spark = text_rows.sparkSession
    storage.make_folder(spark, root)
    # Stage parts in a sibling directory: same file system, but not visible to jobs watching root.
    staging = storage.TemporaryFolder(spark, f"{root}/..", "_parts")
    staging_uri, root_uri = (
        storage.to_arrow_uri(spark, path) for path in (staging.path, root)
    )
    parts = _write_parts(text_rows, staging_uri).withColumn(
        "file_path", as_column(path_col)
    )
    file_count = _concat_parts(parts, staging_uri, root_uri).count()
    staging.remove()
    return file_count


def _write_parts(text_rows: DataFrame, staging_uri: str) -> DataFrame:
    """Write one part file per range partition and output file, named to sort in line order."""

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, pa.Scalar]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_path"])
            by_file = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["text"]
            )
            for path, text in zip(runs.values.to_pylist(), pc.binary_join(by_file, "")):
                yield path, batch["range"][0].as_py(), text

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, staging_dir = FileSystem.from_uri(staging_uri)
        for (path, partition_id), chunks in groupby(
            iter_chunks(batches), key=itemgetter(0, 1)
        ):
            part_path = f"{staging_dir}/{partition_id:010d}-{uuid.uuid4().hex}"
            with file_system.open_output_stream(part_path) as stream:
                for *_, text in chunks:
                    stream.write(text.as_buffer())
                size = stream.tell()
            yield pa.record_batch(
                {"file_path": [path], "part": [part_path], "bytes": [size]}
            )

    sort_cols = ("file_path", "line_no")
    sorted_rows = text_rows.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    with_partition_id = sorted_rows.selectExpr(
        "file_path", "spark_partition_id() AS range", "text"
    )
    return with_partition_id.mapInArrow(
        write_partition, "file_path string, part string, bytes bigint"
    )


def _concat_parts(parts: DataFrame, staging_uri: str, root_uri: str) -> DataFrame:
    """Concatenate each file's parts, move it to its final path and return one row per file."""

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (_, staging_dir), (file_system, root) = map(
            FileSystem.from_uri, (staging_uri, root_uri)
        )
        for batch in batches:
            for path, part_paths in zip(
                batch["file_path"].to_pylist(), batch["parts"].to_pylist()
            ):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"not a path inside the tree: {path!r}")
                staged_path = part_paths[0]
                if len(part_paths) > 1:
                    staged_path = f"{staging_dir}/{uuid.uuid4().hex}"
                    with file_system.open_output_stream(staged_path) as output_stream:
                        for part_path in part_paths:
                            with file_system.open_input_stream(
                                part_path
                            ) as input_stream:
                                shutil.copyfileobj(
                                    input_stream, output_stream, _COPY_BUFFER_BYTES
                                )
                file_system.create_dir(f"{root}/{path}".rpartition("/")[0])
                # An earlier attempt of this task may have already moved a single-part file.
                if file_system.get_file_info(staged_path).is_file:
                    file_system.move(staged_path, f"{root}/{path}")
            yield batch.select(["file_path"])

    files = parts.groupBy("file_path").agg(
        sort_array(collect_list("part")).alias("parts"), F.sum("bytes").alias("bytes")
    )
    return repartition_by_file_size(files, "bytes", "file_path").mapInArrow(
        commit_files, "file_path string"
    )
