"""Distributed listing and reading of a directory tree, with tasks accessing storage directly.

Spark's built-in readers skip empty files and names starting with ``_`` or ``.``. This module
includes them, for jobs that must process every upload.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from millrace import storage
from millrace.scratch import materialize
from millrace.sources.tables import local_table

_LISTING_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_ns bigint"
)
# Maximum number of extra directories a task lists. The rest are deferred to the next round.
_FOLDERS_PER_TASK = 256
_BATCH_BYTES = 16 * 1024 * 1024


def list_tree(
    spark: SparkSession,
    root: str,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """List the relative ``file_path``, ``size_bytes`` and ``modified_ns`` of files under ``root``.

    The listing is computed eagerly and materialized with ``persist``.
    """
    if not storage.exists(spark, root):
        raise FileNotFoundError(root)
    root_uri = storage.to_arrow_uri(spark, root)
    max_extra_dirs = _FOLDERS_PER_TASK

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root_path = FileSystem.from_uri(root_uri)
        columns = ["file_path", "is_folder", "size_bytes", "modified_ns"]
        dirs = [path for batch in batches for path in batch["file_path"].to_pylist()]
        for _ in range(len(dirs) + max_extra_dirs):
            if not dirs:
                return
            selector = FileSelector(
                f"{root_path}/{dirs.pop()}".rstrip("/"), allow_not_found=True
            )
            entries = {
                e.path[len(root_path) + 1 :]: e
                for e in file_system.get_file_info(selector)
            }
            dirs += [
                path for path, e in entries.items() if e.type == FileType.Directory
            ]
            files = [
                (path, False, e.size, e.mtime_ns)
                for path, e in entries.items()
                if e.is_file
            ]
            if files:
                yield pa.record_batch(list(zip(*files)), columns)
        if dirs:
            yield pa.record_batch(
                list(zip(*((path, True, 0, 0) for path in dirs))), columns
            )

    dirs_df = local_table(spark, [("",)], "file_path string")
    listings = []
    while not dirs_df.isEmpty():
        df = (
            dirs_df.repartition(spark.sparkContext.defaultParallelism)
            if listings
            else dirs_df
        )
        listings.append(persist(df.mapInArrow(list_dirs, _LISTING_SCHEMA)))
        dirs_df = listings[-1].filter("is_folder")
    return reduce(DataFrame.union, listings).filter("NOT is_folder").drop("is_folder")


def read_whole_files(files: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with each file's full text to the output of ``list_tree``.

    Files modified or deleted since they were listed are skipped. The next listing picks up the
    change.
    """
    root_uri = storage.to_arrow_uri(files.sparkSession, root)
    batch_bytes = _BATCH_BYTES

    def read_if_unchanged(fs: FileSystem, path: str, entry: dict) -> str | None:
        try:
            with fs.open_input_stream(path, compression=None) as stream:
                content = stream.read()
        except FileNotFoundError:
            return None
        fingerprint = len(content), fs.get_file_info(path).mtime_ns
        is_unchanged = fingerprint == (entry["size_bytes"], entry["modified_ns"])
        return content.decode(errors="replace") if is_unchanged else None

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for num_read, entry in enumerate(batch.to_pylist(), start=1):
                contents.append(
                    read_if_unchanged(fs, f"{root_path}/{entry['file_path']}", entry)
                )
                buffered_bytes += entry["size_bytes"]
                if buffered_bytes >= batch_bytes or num_read == len(batch):
                    texts = pa.array(contents, pa.string())
                    rows = batch[num_read - len(texts) : num_read].append_column(
                        "content", texts
                    )
                    yield rows.filter(texts.is_valid())
                    contents, buffered_bytes = [], 0

    return files.mapInArrow(
        read_contents, files.selectExpr("*", "string(NULL) AS content").schema
    )
