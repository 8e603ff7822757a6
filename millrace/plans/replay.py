"""Replay stored tables through a job.

Jobs read from files, topics and databases. A replay stages the unmodified rows of stored tables in
the format a job expects and provides isolated output locations, so that historical data can be
reprocessed and changes tested without touching production output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    replace,
    row_number,
    split,
    url_decode,
    url_encode,
)

from millrace import storage
from millrace.database import Database
from millrace.functions.sql_text import literal
from millrace.operators.partitioning import ensure_parallelism
from millrace.scratch import materialize, create_scratch_folder
from millrace.sinks.file_tree import write_file_tree, write_whole_files
from millrace.sinks.files import write_delimited
from millrace.sources.delimited import SEMICOLON, Dialect
from millrace.sources.text import COMPRESSED_SUFFIX_PATTERN

# Characters to percent-encode in staged paths, each mapped to a regex matching where to encode it.
_ESCAPED_IN_PATHS = {
    "%": "%",
    ":": ":",
    "_": r"(?<![^/])_",
    ".": rf"(?<![^/])\.|(?={COMPRESSED_SUFFIX_PATTERN})\.",
}


def to_stored_path(path_col: str) -> Column:
    """Decode a path escaped by ``Replay.deliver_tree`` back to the original stored path."""
    path = col(path_col)
    for character in reversed(_ESCAPED_IN_PATHS):
        path = replace(path, lit(f"%{ord(character):X}"), lit(character))
    return path


def _encode_file_name(name_col: str) -> Column:
    """URL-encode a file name, splitting long names into subdirectories and padding "", ".", ".."."""
    encoded = regexp_replace(url_encode(name_col), ".{200}(?=.)", "$0~/")
    return regexp_replace(encoded, r"(?<![^/])\.{0,2}\z", "$0=")


def parse_upload_path(path_col: str) -> list[Column]:
    """Extract ``bucket_name`` and ``file_name`` from a path written by ``Replay.uploads``."""
    parts = split(regexp_replace(path_col, "~/|=", ""), "/")
    return [
        url_decode(parts[0]).alias("bucket_name"),
        url_decode(parts[1]).alias("file_name"),
    ]


class Replay:
    """Isolated directories, catalog tables and relational tables for a single replay."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._name = f"replay_{uuid.uuid4().hex[:12]}"
        self._root = create_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return a path under this replay's root directory on shared storage."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return a qualified catalog table name, creating its database under the replay's root."""
        location = literal(self.path("tables"))
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {location}"
        )
        return f"{self._name}.{name}"

    @cached_property
    def database(self) -> Database:
        """The relational database configured in the session, falling back to an embedded one."""
        return Database.from_session(self._spark) or Database.embedded(
            self._spark, self._root
        )

    def sql_table(self, name: str) -> str:
        """Return a table name in ``database`` that is unique to this replay."""
        return f"{self._name}_{name}"

    def deliver_delimited(
        self, df: DataFrame, name: str, dialect: Dialect = SEMICOLON
    ) -> str:
        """Stage ``df`` as delimited files and return their directory."""
        write_delimited(ensure_parallelism(df), self.path(name), dialect)
        return self.path(name)

    def deliver_text(self, lines: DataFrame, name: str) -> str:
        """Stage a single string column as text files and return their directory."""
        ensure_parallelism(lines).write.text(self.path(name))
        return self.path(name)

    def deliver_tree(self, lines: DataFrame, name: str) -> str:
        """Stage numbered lines as a directory tree, one file per ``file_path``, and return its root.

        Names that Spark would ignore, reject or treat as compressed are escaped so that the replay
        includes every stored file; ``to_stored_path`` reverses the escaping.
        """
        path = col("file_path")
        for character, pattern in _ESCAPED_IN_PATHS.items():
            path = regexp_replace(path, pattern, f"%{ord(character):X}")
        write_file_tree(lines, self.path(name), path)
        return self.path(name)

    def arrivals(self, df: DataFrame, name: str, num_batches: int = 2) -> Iterator[str]:
        """Stage ``df`` in a landing directory in batches, yielding the directory after each.

        Rows are randomly assigned to batches to simulate out-of-order arrival. Running a streaming
        job inside the loop stops and restarts it between batches.
        """
        landing_dir = self.path(name)
        pending_dir = self.path(f"{name}-waiting")
        batched = ensure_parallelism(df).withColumn(
            "wave", expr(f"int(rand(0) * {num_batches:d})")
        )
        batched.write.partitionBy("wave").parquet(pending_dir)
        storage.make_folder(self._spark, landing_dir)
        partitions = storage.list_names(self._spark, pending_dir)
        for batch_index, partition in enumerate(partitions):
            storage.rename(
                self._spark,
                f"{pending_dir}/{partition}",
                f"{landing_dir}/{batch_index}",
            )
            yield landing_dir
        if not partitions:
            yield landing_dir

    def uploads(self, uploads: DataFrame, name: str) -> Iterator[str]:
        """Write each row as a file under its bucket and name, yielding the root after each batch.

        Each batch contains the next version of every file and overwrites the previous version.
        """
        root = self.path(name)
        window = Window.partitionBy("bucket_name", "file_name").orderBy(
            "arrived_at", "file_id"
        )
        path = concat_ws(
            "/", _encode_file_name("bucket_name"), _encode_file_name("file_name")
        )
        batch_no = row_number().over(window).alias("wave")
        files = materialize(
            uploads.select(path.alias("file_path"), "content", batch_no)
        )
        for batch_index in range(files.agg(F.max("wave")).first()[0] or 1):
            write_whole_files(files.filter(col("wave") == batch_index + 1), root)
            yield root
