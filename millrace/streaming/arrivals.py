"""Streaming sources for files arriving in a landing directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace import storage
from millrace.operators.ordering import latest_per_key, running_totals
from millrace.operators.partitioning import repartition_by_file_size
from millrace.scratch import Workspace, create_scratch_folder
from millrace.sources.tables import as_struct
from millrace.sources.uploads import list_tree, read_whole_files
from millrace.streaming.loads import run_stream

UploadFormat = Literal["files", "parquet"]

UPLOAD_SCHEMA = "file_id bigint, bucket_name string, file_name string, arrived_at timestamp, content string"
LEDGER_SCHEMA = """file_id bigint, file_path string, upload_no int, size_bytes bigint,
    modified_ns bigint, content string"""

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
_BATCH_BYTES = 256 * 1024**3

# By default, Spark ignores files more than a week older than the latest, such as restored files.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files arriving anywhere under ``path``. Each file must have a new name."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=_BATCH_BYTES,
        maxFileAge=_MAX_FILE_AGE,
    )
    return reader.schema(schema).parquet(path)


def _ledger_path(checkpoint: str) -> str:
    return f"{checkpoint}/uploads"


def read_uploads(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the ledger of all ``files``-format uploads recorded for this checkpoint."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(
        _ledger_path(checkpoint), recursiveFileLookup=True
    )


def _find_new_uploads(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return files that are new or differ from their latest ledger entry, with ``upload_no``."""
    fingerprint = struct("size_bytes", "modified_ns")
    entries = ledger.select("file_path", "upload_no", fingerprint.alias("stamp"))
    joined = files.join(
        latest_per_key(entries, ["file_path"], ["upload_no"]), "file_path", "left"
    )
    changed = joined.filter(~fingerprint.eqNullSafe(col("stamp")))
    return changed.select(
        *files.columns, expr("coalesce(upload_no, 0) + 1 AS upload_no")
    )


def record_uploads(spark: SparkSession, source: str, checkpoint: str) -> None:
    """Append new and overwritten files under ``source`` to the upload ledger.

    Uploads are identified by path, modification time and size, and assigned IDs in modification
    time order. Their content is stored so that an interrupted batch replays identically even if the
    source file has changed. All entries from one poll are committed atomically.
    """
    storage.make_folder(spark, _ledger_path(checkpoint))
    ledger = read_uploads(spark, checkpoint)
    with Workspace(spark) as scratch:
        files = scratch.store(
            _find_new_uploads(list_tree(spark, source, scratch.store), ledger)
        )
        if files.isEmpty():
            return
        max_file_id = ledger.agg(F.max("file_id")).first()[0] or 0
        ranked = running_totals(
            files.selectExpr("*", "1 n"), ["modified_ns", "file_path"], ["n"]
        )
        with_ids = ranked.withColumn("file_id", col("n_so_far") + max_file_id)
        df = read_whole_files(
            repartition_by_file_size(with_ids, "size_bytes", "file_id"), source
        )
        write = df.select(as_struct(LEDGER_SCHEMA).names).write.parquet
        storage.publish_once(
            spark, _ledger_path(checkpoint), storage.new_load_id(), write
        )


def start_upload_stream(
    spark: SparkSession,
    source: str,
    upload_format: UploadFormat,
    start_query: Callable[..., StreamingQuery],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``start_query(uploads, checkpoint=, every=)`` on a stream of ``file_id`` and ``content``.

    With the ``files`` format, every new or overwritten file under ``source`` is an upload,
    including hidden and empty files. With ``parquet``, uploads arrive as rows of ``UPLOAD_SCHEMA``.
    """

    def stream_from(path: str, interval: str | None) -> StreamingQuery:
        uploads = read_parquet_stream(spark, path, "file_id bigint, content string")
        return start_query(uploads, checkpoint=checkpoint, every=interval)

    def poll_uploads(*_: object) -> StreamingQuery:
        record_uploads(spark, source, checkpoint)
        return stream_from(_ledger_path(checkpoint), None)

    if upload_format == "parquet":
        return stream_from(source, every)
    if upload_format != "files":
        raise ValueError(f"upload_format cannot be {upload_format!r}")
    initial_query = poll_uploads()
    if not every:
        return initial_query
    timer = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    timer_checkpoint = f"{create_scratch_folder(spark)}/clock"
    return run_stream(
        spark, timer.writeStream.foreachBatch(poll_uploads), timer_checkpoint, every
    )
