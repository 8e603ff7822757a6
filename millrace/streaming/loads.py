"""Run streams as checkpointed micro-batch loads that can be stopped and restarted at any point."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace import storage
from millrace.scratch import force_evaluation
from millrace.session import is_single_process, temporary_settings

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A query copies the session config on startup, so config changes are serialized across threads.
_START_LOCK = Lock()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. State is kept on disk because no job here drops late data."""
    settings = {}
    if spark.conf.get(f"{_STATE_STORE}.providerClass", None) is None:
        settings[f"{_STATE_STORE}.providerClass"] = _ROCKSDB
        settings[f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled"] = "true"
        settings[f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows"] = "false"
    if (
        is_single_process(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query from its checkpoint.

    By default, process all available data and block until the query terminates. With a trigger
    interval such as ``every="1 minute"``, it keeps running and the caller must stop or await it.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _START_LOCK, temporary_settings(spark, _state_settings(spark)):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    if not every:
        query.awaitTermination()
    return query


def run_loads(
    stream: DataFrame,
    load: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run the stream with ``run_stream``, calling ``load(batch_df, load_id)`` per micro-batch.

    An interrupted batch is replayed with the same rows and load ID, and the sinks skip IDs they
    have already committed, giving exactly-once semantics. The load ID includes the query ID, so
    multiple streams, or a stream with a new checkpoint, can write to the same table.
    """
    spark = stream.sparkSession
    attempted_batch_ids = storage.list_names(spark, f"{checkpoint}/offsets")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "loads need PySpark's pinned thread mode, which is the default"
            )
        if str(batch_id) in attempted_batch_ids:
            # All sinks may skip a replayed batch, but it must be evaluated to update the state.
            force_evaluation(batch_df)
        load(batch_df, f"{query_id}-{batch_id:08d}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(load_batch)
    return run_stream(spark, writer, checkpoint, every)
