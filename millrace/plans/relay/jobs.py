"""The publisher job and the subscriber jobs that load records into tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.concurrency import run_concurrently
from millrace.functions.sql_text import identifier
from millrace.operators.partitioning import ensure_parallelism
from millrace.plans.relay import messages
from millrace.plans.relay.schema import READINGS_SCHEMA
from millrace.scratch import cached
from millrace.sinks import tables
from millrace.sinks.files import write_load
from millrace.sinks.quarantine import write_quarantine
from millrace.streaming.arrivals import UploadFormat, start_upload_stream
from millrace.streaming.loads import run_loads
from millrace.streaming.redeliveries import deduplicate_stream
from millrace.streaming.topic import publish, subscribe

_DELIVERY_COLUMNS = ("message_id", "element_no", "publish_time")


def publish_files(
    spark: SparkSession,
    source: str,
    topic: str,
    checkpoint: str,
    upload_format: UploadFormat = "files",
    every: str | None = None,
) -> StreamingQuery:
    """Publish the lines of each upload as one message, using the upload ID as the message ID.

    An overwritten file counts as a new upload; an untouched file is never republished.
    """

    def start_publisher(
        uploads: DataFrame, checkpoint: str, every: str | None
    ) -> StreamingQuery:
        payloads = uploads.select(
            col("file_id").alias("message_id"),
            messages.encode_lines("content").alias("data"),
        )
        return publish(payloads, topic, checkpoint, every)

    return start_upload_stream(
        spark, source, upload_format, start_publisher, checkpoint, every
    )


def _record_type(schema: StructType) -> str:
    """Build a DDL struct type from ``schema``, excluding the delivery metadata columns."""
    field_definitions = (
        f"{identifier(field.name)}: {field.dataType.simpleString()}"
        for field in schema
        if field.name not in _DELIVERY_COLUMNS
    )
    return f"struct<{', '.join(field_definitions)}>"


def load_topic(
    spark: SparkSession,
    topic: str,
    table: str,
    quarantine: str,
    states: str,
    checkpoint: str,
    deduplicate: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Append the records in a topic's messages to an existing table, using the table's schema.

    Record fields map to columns by exact name; missing or type-incompatible fields become null.
    ``message_id``, ``element_no`` and ``publish_time`` come from the delivery metadata. Malformed
    input goes to ``quarantine`` without affecting other records, and blank lines are skipped.
    Every delivery is loaded unless ``deduplicate`` is set, in which case each message is loaded
    once, however late it is redelivered. Each completed load appends a row of counts to ``states``.
    """
    schema = tables.data_schema(spark, table)

    def load_batch(deliveries: DataFrame, load_id: str) -> None:
        with cached(messages.unpack(deliveries, _record_type(schema))) as unpacked:
            records = messages.records(unpacked).select(*_DELIVERY_COLUMNS, "record.*")
            rows = records.selectExpr(*map(identifier, schema.names))
            writes = [
                partial(tables.append_load, rows, table, load_id),
                partial(
                    write_quarantine, messages.rejects(unpacked), quarantine, load_id
                ),
            ]
            run_concurrently(deliveries.sparkSession, writes)
            write_load(messages.load_state(unpacked), states, load_id)

    stream = subscribe(spark, topic)
    if deduplicate:
        stream = deduplicate_stream(stream, "message_id")
    return run_loads(stream, load_batch, checkpoint, every)


def relay_files(
    spark: SparkSession,
    source: str,
    topic: str,
    table: str,
    quarantine: str,
    states: str,
    checkpoint: str,
    upload_format: UploadFormat = "files",
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Relay incoming files end to end: publish their lines, subscribe, and load a table.

    The table is created if needed. ``message_id`` holds the file ID and ``element_no`` the line
    number. The publisher and subscriber have separate checkpoints and restart independently.
    """
    tables.create_table(spark, table, READINGS_SCHEMA, by_load=True)
    pub_checkpoint = f"{checkpoint}/publisher"
    sub_checkpoint = f"{checkpoint}/subscriber"
    return (
        publish_files(spark, source, topic, pub_checkpoint, upload_format, every),
        load_topic(
            spark, topic, table, quarantine, states, sub_checkpoint, every=every
        ),
    )


def collect_dead_letters(deliveries: DataFrame, table: str) -> None:
    """Create a dead-letter table of rejected messages and elements, with the rejection reason.

    Redelivered messages are recorded once. Deduplication runs after decoding so that only the few
    rejected rows are shuffled.
    """
    rejects = messages.rejects(messages.unpack(ensure_parallelism(deliveries)))
    tables.write_table(rejects.distinct(), table)
