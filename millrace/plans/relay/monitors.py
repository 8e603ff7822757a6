"""Subscribers that maintain running aggregates over a topic.

Both count each message once and never drop late data. Deliveries are reduced to the required
values before the deduplication shuffle. The aggregations run in update mode, and the changed rows
are upserted into a stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr, inline, lit, struct, transform
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.dates import utc_hour
from millrace.functions.json_values import JSON_VALUE, number_or_null, string_or_null
from millrace.plans.consumption.reports import get_activity_titles
from millrace.plans.consumption.schema import ACTIVITIES
from millrace.plans.relay import messages
from millrace.plans.relay.schema import ACTIVITY_TOTALS_SCHEMA, HOURLY_REPORT_SCHEMA
from millrace.sinks.upsert import UpsertTable
from millrace.streaming.loads import run_loads
from millrace.streaming.redeliveries import deduplicate_stream
from millrace.streaming.topic import subscribe


def hourly_report_table(path: str) -> UpsertTable:
    """Return the upsert table maintained by ``report_hourly_loads``."""
    return UpsertTable(path, HOURLY_REPORT_SCHEMA, key=("hour_start",))


def activity_totals_table(path: str) -> UpsertTable:
    """Return the upsert table maintained by ``total_by_activity``."""
    return UpsertTable(path, ACTIVITY_TOTALS_SCHEMA, key=("code_naf",))


def report_hourly_loads(
    spark: SparkSession,
    topic: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of deliveries, redeliveries, failed messages and records per UTC hour."""
    deliveries = subscribe(spark, topic)
    counts = messages.list_records(deliveries).withColumn(
        "records", array_size("records")
    )
    unique_messages = deduplicate_stream(counts, "message_id").withColumn(
        "is_message", lit(True)
    )
    events = unique_messages.unionByName(
        deliveries.selectExpr("publish_time", "true AS is_delivery"),
        allowMissingColumns=True,
    )
    hourly_counts = events.groupBy(utc_hour("publish_time").alias("hour_start")).agg(
        expr("count_if(is_delivery) AS deliveries"),
        expr("count_if(is_message) AS messages"),
        expr("count_if(is_delivery) - count_if(is_message) AS redeliveries"),
        expr("count_if(is_message AND records IS NULL) AS failed_messages"),
        expr("coalesce(sum(records), 0) AS records"),
    )
    return run_loads(
        hourly_counts, hourly_report_table(target).merge, checkpoint, every, "update"
    )


def total_by_activity(
    spark: SparkSession,
    topic: str,
    activities: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain running consumption totals per activity in the Parquet lookup table ``activities``.

    Only amounts that are JSON numbers are summed; numeric strings are ignored.
    """

    def parse_reading(record: Column) -> Column:
        code = string_or_null(record.code_naf)
        amount = number_or_null(record.conso)
        return struct(code.alias("code_naf"), amount.alias("amount"))

    record_type = f"struct<code_naf: {JSON_VALUE}, conso: {JSON_VALUE}>"
    deliveries = messages.list_records(subscribe(spark, topic), record_type).select(
        "message_id", transform("records", parse_reading).alias("readings")
    )
    readings = deduplicate_stream(deliveries, "message_id").select(inline("readings"))
    totals = readings.groupBy("code_naf").agg(
        expr("count(*) AS records"),
        expr("count(amount) AS amounts"),
        expr("sum(amount) AS total"),
    )

    def upsert_batch(updates: DataFrame, load_id: str) -> None:
        activity_lookup = updates.sparkSession.read.schema(ACTIVITIES.schema).parquet(
            activities
        )
        enriched = updates.join(get_activity_titles(activity_lookup), "code_naf")
        activity_totals_table(target).merge(enriched, load_id)

    return run_loads(totals, upsert_batch, checkpoint, every, "update")
