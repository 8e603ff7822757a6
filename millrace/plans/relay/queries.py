"""Queries that run the relay jobs and reports against the stored tables in a data directory.

Each stream receives its input in two batches and is restarted between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.partitioning import ensure_parallelism
from millrace.plans.consumption.schema import ACTIVITIES
from millrace.plans.relay import jobs, monitors
from millrace.plans.replay import Replay, parse_upload_path
from millrace.streaming.arrivals import read_uploads
