"""Queries that run the planet jobs and reports against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.partitioning import ensure_parallelism
from millrace.plans.replay import Replay
from millrace.sources.delimited import COMMA
from millrace.sources.text import read_lines
