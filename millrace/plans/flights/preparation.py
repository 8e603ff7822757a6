"""Read flight files and assign labels and train/test splits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from millrace.functions.numbers import threshold_label
from millrace.operators.columns import conform, rename_like
from millrace.operators.splits import hash_split
from millrace.plans.flights.schema import (
    FEATURES,
    FLIGHTS,
    LATE_MINUTES,
    TRAIN_FRACTION,
)
from millrace.scratch import materialize
from millrace.sources.delimited import COMMA, Dialect, infer_types, read_delimited
from millrace.sources.tables import as_struct

log = logging.getLogger(__name__)

# Carriers are matched exactly, so a quoted empty string is a valid carrier rather than null.
FLIGHT_DIALECT = Dialect(separator=",", escape='"', keep_empty=True)

HAS_INPUTS = "coalesce({} AND abs(dep_delay) < double('inf'), false)".format(
    " AND ".join(f"{name} IS NOT NULL" for name in FEATURES.names)
)
IS_COMPLETE = f"({HAS_INPUTS} AND label IS NOT NULL)"


def read_flights(spark: SparkSession, source: str) -> DataFrame:
    """Read flight CSV files, matching columns by header name and ignoring extra columns.

    Matching ignores case and underscores, so ``DepDelay`` maps to ``dep_delay``. If there is no ID
    column, IDs are generated and materialized to keep them stable for the whole run. Empty fields
    are read as null; a value that doesn't match its column's type fails the job.
    """
    schema = as_struct(FLIGHTS.schema)
    flights = rename_like(read_delimited(spark, source, FLIGHT_DIALECT), schema.names)
    if "flight_id" not in flights.columns:
        flights = materialize(
            flights.withColumn("flight_id", monotonically_increasing_id())
        )
    return conform(flights, schema, allow_drift=False, validate=True)


def read_flights_inferred(spark: SparkSession, source: str) -> DataFrame:
    """Read the flight columns from CSV files using schema inference.

    Headers are matched as in ``read_flights``, and the inferred types are logged. Carriers remain
    strings even if every value looks numeric.
    """
    columns = as_struct(FLIGHTS.schema).names
    raw = rename_like(read_delimited(spark, source, COMMA), columns)
    raw = raw.select(*(name for name in raw.columns if name in columns))
    inferred_schema = infer_types(raw.drop(*FEATURES.labels))
    log.info("inferred types of %s: %s", source, inferred_schema.simpleString())
    return raw.withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in inferred_schema}
    )


def with_label(flights: DataFrame) -> DataFrame:
    """Replace ``arr_delay`` with ``label``: 1 if late, 0 if not, null if the delay is unknown."""
    return flights.withColumn("label", threshold_label("arr_delay", LATE_MINUTES)).drop(
        "arr_delay"
    )


def with_label_and_split(flights: DataFrame) -> DataFrame:
    """Label all flights and assign a train/test ``split`` by hashing the flight ID."""
    return hash_split(with_label(flights), "flight_id", TRAIN_FRACTION)


def prepare_examples(flights: DataFrame) -> DataFrame:
    """Assign ``label`` and ``split``, and filter out incomplete flights."""
    return with_label_and_split(flights).filter(IS_COMPLETE)
