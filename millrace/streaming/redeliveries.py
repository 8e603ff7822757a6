"""Deduplication for streams with at-least-once delivery."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream by ``key`` across restarts, no matter how late duplicates arrive.

    Only keys are stored in state. Streaming deduplication shuffles every duplicate, so each task
    first deduplicates its own batches to prevent skew from frequently redelivered messages. Only
    keys are passed to the UDF, which shares a Python worker with any parsing UDF directly upstream.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), np.arange(len(keys)))

    flagged_df = stream.withColumn(
        "_is_first", is_first_in_batch.asNondeterministic()(key)
    )
    return flagged_df.filter("_is_first").drop("_is_first").dropDuplicates([key])
