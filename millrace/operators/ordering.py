"""Order-dependent operators that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
)

from millrace.scratch import materialize


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], count_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far`` and ``<column>_total`` for each integer column in ``count_cols``.

    These are the inclusive cumulative sum in ``order_by`` order and the grand total. Rows are
    range-partitioned, and each partition is summed independently and offset by the total of the
    preceding partitions. Only one row per partition is collected. The partitions are materialized
    first because their boundaries are sampled and must not change between passes.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sums = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy("_range").sum(*count_cols).collect()
    }
    partition_ids = range(max(sums, default=0) + 1)
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    columns = {}
    for position, name in enumerate(count_cols):
        partition_sums = [
            (sums[pid][position] or 0) if pid in sums else 0 for pid in partition_ids
        ]
        offsets = lit(np.cumsum([0, *partition_sums]))
        local_cumsum = F.sum(coalesce(name, lit(0))).over(cumulative_window)
        columns[f"{name}_so_far"] = offsets[col("_range")] + local_cumsum
        columns[f"{name}_total"] = lit(sum(partition_sums)).cast("bigint")
    return partitioned_df.withColumns(columns).drop("_range")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row with the highest version. Nulls rank lowest.

    Spark keeps only the top row per key in each partition before the shuffle, so keys with many
    versions don't cause skew.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(desc_nulls_last, version_cols))
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.filter("_rank = 1").drop("_rank")
