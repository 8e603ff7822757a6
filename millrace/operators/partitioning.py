"""Partitioning and join strategy helpers based on measured data sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, desc, expr, floor, spark_partition_id

from millrace.operators.ordering import running_totals
from millrace.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_TASK_BYTES = 256 * 1024 * 1024
# The cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 64 * 1024


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Use before expensive per-row work.

    Spark splits Parquet files by size but can't split a row group, so some partitions may be empty.
    When there are few files, the non-empty partitions are therefore counted, which reads only the
    footers. A scan with enough tasks is returned unchanged, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = len(df.inputFiles())
    if 2 * num_tasks < num_cores:
        num_tasks = len(df.select(spark_partition_id()).distinct().take(num_cores))
    return df.repartition(num_cores) if 2 * num_tasks < num_cores else df


def repartition_by_file_size(
    files_df: DataFrame, size_col: str, key_col: str
) -> DataFrame:
    """Repartition a file listing so that total file size is balanced across partitions.

    The rows themselves are tiny, so adaptive query execution would coalesce them into one
    partition. There is at least one partition per core, and a file larger than the target partition
    size gets its own partition.
    """
    costs_df = files_df.withColumn("_cost", col(size_col) + _FILE_OPEN_COST_BYTES)
    cumulative_df = running_totals(costs_df, [desc("_cost"), key_col], ["_cost"])
    total = (cumulative_df.select("_cost_total").first() or [1])[0]
    num_tasks = max(
        files_df.sparkSession.sparkContext.defaultParallelism, total // _TASK_BYTES
    )
    partition_id = floor((col("_cost_so_far") - col("_cost")) / total * num_tasks).cast(
        "int"
    )
    return cumulative_df.repartitionById(num_tasks, partition_id).select(
        files_df.columns
    )


def prepare_lookup_table(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Prepare a derived table for a join with a much larger table whose join keys may be skewed.

    The table is materialized once and its size is measured in the same pass. Up to ``limit_bytes``
    it is broadcast, which avoids shuffling the large side. Above that, a sort-merge join shuffles
    both sides. Since neither then comes directly from an aggregation, adaptive query execution can
    split the skewed partitions.
    """
    observation = Observation()
    row_bytes = "octet_length(to_json(struct(*)))"
    lookup_df = materialize(
        df.observe(observation, expr(f"coalesce(sum({row_bytes}), 0) AS bytes"))
    )
    return lookup_df.hint(
        "broadcast" if observation.get["bytes"] <= limit_bytes else "merge"
    )
