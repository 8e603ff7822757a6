"""Storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace import storage
from millrace.session import is_single_process, temporary_settings

_STEP_SETTINGS = {
    # Delete a query's shuffle files as soon as it finishes instead of deferring cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep the Arrow batches sent to Python small, since their buffers are allocated off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-process session without that setting gets a temporary folder. On a cluster such a
    folder would differ from machine to machine, so there the setting is required.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that lasts for the application's lifetime."""
    return storage.TemporaryFolder(spark, get_shared_folder(spark), "millrace").path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Manage the intermediate tables of a multi-step computation on shared storage.

    Materialized steps survive executor loss. A step's shuffle files are deleted once it is written,
    and tables can be discarded when no longer needed, keeping disk usage close to that of one step.
    When used as a context manager, the workspace deletes all of its tables on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = storage.TemporaryFolder(
            spark, get_shared_folder(spark), "millrace"
        )
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df`` as a table in this workspace and return that table."""
        path = f"{self._folder.path}/{len(self._tables)}"
        self._tables.append(self._write(df, path, partition_by))
        return self._tables[-1]

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a result like ``store``, but retain it for the application's lifetime."""
        return self._write(df, f"{create_scratch_folder(self._spark)}/rows", ())

    def discard(self, *tables: DataFrame, **partition_spec: str) -> None:
        """Delete tables returned by ``store``, or only the specified partition of each."""
        partition_path = "".join(
            f"/{column}={value}" for column, value in partition_spec.items()
        )
        for table in tables:
            self._folder.remove(f"{self._tables.index(table)}{partition_path}")

    def _write(
        self, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> DataFrame:
        with temporary_settings(self._spark, _STEP_SETTINGS):
            df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of ``df`` on the executors and discard the output."""
    df.write.format("noop").mode("append").save()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly. Otherwise, concurrent jobs would each compute the same rows on
    different executors.
    """
    df.persist()
    try:
        force_evaluation(df.select())
        yield df
    finally:
        df.unpersist()
