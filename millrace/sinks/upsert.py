"""A merge-on-read Parquet table that supports upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace import storage
from millrace.operators.ordering import latest_per_key
from millrace.sources.tables import local_table

_MERGE_NO = "merge_no"


@dataclass(frozen=True)
class UpsertTable:
    """A table at ``path`` with the given ``schema`` that exposes the latest row per ``key``.

    The latest row is the one with the highest ``version`` columns, with ties going to the most
    recent merge. Without version columns, keys must be unique within each merge.

    A merge appends only the changed rows to the current table version, so its cost scales with the
    batch size rather than the table size. Once that version has ``fold_every`` parts, the next
    merge compacts the table into a new version, which bounds read amplification.
    """

    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str] = ()
    fold_every: int = 50

    def merge(self, changes_df: DataFrame, load_id: str) -> None:
        """Upsert the rows atomically. Retrying the most recent ``load_id`` is a no-op."""
        spark = changes_df.sparkSession
        version_dir = storage.current_version(spark, self.path)
        parts = storage.list_names(spark, version_dir)
        if any(part.partition("-")[2] == load_id for part in parts):
            return
        df = changes_df.withColumn(_MERGE_NO, lit(len(parts)))
        if len(parts) >= self.fold_every:
            compacted_df = self._newest(
                df.unionByName(self._scan(spark, version_dir, parts))
            )
            df, parts = compacted_df.withColumn(_MERGE_NO, lit(0)), []
        elif self.version:
            df = self._newest(df)
        name = f"{len(parts):06d}-{load_id}"
        if parts:
            storage.publish_once(spark, version_dir, name, df.write.parquet)
        else:
            storage.publish_version(
                spark, self.path, lambda dst: df.write.parquet(f"{dst}/{name}")
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a snapshot of the table as of the latest merge."""
        version_dir = storage.current_version(spark, self.path)
        parts = storage.list_names(spark, version_dir)
        if not parts:
            return local_table(spark, [], self.schema)
        df = self._scan(spark, version_dir, parts)
        return (df if len(parts) == 1 else self._newest(df)).drop(_MERGE_NO)

    def _scan(
        self, spark: SparkSession, version_dir: str, parts: list[str]
    ) -> DataFrame:
        reader = spark.read.schema(f"{self.schema}, {_MERGE_NO} int")
        return reader.parquet(*(f"{version_dir}/{part}" for part in parts))

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, [*self.version, _MERGE_NO])
