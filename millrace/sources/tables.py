"""Stored Parquet tables and small DataFrames built from driver-side rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class StoredTable:
    """The name and schema of a table stored as ``<name>.parquet`` in a data directory."""

    name: str
    schema: StructType | str

    def path(self, data_dir: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a report, that can be scanned without a Python worker."""
    schema = as_struct(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
