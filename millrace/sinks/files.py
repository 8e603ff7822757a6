"""Writers for delimited, JSON, text and Parquet files.

Writers never overwrite a directory. To replace existing output, pass a writer to
``storage.publish_version``.
"""

from __future__ import annotations

import re
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import struct

from millrace import storage
from millrace.functions.json_values import json_encode
from millrace.operators.positional import key_by
from millrace.sources.delimited import SEMICOLON, Dialect

LOAD_ID = "load_id"

Compression = Literal["gzip", "none"]

# Limit the file size: compressed files and files with multiline values are not splittable, so each
# is read by a single task.
_ROWS_PER_FILE = 1_000_000


def _text_writer(df: DataFrame, compression: Compression) -> DataFrameWriter:
    writer = df.write.options(compression=compression, maxRecordsPerFile=_ROWS_PER_FILE)
    return writer.option("zlib.compress.level", "BEST_SPEED")


def write_delimited(
    df: DataFrame,
    path: str,
    dialect: Dialect = SEMICOLON,
    compression: Compression = "none",
) -> None:
    """Write delimited files, each with a header."""
    empty_value = '""' if dialect.keep_empty else ""
    writer = _text_writer(df, compression).options(**dialect.options)
    writer.csv(path, header=True, emptyValue=empty_value)


def write_json(df: DataFrame, path: str, compression: Compression = "gzip") -> None:
    """Write one JSON object per line, including null fields.

    Output is compressed by default because every line repeats all field names.
    """
    _text_writer(df, compression).json(path, ignoreNullFields=False)


def write_keyed_text(df: DataFrame, key: str, path: str) -> None:
    """Write each row as the line ``{"key": ..., "record": {...}}``."""
    key_by(df, key).select(json_encode(struct("key", "record"))).write.text(path)


def write_load(df: DataFrame, folder: str, load_id: str | None = None) -> str:
    """Append rows to a Parquet dataset partitioned by load ID and return the partition path.

    The write is atomic and idempotent: an existing partition is not rewritten. A new ID is
    generated if ``load_id`` is omitted.
    """
    if load_id and not re.fullmatch(r"[\w.-]+", load_id):
        raise ValueError(
            f"a load id is made of letters, digits, '_', '.' and '-': {load_id!r}"
        )
    partition_name = f"{LOAD_ID}={load_id or storage.new_load_id()}"
    return storage.publish_once(
        df.sparkSession, folder, partition_name, df.write.parquet
    )
