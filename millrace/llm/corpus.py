"""Corpus table definitions and helpers for joining results back to documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    nullif,
    octet_length,
    struct,
    xxhash64,
)

from millrace.functions.sql_text import identifier
from millrace.sources.tables import StoredTable

DOCUMENTS = StoredTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = StoredTable("benchmark", "item_id bigint, text string")
LABELS = StoredTable("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = StoredTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)

LABEL_FOLDS = 4

# Composite key that identifies a document even when ids are null or duplicated. It also serves as
# the sort key. Rows with the same id and text share a key.
KEY = ("doc_rank", "doc_tag")
KEY_SCHEMA = "doc_rank bigint, doc_tag bigint"
NULL_ID_RANK = 2**63 - 1


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the one fold of ``n_folds`` excluded from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the fold held out for classifier evaluation."""
    return LABELS.read(spark, data_dir).filter(~held_out(LABEL_FOLDS))


def id_to_rank(id_column: str) -> Column:
    """Convert an id to a non-null bigint rank that sorts null ids last."""
    return coalesce(col(id_column).cast("bigint"), lit(NULL_ID_RANK))


def rank_to_id(rank: Column | str) -> Column:
    """Convert a rank produced by ``id_to_rank`` back to its id."""
    return nullif(rank, lit(NULL_ID_RANK))


def key_columns() -> list[Column]:
    """Return the column expressions that compute each document's ``KEY``."""
    content_hash = xxhash64("text", col("doc_id").isNull())
    return [id_to_rank("doc_id").alias(KEY[0]), content_hash.alias(KEY[1])]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``KEY`` columns and the full text of each row."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def count_blocks(texts: DataFrame, block_bytes: int) -> int:
    """Return the number of ``block_bytes`` blocks needed for the ``text`` column, at least one."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0]
    return math.ceil((total_bytes or 1) / block_bytes)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def packed(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a ``row`` struct so operators cannot overwrite them."""
    row = struct(*map(identifier, docs.drop("text").columns))
    return docs.select("doc_id", "text", row.alias("row"))


def restore_columns(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the original ``columns`` of a packed corpus, keeping the current ``text``."""
    return docs.select("row.*", "text").select(*map(identifier, columns))


def annotate(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to ``docs`` by left joining ``results``, which has at most one row per ``KEY``.

    ``build_columns`` receives the matching row of ``results`` as a struct (null if unmatched) and
    returns the columns to add. Column names shared by ``docs`` and ``results`` cause no ambiguity.
    """
    join_keys = [unique_column_name(docs, name) for name in KEY]
    result_col = unique_column_name(docs, "found")
    result_struct = struct(*(name for name in results.columns if name not in KEY))
    keyed_docs = docs.withColumns(dict(zip(join_keys, key_columns())))
    joined = keyed_docs.join(
        results.select(*KEY, result_struct).toDF(*join_keys, result_col),
        join_keys,
        "left",
    )
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        *join_keys, result_col
    )
