"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are sorted by id and split into blocks. Each dimension maps to two terms, its positive and
negative parts, and each block stores the maximum weight per term. These maxima give an upper bound
on a query's score in the block. A query visits blocks in descending order of upper bound, scores
each using the forward index, and stops when the next bound is below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from millrace.llm.arrays import sizes_to_group_ids, concat_ranges
from millrace.llm.corpus import rank_to_id, id_to_rank

BLOCK_ROWS = 32
SHARD_ROWS = 16_384
BATCH_QUERIES = 1_024

# Inner products cannot overflow a bigint while both squared norms are below this limit.
_MAX_SQUARED_LENGTH = 2.0**62
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if that is not a finite bigint."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


class BlockIndex:
    """A block-max index over the vectors of one shard, sorted by id."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS
    ) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        # Pad the last block by repeating its last row, which leaves its maxima unchanged.
        self._rows = np.arange(len(ids) + -len(ids) % block_rows).reshape(
            -1, block_rows
        )
        self._forward = vectors[order.take(self._rows, mode="clip")]
        self._maxima = np.hstack([self._forward.max(1), -self._forward.min(1)]).astype(
            float
        )
        self.blocks_scored = 0

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]).astype(
            float
        )
        tolerance = 1e-12 * (weights @ np.abs(self._maxima).max(0))
        return weights @ self._maxima.T + tolerance[:, None]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector ids and scores of the top ``k`` matches per query."""
        upper_bounds = self._bounds(queries)
        scores = np.full((len(queries), k), _NO_SCORE)
        rows = np.zeros((len(queries), k), np.int64)
        active_queries = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            # A block whose bound equals the k-th score may still win the tie with a smaller id.
            can_improve = (
                upper_bounds[active_queries, blocks[active_queries]]
                >= scores[active_queries, -1]
            )
            active_queries = active_queries[can_improve]
            if not len(active_queries):
                break
            active_blocks = blocks[active_queries]
            new_rows = self._rows[active_blocks]
            new_scores = np.einsum(
                "qrd,qd->qr", self._forward[active_blocks], queries[active_queries]
            )
            is_self_match = (
                self.ids.take(new_rows, mode="clip") == query_ids[active_queries, None]
            )
            new_scores[is_self_match | (new_rows >= len(self.ids))] = _NO_SCORE
            self.blocks_scored += len(active_blocks)

            needs_merge = new_scores.max(1) >= scores[active_queries, -1]
            query_indices = active_queries[needs_merge]
            merged_scores = np.hstack([scores[query_indices], new_scores[needs_merge]])
            merged_rows = np.hstack([rows[query_indices], new_rows[needs_merge]])
            top_indices = np.lexsort((merged_rows, -merged_scores))[:, :k]
            scores[query_indices] = np.take_along_axis(merged_scores, top_indices, 1)
            rows[query_indices] = np.take_along_axis(merged_rows, top_indices, 1)
        is_match = scores > _NO_SCORE
        return np.nonzero(is_match)[0], self.ids[rows[is_match]], scores[is_match]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[sizes_to_group_ids(sizes), concat_ranges(0, sizes)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, block_rows: int
) -> pa.Table:
    query_indices = ids = scores = np.empty(0, np.int64)
    if len(queries) and len(shard):
        query_matrix = _matrix(queries["vector"])
        shard_matrix = _matrix(shard["vector"])
        n_dims = min(query_matrix.shape[1], shard_matrix.shape[1])
        index = BlockIndex(shard["id"].to_numpy(), shard_matrix[:, :n_dims], block_rows)
        query_indices, ids, scores = index.search(
            queries["id"].to_numpy(), query_matrix[:, :n_dims], k
        )
    query_keys = queries.select(["id", "tag"]).take(query_indices)
    return pa.table(
        {
            "asker": query_keys["id"],
            "tag": query_keys["tag"],
            "id": ids,
            "score": scores,
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<bigint>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = vectors.filter(squared_norm < _MAX_SQUARED_LENGTH)
    return valid_vectors.select(
        id_to_rank("vec_id").alias("id"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_rows: int = BLOCK_ROWS,
    shard_rows: int = SHARD_ROWS,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending id,
    nulls last, and a query never matches its own id. A vector is excluded if it is null, contains
    a null, or has a norm large enough (2^31) to overflow its scores. Shorter vectors are
    zero-padded. Duplicate candidates count as separate matches, while queries are deduplicated.

    Each task searches one shard of about ``shard_rows`` for one batch of about ``batch_queries``,
    so neither input has to fit in memory, and a task emits at most ``k`` rows per query.
    """
    queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("tag", xxhash64("id", "vector"))
    )
    # At most k duplicates of a row can appear in a query's results, so the rest can be dropped.
    duplicate_rank = row_number().over(Window.partitionBy("id", "vector").orderBy("id"))
    candidates = _filter_valid_vectors(candidates)
    n_batches = math.ceil(queries.count() / batch_queries) or 1
    n_shards = math.ceil(candidates.count() / shard_rows) or 1

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucket = pmod(xxhash64("id", "vector"), lit(n_buckets)).cast("int")
        replica = explode(sequence(lit(0), lit(n_replicas - 1)))
        return (
            df.withColumn(bucket_col, bucket)
            .withColumn(replica_col, replica)
            .groupBy("batch", "shard")
        )

    batches = partition_and_replicate(queries, "batch", n_batches, "shard", n_shards)
    capped_candidates = candidates.withColumn("copy_no", duplicate_rank).filter(
        col("copy_no") <= k
    )
    shards = partition_and_replicate(
        capped_candidates.drop("copy_no"), "shard", n_shards, "batch", n_batches
    )
    matches = batches.cogroup(shards).applyInArrow(
        lambda batch, shard: _search_shard(batch, shard, k, block_rows),
        "asker bigint, tag bigint, id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("asker", "tag").orderBy(desc("score"), "id")
    )
    return matches.select(
        rank_to_id("asker").alias("query_id"),
        rank.alias("rank"),
        rank_to_id("id").alias("vec_id"),
        "score",
    ).filter(col("rank") <= k)
