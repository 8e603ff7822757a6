"""Tests for top-k vector search, checked against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.corpus import EMBEDDINGS
from millrace.llm.vector_search import BlockIndex, top_k
from millrace.sources.tables import local_table
from tests.llm.corpora import read_stored_rows
from tests.support import assert_rows, assert_scalable_plan, store

SCHEMA = "vec_id bigint, vector array<bigint>, score string, shard string"


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        scored = [
            (
                -sum(a * b for a, b in zip(query, vector)),
                vec_id is None,
                vec_id or 0,
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (neg_score, *_, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "k, sizes", [(10, {}), (3, {"shard_rows": 40, "batch_queries": 7})]
)
def test_top_k_handles_ties_and_edge_case_vectors_across_shards_and_batches(
    spark, k, sizes
):
    rng = random.Random(0)
    valid_rows = [(n, [rng.randrange(-2, 3) for _ in range(3)]) for n in range(-5, 200)]
    valid_rows += [
        (300, []),
        (301, [9]),
        (302, [1, 1, 1, 7]),
        (None, [2, 2, 2]),
        (303, [2**30, -3]),
    ]
    invalid_rows = [(400, None), (401, [5, None, 5]), (402, [2**40])]
    query_rows = valid_rows[::9] + valid_rows[-5:] + [(4, [-1, -1, -1])]
    candidates = valid_rows + [(500, [2, -2, 2])] * 30
    result_df = top_k(
        local_table(spark, query_rows + query_rows[:2] + invalid_rows, SCHEMA),
        local_table(spark, candidates + invalid_rows, SCHEMA),
        k,
        block_rows=4,
        **sizes,
    )
    distinct_queries = {(vec_id, tuple(vector)) for vec_id, vector in query_rows}
    assert_rows(result_df, brute_force_top_k(distinct_queries, candidates, k))


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-500, 500, (50, 16)), 64, 0) + rng.integers(
        -9, 9, (3200, 16)
    )
    index = BlockIndex(np.arange(3200), vectors)
    _, _, scores = index.search(np.full(32, -1), vectors[::100], 10)
    assert (
        scores.reshape(32, 10) == -np.sort(-vectors[::100] @ vectors.T)[:, :10]
    ).all()
    assert index.blocks_scored < 0.05 * 32 * 100


def test_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (2, [math.nan, 1.0]),
        (100, [math.inf, 0.0]),
    ]
    store(tmp_path, EMBEDDINGS, [*rows, (3, None), (4, [None, 1.0]), (5, [3e38, 0.0])])
    assert_rows(queries.nearest_vectors(spark, str(tmp_path)), [(0, 1, 1, 511 * 1024)])
    assert (
        queries.nearest_vectors(spark, store(tmp_path, EMBEDDINGS, [])).collect() == []
    )


def test_nearest_vectors_report_matches_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, EMBEDDINGS, "vec_id", "embedding")
    rows = [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows]
    result_df = queries.nearest_vectors(spark, data_dir)
    assert_rows(
        result_df,
        brute_force_top_k([row for row in rows if row[0] % 100 == 0], rows, 10),
    )
    assert_scalable_plan(result_df)
