"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from millrace.llm import queries
from millrace.llm.components import connected_components
from millrace.llm.corpus import DOCUMENTS
from millrace.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from millrace.llm.pigeonhole import Similarity
from millrace.scratch import Workspace
from millrace.sources.tables import local_table
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    in_order,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows


def brute_force_components(rows, size=5, percent=80):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - size + 1, bool(words)))
        shingle_sets.append(
            {b" ".join(words[start : start + size]) for start in starts}
        )
    groups = [{idx} for idx in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    component_ids = (
        min({rows[idx][0] for idx in group} - {None}, default=None) for group in groups
    )
    return list(zip(map(len, shingle_sets), component_ids))


def run_near_duplicate_grouping(spark, rows, **options):
    actual = in_order(group_near_duplicates(corpus(spark, rows), **options), rows)
    return [(row.n_shingles, row.component_id) for row in actual]


@pytest.mark.parametrize("size, percent", [(5, 80), (1, 80), (2, 50), (3, 100)])
def test_finds_all_matches_near_threshold_and_across_bands(spark, size, percent):
    rng, texts = random.Random(size), []
    for pair_id in range(250):
        length = rng.randrange(1, rng.choice((12, 60, 200)))
        text = generate_text(pair_id, length, 3000) + generate_text("footer", 12) * (
            pair_id % 4 == 0
        )
        n_edits = rng.randrange(2 + length * (100 - percent) // (45 * size))
        texts += [text, apply_random_edits(rng, text, n_edits)]
    rows = (
        list(zip(rng.sample(range(len(texts)), len(texts)), texts)) + edge_case_rows()
    )
    expected = brute_force_components(rows, size, percent)
    actual = run_near_duplicate_grouping(
        spark, rows, similarity=Similarity(size, percent), block_bytes=20_000
    )
    assert actual == expected
    assert 270 < len({component_id for _, component_id in expected}) < 480


def test_groups_large_clusters_transitive_matches_and_pairs_at_threshold(spark):
    rng = random.Random(0)
    original = generate_text("crowd", 90, 10**6)
    long_text = generate_text("chain", 400, 10**6)
    texts = [apply_random_edits(rng, original, rng.randrange(8)) for _ in range(150)]
    texts += [
        " ".join(long_text.split()[start : start + 60]) for start in range(0, 300, 5)
    ]
    texts += [
        "a b c d e f g h i",
        "A  b c d e\nf g h",
        "k l m n o p q r",
        "k l m n o p q",
    ]
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), texts))
    actual = run_near_duplicate_grouping(spark, rows)
    assert actual == brute_force_components(rows)
    assert actual[-4][1] == actual[-3][1] and actual[-2][1] != actual[-1][1]


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    a = generate_text("a", 80)
    b = generate_text("b", 80)
    rows = [
        (5, a),
        (3, a + " more"),
        (None, a),
        (3, b),
        (3, b),
        (8, None),
        (9, ""),
        (None, "x"),
    ]
    docs_df = corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row["at"] for row in deduped_df.collect()) == [1, 3, 5, 6, 7]


def test_connected_components_on_long_path_with_shuffled_node_ids(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [*zip(path, path[1:]), (900, 901), (901, 900), (950, 950)]
    with Workspace(spark) as workspace:
        roots_df = connected_components(
            workspace, local_table(spark, edges, "a bigint, b bigint")
        )
        assert_rows(roots_df, [*((node, 0) for node in range(1, 300)), (901, 900)])


def test_empty_corpus_returns_no_rows(spark):
    assert run_near_duplicate_grouping(spark, []) == []


def test_near_duplicate_groups_report_matches_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, DOCUMENTS, "doc_id", "text")
    expected = [
        (row[0], *result) for row, result in zip(rows, brute_force_components(rows))
    ]
    assert_rows(queries.near_duplicate_groups(spark, data_dir), expected)
