"""Tests for benchmark contamination detection, checked against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from millrace.llm import queries
from millrace.llm.corpus import BENCHMARK, DOCUMENTS
from millrace.llm.decontamination import find_contamination
from millrace.sources.tables import local_table
from tests.llm.corpora import (
    corpus,
    in_order,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for _, text in rows:
        words = split(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield len(words), len(hit_positions), sorted(matched_ids - {None}), bool(
            hit_positions
        )


def run_decontamination(spark, rows, items, **settings):
    benchmark_df = local_table(spark, items, BENCHMARK.schema)
    actual = in_order(
        find_contamination(corpus(spark, rows), benchmark_df, **settings), rows
    )
    return [(row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in actual]


@pytest.mark.parametrize("settings", [{}, {"max_sieve_bits": 64}, {"window": 4}])
def test_finds_all_shared_ngrams_regardless_of_prefilter_size(spark, settings):
    rng = random.Random(1)
    items = [
        (n, generate_text(n, size, 30))
        for n, size in enumerate([1, 2, 3, 5, 9, 10, 11, 40, 40])
    ]
    items += [
        (20, "la " * 25),
        (21, None),
        (22, "?!"),
        (None, "no id at all"),
        (7, "same id"),
    ]
    items += [items[7], (30, items[8][1])]
    rows = edge_case_rows() + [
        (1, "La, la. " * 9),
        (2, "la " * 9),
        (3, "It has NO-id, at all!"),
    ]
    for doc_id in range(10, 130):
        words = (rng.choice(items)[1] or "").split()
        start = rng.randrange(len(words) + 1) // 2
        passage = "_ ".join(words[start : start + rng.randrange(8, 14)])
        prefix = generate_text(doc_id, doc_id % 3 * 9, 30)
        suffix = "end" * (doc_id % 2)
        rows.append((doc_id, f"{prefix} {passage} {suffix}"))
    expected = list(brute_force(rows, items, settings.get("window", 10)))
    assert run_decontamination(spark, rows, items, **settings) == expected
    assert 20 < sum(contaminated for *_, contaminated in expected) < len(rows) - 10


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert run_decontamination(spark, [(1, "a b")], []) == [(2, 0, [], False)]
    assert run_decontamination(spark, [], [(1, "a b")]) == []


def test_benchmark_overlap_report_matches_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, DOCUMENTS, "doc_id", "text")
    overlaps = brute_force(
        rows, read_stored_rows(data_dir, BENCHMARK, "item_id", "text")
    )
    expected = []
    for (doc_id, _), (n_words, n_hit, item_ids, contaminated) in zip(rows, overlaps):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, contaminated))
    assert_rows(queries.benchmark_overlap(spark, data_dir), expected)
