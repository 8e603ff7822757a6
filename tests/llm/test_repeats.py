"""Tests for BWT merging and repeated substring removal, checked against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import bwt, queries
from millrace.llm.arrays import as_bytes
from millrace.llm.corpus import DOCUMENTS
from millrace.llm.repeats import remove_repeats
from tests.llm.corpora import (
    corpus,
    in_order,
    edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_rows

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00\x00a\xff"), max_size=40).map(bytes)
SHARDS = st.lists(
    st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4
)


@given(SHARDS, st.integers(1, 50))
@settings(deadline=None)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in [*shards, shards[0]]:
        last_column, starts = bwt.transform(
            bwt.to_terminated_symbols(*as_bytes(pa.array(strings)))
        )
        shard_suffixes = [text[i:] for text in strings for i in range(len(text) + 1)]
        transforms.append(last_column)
        suffixes += [shard_suffixes[start][:depth] for start in starts]
    merged = bwt.merge(transforms, depth)
    ordered = [suffixes[row] for row in merged.rows]
    assert ordered == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *ordered], ordered)
    ]
    assert merged.common_prefixes.tolist() == expected_lcp


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]

    def hash_windows(data):
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    counts = Counter(
        window_hash for data in texts for window_hash in hash_windows(data)
    )
    for data in texts:
        repeat_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        yield [run.span() for run in re.finditer(b"\1+", repeat_mask)], kept_bytes


def run_repeat_removal(spark, rows, **options):
    actual = in_order(remove_repeats(corpus(spark, rows), **options), rows)
    return [(list(map(tuple, row.repeats)), row.kept_bytes) for row in actual]


def test_removes_only_repeats_of_at_least_minimum_length(spark):
    a, b, c, d = (generate_text(seed, 200, 10**6).replace("é", "") for seed in "abcd")
    texts = [
        f"<{a[:400]}>",
        f"[{a[:400]}]",
        f"<{b[:399]}>",
        f"[{b[:399]}]",
        f"{c}|{c[50:500]}",
    ]
    texts += [
        d[:250],
        d[250:500],
        d[:500],
        "q" * 400,
        "r" * 401,
        "st" * 201,
        "short",
        "short",
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    actual = run_repeat_removal(spark, rows)
    assert actual == list(brute_force_remove_repeats(rows, 400))
    assert [spans for spans, _ in actual[:4]] == [[(1, 401)], [(1, 401)], [], []]


@pytest.mark.parametrize("length, group_bytes", [(3, 10**5), (30, 10**5), (60, 300)])
def test_splitting_skewed_anchor_groups_preserves_results(spark, length, group_bytes):
    rng = random.Random(length)
    passage = generate_text("shared", 25)

    def make_noise():
        return "".join(rng.choices("ab", k=rng.randrange(70)))

    rows = [
        (n, make_noise() + passage[rng.randrange(40) :] + make_noise())
        for n in range(150)
    ]
    rows += [(n, make_noise() * 3) for n in range(50)]
    actual = run_repeat_removal(spark, rows, length=length, group_bytes=group_bytes)
    assert actual == list(brute_force_remove_repeats(rows, length))


def test_empty_corpus_returns_no_rows(spark):
    assert run_repeat_removal(spark, []) == []


def test_repeated_bytes_report_matches_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, DOCUMENTS, "doc_id", "text")
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        rows, brute_force_remove_repeats(rows, 400)
    ):
        n_bytes = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert_rows(queries.repeated_bytes(spark, data_dir), expected)
