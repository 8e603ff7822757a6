"""Tests for the shared array utilities and the serialization of integers into shuffle messages."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import arrays, parcels

TEXTS = st.lists(st.text("aB é😀\n\x00", max_size=30), max_size=8)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_python_split(texts):
    words, word_counts = arrays.split_words(pa.array(["skipped", *texts]).slice(1))
    expected = [text.encode().lower().split() for text in texts]
    assert words.to_pylist() == sum(expected, [])
    assert word_counts.tolist() == list(map(len, expected))


@given(st.lists(st.text("a\x00", max_size=20), max_size=40))
@settings(deadline=None)
def test_hashes_are_equal_iff_strings_are_equal(texts):
    hashes = arrays.hash_strings(pa.array(texts, pa.string())).tolist()
    assert len(set(zip(texts, hashes))) == len(set(texts)) == len(set(hashes))


@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 9))
@settings(deadline=None)
def test_winnow_selects_rightmost_minimum_per_window(values, width):
    starts = range(len(values) - width + 1)
    expected = [
        min(range(start, start + width), key=lambda i: (values[i], -i))
        for start in starts
    ]
    assert arrays.winnow(np.array(values, np.uint64) << 32, width).tolist() == expected


@given(st.lists(TEXTS, max_size=4), st.integers(1, 200))
@settings(deadline=None)
def test_rebatch_preserves_rows_and_exceeds_limit_by_at_most_one_row(batches, limit):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    actual = [
        batch["text"].to_pylist()
        for batch in arrays.rebatch_by_size(input_batches, limit)
    ]
    assert sum(actual, []) == sum(batches, [])
    assert all(texts and len("".join(texts[:-1]).encode()) < limit for texts in actual)


@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1)), max_size=50
    )
)
@settings(deadline=None)
def test_messages_route_entries_to_receivers_in_order(entries):
    receivers, values = np.array(entries, np.int64).reshape(-1, 2).T
    messages = parcels.messages_to_table(
        parcels.build_messages("k", 7, receivers, [values, receivers])
    )
    assert sorted(messages["receiver"].to_pylist()) == sorted(set(receivers))
    for i in range(len(messages)):
        inbox = parcels.Inbox(messages.slice(i, 1))
        assert (
            inbox.read("k", 2)[0].tolist() == values[receivers == inbox.owner].tolist()
        )
        assert inbox.read("other", 3).shape == (3, 0)


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1), max_size=5), min_size=1, max_size=5
    )
)
@settings(deadline=None)
def test_inbox_reads_messages_with_mixed_integer_widths(values_by_sender):
    columns = [np.array(values, np.int64) for values in values_by_sender]
    messages = (
        parcels.build_messages("k", n, 0, [column % 70_000, column])
        for n, column in enumerate(columns)
    )
    values = sum(values_by_sender, [])
    actual = parcels.Inbox(parcels.messages_to_table(*messages)).read("k", 2)
    assert actual.tolist() == [[value % 70_000 for value in values], values]


def test_mix_hash64_matches_splitmix64_on_large_array():
    def splitmix64(value):
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    values = range(-20_000, 20_000)
    assert arrays.mix_hash64(np.array(values)).tolist() == list(map(splitmix64, values))
