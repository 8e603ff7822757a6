"""Tests for encoding (checked against SentencePiece and exhaustive search) and decoding."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.llm import queries
from millrace.llm.corpus import DOCUMENTS
from millrace.llm.pieces import Segmenter, Vocabulary
from millrace.llm.tokenization import MODEL_FILE, decode, load_vocabulary, tokenize
from millrace.sources.tables import local_table
from tests.llm.corpora import corpus, in_order, edge_case_rows, read_stored_rows
from tests.support import assert_rows, get_physical_plan

# Synthetic unigram vocabulary in which no two segmentations have the same score.
TOKEN_SCORES = {
    " ": -2.1,
    "a": -3.03,
    "b": -2.507,
    "ab": -4.2,
    "ba": -6.9,
    "aba": -6.61,
    " b": -3.3,
}


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def segmenter(vocabulary):
    return Segmenter(vocabulary)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@given(
    st.sets(st.tuples(st.integers(1, 20), st.text("aeinrst=-.é梦😀\r\n", max_size=24)))
)
@settings(deadline=None, max_examples=300)
def test_bpe_segmentation_matches_sentencepiece(segmenter, library, parts):
    for word, ids in segmenter.segment(
        " " * n_spaces + suffix for n_spaces, suffix in parts
    ):
        assert word == " " or ids == library.encode(word[1:])


@given(st.sets(st.text("ab", max_size=9).map(" ".__add__)))
@settings(deadline=None)
def test_unigram_segmentation_maximizes_score(words):
    def best_score(text):
        scores = (
            s + best_score(text[len(p) :])
            for p, s in TOKEN_SCORES.items()
            if text.startswith(p)
        )
        return max(scores) if text else 0.0

    tokens = list(TOKEN_SCORES)
    pieces = {
        piece: (tokens.index(piece), score) for piece, score in TOKEN_SCORES.items()
    }
    for word, ids in Segmenter(Vocabulary(pieces, tuple(range(256)), False)).segment(
        words
    ):
        assert "".join(tokens[i] for i in ids) == word
        assert sum(TOKEN_SCORES[tokens[i]] for i in ids) == pytest.approx(
            best_score(word)
        )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, vocabulary, library):
    rows = edge_case_rows() + list(
        enumerate([" ", "\n", "  two  spaces ", "<s> <0x41>", "a \n\n b\r\n"])
    )
    encoded_df = tokenize(corpus(spark, rows), vocabulary)
    for row in in_order(
        encoded_df.withColumn("back", decode("token_ids", vocabulary)), rows
    ):
        assert (row.back, row.n_tokens) == (row.text or "", len(row.token_ids))
        assert "▁" in row.back or row.token_ids == library.encode(row.back)
    assert tokenize(corpus(spark, []), vocabulary).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("hi"), None, -5, 10**6, 2],
        [vocabulary.byte_ids[0xFF]],
    ]
    ids_df = local_table(spark, [(ids,) for ids in id_lists], "ids array<int>")
    decoded_df = ids_df.select(decode(col("ids"), vocabulary))
    assert [text for (text,) in decoded_df.collect()] == ["", "", "hi", "�"]


def test_token_ids_report_matches_sentencepiece_without_shuffle(
    spark, data_dir, library
):
    result_df = queries.token_ids(spark, data_dir)
    rows = read_stored_rows(data_dir, DOCUMENTS, "doc_id", "text")
    expected = ((doc_id, library.encode(text)) for doc_id, text in rows)
    assert_rows(result_df, [(doc_id, len(ids), ids, True) for doc_id, ids in expected])
    assert "hashpartitioning" not in get_physical_plan(result_df)
