"""Encode texts to SentencePiece token ids and decode them back.

Encoding runs within each partition, without a shuffle. Each task splits a chunk of texts into
words with their leading spaces, segments the distinct uncached words with ``pieces.Segmenter``,
and uses Arrow to concatenate the words' token ids for each text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from millrace.llm.arrays import as_bytes, as_strings, sizes_to_offsets, rebatch_by_size
from millrace.llm.corpus import text_or_empty
from millrace.llm.pieces import Segmenter, Vocabulary

MODEL_FILE = "piece_bpe_32k.model"

_WORD_CACHE_BYTES = 32 << 20
_DECODE_BATCH_ROWS = 512


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the model at ``path``, defaulting to ``MODEL_FILE`` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a model file, or set TOKENIZER_DIR")
    return Vocabulary.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


class _Encoder:
    """Encodes chunks of texts, caching segmented words across chunks up to a size limit."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._segmenter = Segmenter(vocabulary)
        self._prefixes_space = vocabulary.prefixes_space
        self._cuts_lines = not any(
            "\n" in piece and piece != "\n" for piece in vocabulary.pieces
        )
        self._known = self._segment([])

    def _segment(self, words: list[str]) -> pa.Table:
        """Return a table of each ``word`` and its token ``ids``, packed as int32 bytes."""
        ids_by_word = {
            word: array("i", ids).tobytes()
            for word, ids in self._segmenter.segment(words)
        }
        schema = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
        return pa.table([list(ids_by_word), list(ids_by_word.values())], schema=schema)

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = as_bytes(texts)
        if self._prefixes_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + sizes_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        if self._cuts_lines:
            line_ends = np.flatnonzero(data == ord("\n"))
            is_boundary[line_ends] = is_boundary[line_ends + 1] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return as_strings(data, boundaries).view(pa.large_string()), np.searchsorted(
            boundaries, offsets
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, text_offsets = self._marked_words(texts)
        words = words.dictionary_encode()
        cache = (
            self._known
            if self._known.nbytes <= _WORD_CACHE_BYTES
            else self._segment([])
        )
        hits = cache.filter(pc.is_in(cache["word"], words.dictionary))
        is_miss = pc.invert(pc.is_in(words.dictionary, hits["word"]))
        misses = self._segment(words.dictionary.filter(is_miss).to_pylist())
        self._known, lookup = pa.concat_tables([cache, misses]), pa.concat_tables(
            [hits, misses]
        )
        rows = pc.index_in(words.dictionary, lookup["word"]).take(words.indices)
        data, byte_offsets = as_bytes(lookup["ids"].combine_chunks().take(rows))
        return pa.ListArray.from_arrays(
            byte_offsets[text_offsets] // 4, data.view(np.int32)
        )


def _decode(id_lists: pa.Array, token_bytes: pa.Array, prefix: bytes) -> pa.Array:
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
    empty_id = len(token_bytes) - 1
    data, byte_offsets = as_bytes(
        token_bytes.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
    )
    text_offsets = sizes_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    texts = as_strings(data, byte_offsets[text_offsets]).to_pylist()
    return pa.array(
        [t.removeprefix(prefix).decode(errors="replace") for t in texts], pa.string()
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, without BOS or EOS tokens. Null or empty text gives an empty array.

    The ids match the SentencePiece library's, except that U+2581, which the library treats as a
    space, is encoded as bytes. This makes the round trip lossless for every text.
    """

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for chunk in rebatch_by_size(
            pa.record_batch({"text": texts.fill_null("")}) for texts in batches
        ):
            yield encoder.encode(chunk["text"])

    return encode_texts(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null array gives an empty string.

    Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    prefix = b" " if vocabulary.prefixes_space else b""

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_by_id = vocabulary.spellings()
        token_bytes = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
                yield _decode(
                    id_lists.slice(start, _DECODE_BATCH_ROWS), token_bytes, prefix
                )

    return decode_ids(ids)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``token_ids`` and ``n_tokens`` columns.

    Null or empty text has no tokens. Long texts and words are never truncated, and duplicate rows
    get identical results.
    """
    with_ids = docs.withColumn("token_ids", encode(text_or_empty(), vocabulary))
    return with_ids.withColumn("n_tokens", size("token_ids").cast("bigint"))
