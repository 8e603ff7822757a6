"""Detect benchmark contamination in a corpus using winnowing fingerprints.

For each window of words, both sides keep only the n-gram with the smallest hash. The selection
depends only on the window, so a window shared by a document and a benchmark item produces the same
fingerprint at the same offset on both sides. The two sides are joined on fingerprint, and each
match is extended left and right by comparing the actual words, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    sort_array,
    struct,
    zip_with,
)

from millrace.llm.arrays import (
    sizes_to_offsets,
    rebatch_by_size,
    hash_ngrams,
    hash_strings,
    is_run_start,
    concat_ranges,
    split_words,
    winnow,
)
from millrace.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    annotate,
    select_keyed_texts,
    text_or_empty,
)
from millrace.llm.spans import total_length, complement_spans
from millrace.scratch import Workspace

WINDOW_WORDS = 10
MAX_BLOOM_FILTER_BITS = 1 << 27

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BLOOM_BITS_PER_FINGERPRINT = 1024
# ``leading`` holds the words before the fingerprinted n-gram, nearest first. ``trailing`` holds the
# n-gram and the words after it. Both extend as far as any window containing the n-gram.
_FINGERPRINT_SCHEMA = "fingerprint bigint, span int, position int, leading array<binary>, trailing array<binary>"


class _TokenizedTexts:
    """A batch of texts, tokenized and hashed for winnowing."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.sizes = split_words(texts, _SEPARATORS)
        self._words = words.cast(pa.binary())
        self._hashes = hash_strings(words)
        self._bounds = sizes_to_offsets(self.sizes)

    def fingerprints(
        self,
        span: int,
        text_mask: np.ndarray | bool = True,
        sieve: np.ndarray | None = None,
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Return row indices and fingerprints for ``span``-word windows in the selected texts."""
        ngram_size = (span + 1) // 2
        hashes = hash_ngrams(self._hashes, ngram_size)
        window_starts = concat_ranges(
            self._bounds[:-1], np.maximum(self.sizes - span + 1, 0) * text_mask
        )
        selected = winnow(hashes, span - ngram_size + 1)[window_starts]
        selected = selected[is_run_start(selected)]
        if sieve is not None:
            bit_idx = hashes[selected] & np.uint64(64 * len(sieve) - 1)
            selected = selected[(sieve[bit_idx >> 6] >> (bit_idx & 63)) & 1 == 1]
        row_idx = np.searchsorted(self._bounds, selected, "right") - 1
        position = selected - self._bounds[row_idx]
        n_leading = np.minimum(position, span - ngram_size)
        n_trailing = np.minimum(self.sizes[row_idx] - position, span)
        columns = {
            "fingerprint": hashes[selected].view(np.int64),
            "span": np.full(len(selected), span, np.int32),
            "position": position.astype(np.int32),
            "leading": self._lists(-concat_ranges(1 - selected, n_leading), n_leading),
            "trailing": self._lists(concat_ranges(selected, n_trailing), n_trailing),
        }
        return row_idx, pa.record_batch(columns).to_struct_array()

    def _lists(self, word_idx: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), self._words.take(word_idx)
        )


def _fingerprint_items(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        texts = _TokenizedTexts(batch["text"])
        spans = np.minimum(texts.sizes, window)
        for span in np.unique(spans[spans > 0]).tolist():
            row_idx, fingerprints = texts.fingerprints(span, spans == span)
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_idx), "mark": fingerprints}
            )


def _fingerprint_documents(
    batches: Iterable[pa.RecordBatch], spans: Sequence[int], sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        texts = _TokenizedTexts(batch["text"])
        rows_by_span, fingerprints = zip(
            *(texts.fingerprints(span, sieve=sieve.value) for span in spans)
        )
        row_idx = np.concatenate(rows_by_span)
        sorted_by_row = pa.concat_arrays(fingerprints).take(np.argsort(row_idx))
        doc_fingerprints = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(row_idx, minlength=len(batch))), sorted_by_row
        )
        key = {name: batch[name] for name in KEY}
        yield pa.record_batch(
            {**key, "n_words": texts.sizes.astype(np.int32), "marks": doc_fingerprints}
        )


def _build_bloom_filter(
    item_fingerprints: DataFrame, n_fingerprints: int, max_bits: int
) -> np.ndarray:
    """Set one bit per benchmark fingerprint. A fuller filter passes more rows to the join."""
    target_bits = max(64, min(max_bits, n_fingerprints * _BLOOM_BITS_PER_FINGERPRINT))
    n_bits = 1 << target_bits.bit_length() - 1
    bitmasks = (
        item_fingerprints.groupBy(
            expr(f"shiftright(fingerprint & {n_bits - 1}, 6) AS place")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _count_matching_words(column: str) -> Column:
    matches = zip_with(f"doc.{column}", f"item.{column}", lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _find_shared_passages(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    candidates = doc_fingerprints.alias("doc").join(
        item_fingerprints.alias("item"), ["fingerprint", "span"]
    )
    passage = struct(
        (col("position") - _count_matching_words("leading")).alias("start"),
        (col("position") + _count_matching_words("trailing")).alias("end"),
    )
    extended = candidates.select(*KEY, "item_id", "span", passage.alias("passage"))
    return extended.filter(col("passage.end") - col("passage.start") >= col("span"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_sieve_bits: int = MAX_BLOOM_FILTER_BITS,
) -> DataFrame:
    """Find every run of ``window`` words a document shares with a benchmark ``(item_id, text)``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An item
    shorter than ``window`` is treated as one window, and an item with no words is ignored. Adds
    ``n_words``, ``n_hit`` (the number of words in any shared window), ``item_ids`` (sorted and
    distinct; items with a null id count toward ``n_hit`` but are not listed) and ``contaminated``.
    Null texts have no words, texts are never truncated, and duplicate rows get identical results.

    Only a Bloom filter of at most ``max_sieve_bits`` is broadcast. It keeps most of the corpus out
    of the shuffle without affecting the result, so the benchmark can be any size.
    """
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    with Workspace(spark) as workspace:
        item_fingerprints = workspace.store(
            benchmark.select("item_id", text_or_empty().alias("text"))
            .mapInArrow(
                partial(_fingerprint_items, window=window),
                f"item_id {id_type}, mark struct<{_FINGERPRINT_SCHEMA}>",
            )
            .select("item_id", "mark.*")
            .drop("position")
            .distinct()
        )
        n_fingerprints, spans = item_fingerprints.agg(
            count("*"), collect_set("span")
        ).first()
        bloom_filter = spark.sparkContext.broadcast(
            _build_bloom_filter(item_fingerprints, n_fingerprints, max_sieve_bits)
        )
        doc_fingerprints = workspace.store(
            select_keyed_texts(docs).mapInArrow(
                partial(
                    _fingerprint_documents, spans=spans or [window], sieve=bloom_filter
                ),
                f"{KEY_SCHEMA}, n_words int, marks array<struct<{_FINGERPRINT_SCHEMA}>>",
            )
        )
        matches = (
            _find_shared_passages(
                doc_fingerprints.select(*KEY, inline("marks")), item_fingerprints
            )
            .groupBy(*KEY)
            .agg(
                collect_set("passage").alias("passages"),
                collect_set("item_id").alias("ids"),
            )
        )
        n_clean = total_length(complement_spans(col("passages"), col("n_words")))
        word_counts = doc_fingerprints.groupBy(*KEY).agg(
            F.max("n_words").alias("n_words")
        )
        results = workspace.keep(
            word_counts.join(matches, list(KEY), "left").select(
                *KEY, "n_words", (col("n_words") - n_clean).alias("n_hit"), "ids"
            )
        )
    return annotate(
        docs,
        results,
        lambda result: {
            "n_words": result["n_words"].cast("bigint"),
            "n_hit": result["n_hit"].cast("bigint"),
            "item_ids": sort_array(coalesce(result["ids"], array())),
            "contaminated": result["n_hit"] > 0,
        },
    )
