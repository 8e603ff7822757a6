"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

Only suffixes that share their first ``length`` bytes must be processed by the same task. Texts are
therefore split into *segments*: runs of windows of that length with the same *anchor*, the window's
n-gram with the smallest hash (its minimizer). Equal windows have equal anchors, so segments are
partitioned by anchor, and those with a unique anchor are never fetched. Each task shards its
segments, builds the Burrows-Wheeler transform of each shard and merges the transforms. An interval
of merged rows with a common prefix of ``length`` bytes is a repeated substring.

Identical segments are deduplicated and counted. If an anchor is still skewed, with too many
distinct segments, they are split again using longer anchors, up to the full window length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from millrace.llm import bwt
from millrace.llm.arrays import (
    as_bytes,
    rebatch_by_size,
    sliding_uint64,
    hash_ngrams,
    mix_hash64,
    is_run_start,
    sizes_to_group_ids,
    concat_ranges,
    winnow,
)
from millrace.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    annotate,
    select_keyed_texts,
    text_or_empty,
)
from millrace.llm.spans import merge_spans, let, complement_spans
from millrace.scratch import Workspace

REPEAT_BYTES = 400
MAX_REPEAT_BYTES = 100_000
GROUP_BYTES = 500_000

_SHARDS = 2
_MERGE_BYTES = 1 << 15
_SCAN_BYTES = 1 << 15
_SEGMENT_KEY_COLUMNS = ["anchor", "digest"]
_SPAN_SCHEMA = "anchor bigint, digest bigint, start int, `end` int"
# Anchor lengths to try in order, as percentages of the window length.
_ANCHOR_PERCENTS = (33, 96, 100)


def _hash_byte_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    hashes, covered = (
        (mix_hash64(sliding_uint64(data)[:-8]), 8)
        if size >= 8
        else (mix_hash64(data), 1)
    )
    while covered < size:
        step = min(covered, size - covered)
        count = min(4, (size - covered) // step + 1)
        hashes = hash_ngrams(hashes, count, step)
        covered = covered + (count - 1) * step
    return hashes


def _split_segments(
    batches: Iterable[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's position, its anchor, and whether the anchor recurs within it."""
    width = length - anchor_bytes + 1
    for batch in rebatch_by_size(batches, 32 * _SCAN_BYTES):
        data, offsets = as_bytes(batch["text"])
        runs = []
        for begin in range(0, len(data) - length + 1, _SCAN_BYTES):
            starts = np.clip(offsets[:-1] - begin, 0, _SCAN_BYTES)
            sizes = np.maximum(
                np.minimum(offsets[1:] - begin - length + 1, _SCAN_BYTES) - starts, 0
            )
            windows = concat_ranges(starts, sizes)
            row = sizes_to_group_ids(sizes)
            hashes = _hash_byte_ngrams(
                data[begin : begin + _SCAN_BYTES + length - 1], anchor_bytes
            )
            anchor_pos = winnow(hashes, width)[windows]
            run_starts = np.flatnonzero(is_run_start(anchor_pos))
            n_windows = np.diff(run_starts, append=len(windows))
            anchor_pos = anchor_pos[run_starts]
            runs.append(
                (
                    row[run_starts],
                    begin + windows[run_starts],
                    n_windows,
                    hashes[anchor_pos],
                    begin + anchor_pos,
                )
            )
        if runs:
            yield _runs_to_segments(
                batch, offsets, length, width, *map(np.concatenate, zip(*runs))
            )


def _runs_to_segments(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    length: int,
    width: int,
    *runs: np.ndarray,
) -> pa.RecordBatch:
    row, position, n_windows, anchor, anchor_pos = runs
    start = position - offsets[row]
    is_new_occurrence = is_run_start(anchor_pos)
    # Periodic text has a single anchor. Splitting it at intervals yields few distinct segments.
    interval = (anchor_pos - offsets[row]) // width
    is_segment_start = is_run_start(row) | is_run_start(anchor) | is_run_start(interval)
    first_runs = np.flatnonzero(is_segment_start)
    segment_ids = np.cumsum(is_segment_start) - 1
    return pa.record_batch(
        {
            **{name: batch[name].take(row[first_runs]) for name in (*KEY, "copies")},
            "start": start[first_runs].astype(np.int32),
            "size": (np.bincount(segment_ids, n_windows) + length - 1).astype(np.int32),
            "anchor": anchor[first_runs].view(np.int64),
            "recurs": np.bincount(segment_ids, is_new_occurrence) > 1,
        }
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor's rows together."""
    pending = []
    for batch in rebatch_by_size(batches, _MERGE_BYTES):
        last_group_start = np.flatnonzero(is_run_start(batch["anchor"].to_numpy()))[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        elif pending and pending[0]["anchor"][0] != batch["anchor"][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _merge_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each segment that are covered by repeated substrings."""
    for batch in _rebatch_by_anchor(batches):
        # Adjacent rows are similar. Round-robin sharding defers their long matches to the merge.
        shards = [
            np.arange(shard, len(batch), _SHARDS)
            for shard in range(len(batch))[:_SHARDS]
        ]
        symbols = [
            bwt.to_terminated_symbols(*as_bytes(batch["text"].take(rows)))
            for rows in shards
        ]
        transforms, suffixes = zip(*map(bwt.transform, symbols))
        merged = bwt.merge(transforms, depth=length, exact_from=length)

        offsets = np.cumsum([0, *map(len, symbols)])
        position = np.concatenate(list(map(np.add, suffixes, offsets)))[merged.rows]
        ends = np.flatnonzero(np.concatenate(symbols) == 0)
        starts = np.append(0, ends[:-1] + 1)
        segments = batch.take(np.concatenate(shards))

        in_interval = merged.common_prefixes == length
        is_repeat = np.zeros(len(position), np.int8)
        is_repeat[position[in_interval | np.append(in_interval[1:], False)]] = 1
        has_duplicates = segments["copies"].to_numpy() > 1
        is_repeat[
            concat_ranges(starts, (ends - starts - length + 1) * has_duplicates)
        ] = 1

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=0)).reshape(-1, 2).T
        )
        row = np.searchsorted(ends, run_starts)
        yield pa.record_batch(
            {
                **{name: segments[name].take(row) for name in _SEGMENT_KEY_COLUMNS},
                "start": (run_starts - starts[row]).astype(np.int32),
                "end": (run_ends - starts[row] + length - 1).astype(np.int32),
            }
        )


def _find_shared_segments(
    workspace: Workspace, texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Return the bytes and location of every segment whose anchor occurs more than once."""
    segments = workspace.store(
        texts.mapInArrow(
            partial(_split_segments, length=length, anchor_bytes=anchor_bytes),
            f"{KEY_SCHEMA}, copies bigint, start int, size int, anchor bigint, recurs boolean",
        )
    )
    occurrences = F.sum(col("copies") + col("recurs").cast("int")).alias("occurrences")
    shared = workspace.store(
        segments.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
    )
    slices = collect_set(struct("anchor", col("start").alias("offset"), "size")).alias(
        "cuts"
    )
    slices_by_text = segments.join(shared, "anchor", "semi").groupBy(*KEY).agg(slices)

    def extract_segments(data: Column) -> Column:
        return transform(
            "cuts",
            lambda seg: seg.withField(
                "text", substring(data, seg.offset + 1, seg.size)
            ),
        )

    segment_columns = inline(let(col("text"), extract_segments))
    exploded = texts.join(slices_by_text, list(KEY)).select(
        *KEY, "copies", segment_columns
    )
    locations = workspace.store(exploded.withColumn("digest", xxhash64("text")))
    workspace.discard(segments, shared)
    return locations


def _find_repeats(
    workspace: Workspace,
    texts: DataFrame,
    length: int,
    anchor_sizes: Sequence[int],
    group_bytes: int,
) -> DataFrame:
    """Return ``repeats`` for each ``KEY`` that has any. ``copies`` counts a text's occurrences."""
    copies = F.sum("copies").alias("copies")
    load = F.sum(F.length("text") + 1).alias("load")
    levels, unskewed = [], []
    for anchor_bytes in anchor_sizes:
        levels.append(_find_shared_segments(workspace, texts, length, anchor_bytes))
        segments = workspace.store(
            levels[-1].groupBy(*_SEGMENT_KEY_COLUMNS, "text").agg(copies)
        )
        if anchor_bytes == length:
            break
        skewed = workspace.store(
            segments.groupBy("anchor").agg(load).filter(f"load > {group_bytes}")
        )
        if skewed.isEmpty():
            break
        unskewed.append(segments.join(skewed, "anchor", "anti"))
        texts = segments.join(skewed, "anchor", "semi").toDF(*KEY, "text", "copies")

    by_anchor = reduce(DataFrame.union, unskewed, segments).repartition("anchor")
    merge = partial(_merge_segments, length=length)
    merged = workspace.store(
        by_anchor.sortWithinPartitions("anchor").mapInArrow(merge, _SPAN_SCHEMA)
    )

    span = struct(
        *((col("offset") + col(name)).alias(name) for name in ("start", "end"))
    )
    spans = merged
    for locations in reversed(levels):
        by_text = locations.join(spans, _SEGMENT_KEY_COLUMNS).groupBy(*KEY)
        repeats = by_text.agg(merge_spans(collect_list(span)).alias("repeats"))
        spans = merged.union(repeats.select(*KEY, inline("repeats")))
    return repeats


def _build_removal_columns(found: Column) -> dict[str, Column]:
    def strip_repeats(data: Column) -> Column:
        gaps = complement_spans(found["repeats"], F.length(data))
        substrings = transform(
            gaps, lambda g: substring(data, g.start + 1, g.end - g.start)
        )
        return array_join(substrings.cast("array<string>"), "").cast("binary")

    data = text_or_empty().cast("binary")
    return {
        "repeats": coalesce(found["repeats"], array()),
        "kept_bytes": when(found.isNull(), data).otherwise(let(data, strip_repeats)),
    }


def remove_repeats(
    docs: DataFrame, length: int = REPEAT_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    Occurrences may be in different documents or in the same one, and may overlap. All of them are
    removed, so duplicate texts and duplicate rows are emptied unless the text is shorter than
    ``length``. Adds ``repeats``, the ``(start, end)`` of each maximal removed span, and
    ``kept_bytes``, which is binary because a span boundary can fall inside a character. Null text
    is treated as empty, and texts are never truncated. ``group_bytes`` limits the size of a single
    merge and does not affect the result.
    """
    if not 0 < length <= MAX_REPEAT_BYTES or not 0 < group_bytes <= bwt.MAX_ROWS // 2:
        raise ValueError("length or group_bytes is out of range")
    anchor_sizes = sorted(
        {max(1, length * percent // 100) for percent in _ANCHOR_PERCENTS}
    )
    texts = select_keyed_texts(docs).withColumns(
        {"text": col("text").cast("binary"), "copies": lit(1).cast("bigint")}
    )
    with Workspace(docs.sparkSession) as workspace:
        results = workspace.keep(
            _find_repeats(workspace, texts, length, anchor_sizes, group_bytes)
        )
    # Use a sort-merge join: the spans grow with the corpus, and compression hides their true size.
    return annotate(docs, results.hint("merge"), _build_removal_columns)
