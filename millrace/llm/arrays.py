"""Executor-side NumPy and Arrow helpers for batching, word splitting, hashing and winnowing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 2 << 20

_ROW_BYTES = 16
# Sized so that a tile of hashes stays in the CPU cache between operations.
_HASH_TILE_SIZE = 1 << 14
_ASCII_LOWER = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches with about ``target_bytes`` of ``text`` each, without splitting rows."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        release_memory()
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(sizes + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch), np.searchsorted(offsets, offsets[start] + remaining_bytes)
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)
    release_memory()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand group sizes into the group id of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + sizes[i])`` over all ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the values by group, preserving their dtype."""
    sums = np.zeros(n_groups, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums


def as_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets into that buffer."""
    strings = strings.cast(pa.large_binary())
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def as_strings(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets (the inverse of ``as_bytes``)."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts in order, and the word count of each text.

    A word is a maximal run of non-separator bytes. ``separators`` must be ASCII.
    """
    data, offsets = as_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    mid_word = np.zeros(len(raw) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:])
    words = as_strings(
        raw.translate(_ASCII_LOWER, separators), sizes_to_offsets(ends - starts + 1)
    )
    return words, np.diff(np.searchsorted(starts, offsets))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = np.add(values, _GOLDEN, dtype=np.uint64, casting="unsafe", order="C")
    flat = hashes.reshape(-1)
    for start in range(0, len(flat), _HASH_TILE_SIZE):
        tile = flat[start : start + _HASH_TILE_SIZE]
        for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
            tile ^= tile >> shift
            tile *= multiplier
        tile ^= tile >> 31
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    windows = sliding_uint64(data)
    hashes = mix_hash64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_ranges = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        windows[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[range_ids] - offsets, 8)]
    )
    np.add.at(hashes, range_ids, mix_hash64(blocks ^ mix_hash64(offsets)))
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = as_bytes(strings)
    return hash_ranges(data, offsets[:-1], np.diff(offsets))


def hash_ngrams(hashes: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """Hash every complete n-gram of ``size`` elements spaced ``step`` apart."""
    ngram_count = max(len(hashes) - (size - 1) * step, 0)
    ngram_hashes = hashes[:ngram_count].copy()
    for shift in range(step, size * step, step):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[shift : shift + ngram_count]
    return mix_hash64(ngram_hashes)


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the rightmost on ties.

    Selection depends only on window content, so identical windows select the same fingerprint
    (Schleimer, Wilkerson and Aiken, 2003). Hashes are compared by their upper 32 bits.
    """
    low_mask = np.uint64(0xFFFFFFFF)
    min_keys = (hashes | low_mask) - np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    return (~min_keys & low_mask).view(np.int64)
