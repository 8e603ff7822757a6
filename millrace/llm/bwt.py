"""Multi-string Burrows-Wheeler transform (BWT) construction and merging by interleave refinement.

A BWT lists the symbol preceding each suffix, in sorted suffix order. Merging preserves the row
order within each BWT, so it only has to compute the *interleave*: the source BWT of each merged
row (Holt and McMillan, 2014). Rows that share a prefix form a block. Each pass splits blocks by
the block ids of their rows' successor suffixes, and the pass that separates two adjacent rows
determines their longest common prefix, or LCP (Egidi and Manzini, 2017). This implementation uses
prefix doubling and skips rows that are already in their final position.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import is_run_start

# A row's block id, its successor's block id and its index are packed into one 63-bit sort key.
_ROW_BITS = 21
MAX_ROWS = 1 << _ROW_BITS
_SYMBOL_BITS = 9
_FIRST_SYMBOLS = 4


class MergeResult(NamedTuple):
    """The result of a BWT merge, with one entry per merged row.

    ``rows`` holds indices into the concatenated input BWTs. ``common_prefixes`` is the LCP array:
    the length of the prefix that each row shares with the previous row.
    """

    rows: np.ndarray
    common_prefixes: np.ndarray


class _Blocks:
    """Partially sorted rows, grouped into blocks that are tied on the prefix compared so far.

    A block's id is its start position in the sort order, so ids sort in block order.
    """

    def __init__(self, order: np.ndarray, is_block_start: np.ndarray) -> None:
        self.order = order.astype(np.int64)
        self.of_row = np.empty(len(order), np.int32)
        self.unsettled = np.arange(len(order))
        self._split(self.order, is_block_start)

    def refine(self, successors: np.ndarray, sort_kind: str) -> np.ndarray:
        """Split blocks by the block ids of ``successors`` and return the new block boundaries."""
        positions = self.unsettled
        rows = self.order[positions]
        block_ids = self.of_row[rows].astype(np.int64)
        keys = (
            block_ids << _ROW_BITS | self.of_row[successors[rows]]
        ) << _ROW_BITS | rows
        keys.sort(kind=sort_kind)
        self.order[positions] = rows = keys & MAX_ROWS - 1
        is_block_start = is_run_start(keys >> _ROW_BITS)
        self._split(rows, is_block_start)
        return positions[np.flatnonzero(is_block_start & (positions != block_ids))]

    def _split(self, rows: np.ndarray, is_block_start: np.ndarray) -> None:
        self.of_row[rows] = np.maximum.accumulate(self.unsettled * is_block_start)
        is_singleton = is_block_start & np.append(is_block_start[1:], True)
        self.unsettled = self.unsettled[np.flatnonzero(~is_singleton)]


def to_terminated_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode bytes as ``byte + 1`` and end each string with a 0 sentinel that never matches."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of one shard of terminated strings."""
    positions = np.arange(len(symbols))
    padded = np.append(symbols, np.zeros(_FIRST_SYMBOLS, symbols.dtype))
    prefix = np.zeros(len(symbols), np.int64)
    in_string = True
    for shift in range(_FIRST_SYMBOLS):
        symbol = padded[shift : shift + len(symbols)] * in_string
        prefix = prefix << _SYMBOL_BITS | symbol
        in_string = symbol > 0
    keys = np.sort(prefix << _ROW_BITS | positions)
    order = keys & MAX_ROWS - 1
    blocks = _Blocks(order, is_run_start(keys >> _ROW_BITS) | ~in_string[order])
    prefix_len = _FIRST_SYMBOLS
    while len(blocks.unsettled):
        blocks.refine(positions + prefix_len, "quicksort")
        prefix_len *= 2
    return symbols[blocks.order - 1], blocks.order


def merge(
    transforms: Sequence[np.ndarray], depth: int, exact_from: int = 0
) -> MergeResult:
    """Merge BWTs, ordering their rows by at least the first ``depth`` symbols.

    The original strings are not needed. LCP values are capped at ``depth``, and values below
    ``exact_from`` may be rounded down to a power of two.
    """
    first_columns = []
    successor_arrays = []
    n_rows = 0
    for last_column in transforms:
        # LF mapping: equal symbols have the same relative order in the last and first columns.
        local_successors = np.argsort(last_column, kind="stable")
        first_columns.append(last_column[local_successors])
        successor_arrays.append(local_successors + n_rows)
        n_rows += len(last_column)
    if n_rows > MAX_ROWS:
        raise ValueError(f"one merge takes at most {MAX_ROWS} symbols")
    first_column = np.concatenate(first_columns)
    successors = np.concatenate(successor_arrays)
    order = np.argsort(first_column, kind="stable")
    blocks = _Blocks(
        order, is_run_start(first_column[order]) | (first_column[order] == 0)
    )

    lcp = np.zeros(n_rows, np.int32)
    lcp[blocks.of_row[blocks.order] != np.arange(n_rows)] = depth
    passes, prefix_len = [], 1
    while prefix_len < depth and len(blocks.unsettled):
        passes.append((prefix_len, blocks.of_row.copy(), successors.astype(np.int32)))
        # Each BWT's rows are already sorted within a block, and a stable sort merges sorted runs.
        lcp[blocks.refine(successors, "stable")] = prefix_len
        successors = successors[successors]
        prefix_len = 2 * prefix_len

    positions = np.flatnonzero((lcp > 0) & (lcp < depth) & (2 * lcp > exact_from))
    left = blocks.order[positions - 1]
    right = blocks.order[positions]
    match_lengths = np.zeros(len(positions), np.int32)
    for prefix_len, block_ids, successors in reversed(passes):
        matches = np.flatnonzero(block_ids[left] == block_ids[right])
        left[matches], right[matches] = (
            successors[left[matches]],
            successors[right[matches]],
        )
        match_lengths[matches] += prefix_len
    lcp[positions] = np.minimum(match_lengths, depth)
    return MergeResult(blocks.order, lcp)
