"""Partition-based signatures for an exact Jaccard similarity join (Deng et al., 2015).

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into
segments. The symmetric difference of two similar sets has an upper bound, called the *reach*. Each
segment gets an allowance of 0, 1 or 2, and the allowances sum to the reach plus one. By the
pigeonhole principle, the sets then differ by less than the allowance in at least one segment, where
the two subsets are either equal or one deletion apart. Each set is therefore indexed in its own
band by its subsets and their one-deletion neighbours. It probes the lowest-cost segments of that
band and the one below for sets no larger than itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from millrace.llm.arrays import (
    sizes_to_offsets,
    hash_ngrams,
    hash_strings,
    mix_hash64,
    sizes_to_group_ids,
    concat_ranges,
    split_words,
    sum_by,
)

BITMAP_WORDS = 32


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and a similarity of 1 to 100 percent"
            )

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size of each band. Similar sets fall in the same or adjacent bands."""
        growth = max(1.5, (100 / self.percent) ** 2)
        max_sizes = [0]
        while max_sizes[-1] < 2**31:
            max_sizes.append(int(max_sizes[-1] * growth) + 4)
        return np.array(max_sizes)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return a text's shingle set. If it has too few words, they form a single shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def holds(self, left: set, right: set) -> bool:
        """Return whether two non-empty sets meet the similarity threshold."""
        n_common = len(left & right)
        return 100 * n_common >= self.percent * (len(left) + len(right) - n_common)

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        words, n_words = split_words(texts)
        padded_offsets = sizes_to_offsets(np.maximum(n_words, self.words))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = hash_strings(words)
        n_shingles = np.maximum(n_words - self.words + 1, n_words > 0)
        hashes = hash_ngrams(padded, self.words)[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ]
        text_ids = sizes_to_group_ids(n_shingles)
        is_first = ~pd.Index(hashes + text_ids.view(np.uint64)).duplicated()
        return hashes[is_first], np.bincount(text_ids[is_first], minlength=len(texts))

    def bitmaps(self, texts: pa.Array) -> np.ndarray:
        """Build a bitmap of ``BITMAP_WORDS`` words per text, in which each shingle flips one bit.

        The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference.
        """
        hashes, sizes = self.hashed_shingles(texts)
        bitmaps = np.zeros(len(texts) * BITMAP_WORDS, np.uint64)
        word_idx = sizes_to_group_ids(sizes) * BITMAP_WORDS + (
            (hashes >> 6) % BITMAP_WORDS
        ).view(np.int64)
        np.bitwise_xor.at(bitmaps, word_idx, 1 << (hashes & 63))
        return bitmaps.view(np.int64).reshape(-1, BITMAP_WORDS)


class Signatures:
    """The shingle sets of a batch of texts, partitioned once per *visit*, a (set, band) pair.

    Per set: ``sizes``. Per visit: ``visitor`` (the set index), ``band``, ``home`` (whether it is
    the set's own band) and ``n_segments``. Per segment: ``visit`` (the visit index), ``subset``
    (the subset's signature) and ``n_members``.
    """

    def __init__(self, texts: pa.Array, similarity: Similarity) -> None:
        hashes, self.sizes = similarity.hashed_shingles(texts)
        self._percent = similarity.percent
        max_sizes = similarity.band_tops
        own_band = np.searchsorted(max_sizes, self.sizes)
        nonempty = np.flatnonzero(self.sizes > 0)
        lower_band_sets = nonempty[
            self._percent * self.sizes[nonempty]
            <= 100 * max_sizes[own_band[nonempty] - 1]
        ]
        self.visitor = np.concatenate([nonempty, lower_band_sets])
        self.home = np.arange(len(self.visitor)) < len(nonempty)
        self.band = own_band[self.visitor] - ~self.home
        self._size, self._top = self.sizes[self.visitor], max_sizes[self.band]

        # Use a few more segments than the maximum reach so that the most expensive can be skipped.
        self.n_segments = (
            self._top * (100 - self._percent) // self._percent * 9 // 8 + 3
        )
        self.visit = sizes_to_group_ids(self.n_segments)
        self._members = hashes[
            concat_ranges(sizes_to_offsets(self.sizes)[self.visitor], self._size)
        ]
        bucket = (self._members >> 32).view(np.int64) * np.repeat(
            self.n_segments, self._size
        ) >> 32
        self._segment = (
            np.repeat(sizes_to_offsets(self.n_segments)[:-1], self._size) + bucket
        )
        # A subset's signature sums its member hashes, so deleting a member is a subtraction.
        self.subset = mix_hash64(
            self.band[self.visit] << 40 | concat_ranges(0, self.n_segments)
        )
        self.subset += sum_by(self._segment, self._members, len(self.visit))
        self.n_members = np.bincount(self._segment, minlength=len(self.visit))

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment index and signature of each subset's one-deletion neighbours."""
        return self._segment, self.subset[self._segment] - self._members

    def reach(self, larger_too: bool = False) -> np.ndarray:
        """Return, per visit, the maximum symmetric difference with a similar set in the band.

        By default, only sets of equal or smaller size are considered.
        """
        other_size = np.minimum(self._size, self._top)
        if larger_too:
            other_size = np.where(
                self.home, 100 * self._size // self._percent, other_size
            )
        return (
            (self._size + other_size) * (100 - self._percent) // (100 + self._percent)
        )

    def allocate(
        self, equal_cost: np.ndarray, neighbour_cost: np.ndarray
    ) -> np.ndarray:
        """Assign segment allowances greedily, cheapest increment first, up to a total of reach + 1.

        The increment to 1 costs the number of sets with an equal subset, and the increment to 2 the
        number that are one deletion away. Increments that probe the empty subset are ranked last,
        because unrelated sets share it.
        """
        max_cost = 1 << 60
        equal_cost = np.where(self.n_members > 0, equal_cost, max_cost)
        neighbour_cost = np.where(self.n_members > 1, neighbour_cost, max_cost)
        costs = np.concatenate([equal_cost, np.maximum(equal_cost, neighbour_cost)])
        cost_order = np.lexsort((costs, np.tile(self.visit, 2)))
        steps = cost_order[
            concat_ranges(2 * sizes_to_offsets(self.n_segments)[:-1], self.reach() + 1)
        ]
        return np.bincount(steps % max(len(self.visit), 1), minlength=len(self.visit))
