"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

See ``pigeonhole`` for the signature scheme. The join runs in four steps:

1. Count the subsets of all documents. A document with more unique subsets than its distance bound
   has a zero-cost allocation and therefore no match. This filters out most of a corpus.
2. For the remaining distinct texts, count subsets and one-deletion neighbors, use those counts as
   allocation costs, and write an inverted index and its probes.
3. Verify each text against the most typical text that its probes match. This connects a cluster
   of near-duplicates with one comparison per text.
4. Verify all other candidates, unless they are already connected or fail the bitmap filter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from millrace.llm.arrays import rebatch_by_size, mix_hash64, sum_by
from millrace.llm.components import connected_components, find_roots, relabel
from millrace.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    annotate,
    count_blocks,
    rank_to_id,
    key_columns,
    select_keyed_texts,
    packed,
    restore_columns,
)
from millrace.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    apply_per_receiver,
    index_keys_by_shard,
    filter_by_kind,
    messages_to_table,
    build_messages,
    assign_shards,
)
from millrace.llm.pigeonhole import BITMAP_WORDS, Signatures, Similarity
from millrace.scratch import Workspace

SIMILARITY = Similarity()
BLOCK_BYTES = 2 << 20

# Screening omits the deletion neighbors, so it produces several times fewer signatures per block.
_BLOCKS_PER_SCREENING_SHARD = 6
_ENTRY_SCHEMA = (
    "is_probe boolean, signature bigint, node bigint, size bigint, typicality bigint"
)
# Use separate columns: array access checks would make the join's generated code too long to compile.
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(BITMAP_WORDS)]


def _send_subsets(
    batches: Iterable[pa.RecordBatch], similarity: Similarity, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit each chunk's distinct subsets and the unique-subset slack per (document, size band)."""
    for chunk in rebatch_by_size(batches):
        sets = Signatures(chunk["text"], similarity)
        rank, tag = (chunk[name].to_numpy()[sets.visitor] for name in KEY)
        visit_idx = sets.visit[sets.n_members > 0]
        codes, subsets = pd.factorize(sets.subset[sets.n_members > 0])
        is_unique = np.bincount(codes) == 1
        owner_idx = np.empty(len(subsets), np.int64)
        owner_idx[codes] = visit_idx
        slack = (
            np.bincount(owner_idx[is_unique], minlength=len(rank))
            - sets.reach(larger_too=True)
            - 1
        )
        sizes = sets.sizes[sets.visitor]
        doc_shards = assign_shards(mix_hash64(rank ^ tag), n_shards)
        yield build_messages(
            "visits", 0, doc_shards, [rank, tag, sets.band, sizes, slack]
        )
        columns = [
            subsets,
            doc_shards[owner_idx],
            rank[owner_idx],
            sets.band[owner_idx] * is_unique,
        ]
        yield build_messages("subsets", 0, assign_shards(subsets, n_shards), columns)


def _count_shared_subsets(parcels: pa.Table) -> pa.Table:
    """Emit the (document, size band) of each chunk-unique subset that occurs in another chunk."""
    inbox = Inbox(parcels)
    subsets, doc_shards, rank, band = inbox.read("subsets", 4)
    shared = np.flatnonzero(pd.Index(subsets).duplicated(keep=False) & (band > 0))
    return messages_to_table(
        build_messages(
            "charges", inbox.owner, doc_shards[shared], [rank[shared], band[shared]]
        )
    )


def _flag_candidates(parcels: pa.Table) -> pa.Table:
    """Flag each (document, size band) whose shared subset count exceeds its slack.

    Documents with the same ID may be counted together, which can only add candidates.
    """
    inbox = Inbox(parcels)
    (rank, tag, band, size, slack), shared = inbox.read("visits", 5), inbox.read(
        "charges", 2
    )
    ranks, bands = np.hstack([[rank, band], shared])
    codes, unique_keys = pd.factorize(mix_hash64(ranks) + bands.view(np.uint64))
    n_shared = np.bincount(codes[len(rank) :], minlength=len(unique_keys))[
        codes[: len(rank)]
    ]
    return pa.table([rank, tag, size, n_shared > slack], [*KEY, "size", "suspect"])


def _screen_documents(
    workspace: Workspace, texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the shingle set ``size`` and candidate flag (``suspect``) per ``KEY`` with words."""
    n_shards = count_blocks(texts, _BLOCKS_PER_SCREENING_SHARD * block_bytes)
    send_subsets = partial(_send_subsets, similarity=similarity, n_shards=n_shards)
    # Materialize the messages, because a recomputed task might use different chunk boundaries.
    messages = workspace.store(texts.mapInArrow(send_subsets, MESSAGE_SCHEMA), "kind")
    shared = apply_per_receiver(
        [filter_by_kind(messages, "subsets")], _count_shared_subsets
    )
    schema = f"{KEY_SCHEMA}, size bigint, suspect boolean"
    flagged = apply_per_receiver(
        [filter_by_kind(messages, "visits"), shared], _flag_candidates, schema
    )
    agg_exprs = (F.max(name).alias(name) for name in ("size", "suspect"))
    screened = workspace.store(flagged.groupBy(*KEY).agg(*agg_exprs))
    workspace.discard(messages)
    return screened


class _Block:
    """Signatures for a block of texts, indexed in the order in which their totals are received."""

    def __init__(self, texts: pa.Table, similarity: Similarity, n_shards: int) -> None:
        texts = texts.sort_by("node")
        self._number = texts["block"][0].as_py()
        self._nodes = texts["node"].to_numpy()
        self._sets = sets = Signatures(texts["text"].combine_chunks(), similarity)
        self._segment, deletions = sets.deletions()
        signatures = np.concatenate([sets.subset, deletions]).view(np.int64)
        codes, unique_idx, self._shards = index_keys_by_shard(signatures, n_shards)
        self._signatures = signatures[unique_idx]
        self._subset, self._deletion = np.split(codes, [len(sets.subset)])
        self._home = sets.home[sets.visit]

    def counts(self) -> pa.RecordBatch:
        """Count each signature as a subset and as a deletion, in texts' own bands and all bands."""
        own_band = (self._subset[self._home], self._deletion[self._home[self._segment]])
        occurrences = (*own_band, self._subset, self._deletion)
        counts = [
            np.bincount(codes, minlength=len(self._signatures)) for codes in occurrences
        ]
        return build_messages(
            "counts", self._number, self._shards, [self._signatures, *counts]
        )

    def entries(self, totals: np.ndarray) -> pa.Table:
        """Return the index entries that may be probed and the probes that have a match."""
        sets = self._sets
        subset = self._subset
        deletion = self._deletion
        in_own_band = self._home
        indexed, indexed_deletions, seen, seen_deletions = totals
        n_equal = indexed[subset] - in_own_band
        n_larger = indexed_deletions[subset]
        n_smaller = indexed[deletion]
        allocation = sets.allocate(
            n_equal, n_larger + sum_by(self._segment, n_smaller, len(subset))
        )

        # Index deletions under the bitwise complement to keep them separate from the subsets.
        subset_sigs = self._signatures[subset]
        deletion_sigs = self._signatures[deletion]
        segments = np.arange(len(subset))
        specs = (
            (
                False,
                subset_sigs,
                segments,
                in_own_band & (seen[subset] + seen_deletions[subset] > 1),
            ),
            (
                False,
                ~deletion_sigs,
                self._segment,
                in_own_band[self._segment] & (seen[deletion] > 0),
            ),
            (True, subset_sigs, segments, (allocation > 0) & (n_equal > 0)),
            (True, ~subset_sigs, segments, (allocation > 1) & (n_larger > 0)),
            (
                True,
                deletion_sigs,
                self._segment,
                (allocation[self._segment] > 1) & (n_smaller > 0),
            ),
        )
        row = sets.visitor[
            sets.visit[np.concatenate([idx[mask] for _, _, idx, mask in specs])]
        ]
        # A text is typical if its subsets are common. A hash in the low 32 bits breaks ties.
        popularity = (
            1e6 * np.bincount(sets.visit, np.log1p(n_equal)) / sets.n_segments
        ).astype(int)
        return pa.table(
            {
                "is_probe": np.concatenate(
                    [np.full(mask.sum(), is_probe) for is_probe, _, _, mask in specs]
                ),
                "signature": np.concatenate([keys[mask] for _, keys, _, mask in specs]),
                "node": self._nodes[row],
                "size": sets.sizes[row],
                "typicality": popularity[row] << 32
                | (mix_hash64(self._nodes[row]) >> 32).view(np.int64),
            }
        )


def _sum_signature_counts(parcels: pa.Table) -> pa.Table:
    inbox = Inbox(parcels)
    blocks, (signatures, *counts) = inbox.read_with_senders("counts", 5)
    codes, unique_signatures = pd.factorize(signatures)
    totals = [sum_by(codes, count, len(unique_signatures)) for count in counts]
    return messages_to_table(
        build_messages("totals", inbox.owner, blocks, totals, codes)
    )


def _entries(
    workspace: Workspace, texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Build the probes for all texts and the index entries that they match."""
    n_blocks = count_blocks(texts, block_bytes)

    def count_signatures(block: pa.Table) -> pa.Table:
        return messages_to_table(_Block(block, similarity, n_blocks).counts())

    def build_entries(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _Block(block, similarity, n_blocks).entries(
            Inbox(totals).read("totals", 4)
        )

    block_id = pmod(xxhash64("node"), lit(n_blocks)).alias("block")
    blocks = texts.select("node", "text", block_id).groupBy("block")
    totals = workspace.store(
        apply_per_receiver(
            [blocks.applyInArrow(count_signatures, MESSAGE_SCHEMA)],
            _sum_signature_counts,
        )
    )
    entries = workspace.store(
        blocks.cogroup(totals.groupBy("receiver")).applyInArrow(
            build_entries, _ENTRY_SCHEMA
        )
    )
    probed_signatures = workspace.store(
        entries.where("is_probe").select("signature").distinct()
    )
    return workspace.store(entries.join(probed_signatures, "signature"))


def _compute_bitmaps(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_size(batches):
        bitmap_words = np.ascontiguousarray(similarity.bitmaps(chunk["text"]).T)
        yield pa.record_batch(
            [chunk["node"], *bitmap_words], ["node", *_BITMAP_COLUMNS]
        )


def _passes_size_filter(similarity: Similarity) -> Column:
    size_cols = ("size", "other_size")
    return 100 * least(*size_cols) >= similarity.percent * greatest(*size_cols)


def _find_likely_pairs(
    workspace: Workspace, entries: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each text with its most typical probe match, if that match has a higher typicality."""
    by_signature = entries.where("NOT is_probe").groupBy("signature")
    leaders = by_signature.agg(
        expr("max_by(node, typicality) AS other"),
        expr("max_by(size, typicality) AS other_size"),
        expr("max(typicality) AS other_typicality"),
    )
    return (
        entries.where("is_probe")
        .join(workspace.store(leaders), "signature")
        .where(
            (col("typicality") < col("other_typicality"))
            & _passes_size_filter(similarity)
        )
        .groupBy("node")
        .agg(expr("max_by(other, other_typicality) AS other"))
    )


def _find_unconnected_pairs(
    workspace: Workspace, entries: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find candidate pairs that span different components and pass the size and bitmap filters.

    Each signature's main component probes only the other components, so it never joins with itself.
    """
    mixed_signatures = (
        entries.groupBy("signature")
        .agg(
            expr("max_by(root, typicality) AS main"),
            expr("min(root) < max(root) AS mixed"),
        )
        .where("mixed")
    )
    compute_bitmaps = partial(_compute_bitmaps, similarity=similarity)
    schema = ", ".join(f"{name} bigint" for name in ("node", *_BITMAP_COLUMNS))
    bitmaps = workspace.store(
        texts.select("node", "text").mapInArrow(compute_bitmaps, schema)
    ).fillna(0, _BITMAP_COLUMNS)
    entries = entries.join(workspace.store(mixed_signatures), "signature").join(
        bitmaps, "node"
    )
    index = entries.where("NOT is_probe").selectExpr(
        "signature",
        "explode(if(root = main, array(false), array(false, true))) AS for_main",
        "node AS other",
        *(f"{name} AS other_{name}" for name in ("root", "size", *_BITMAP_COLUMNS)),
    )
    min_distance = sum(
        expr(f"bit_count({name} ^ other_{name})") for name in _BITMAP_COLUMNS
    )
    percent = similarity.percent
    total_size = col("size") + col("other_size")
    return (
        entries.where("is_probe")
        .withColumn("for_main", expr("root = main"))
        .join(index, ["signature", "for_main"])
        .where(
            "root != other_root AND (other_size < size OR other_size = size AND other < node)"
        )
        .where(
            _passes_size_filter(similarity)
            & (min_distance * (100 + percent) <= total_size * (100 - percent))
        )
        .select("node", "other")
        .distinct()
    )


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    cached_text, cached_shingles = None, None
    for chunk in rebatch_by_size(batches):
        is_similar = []
        for text, other_text in zip(
            chunk["text"].to_pylist(), chunk["other_text"].to_pylist()
        ):
            if other_text != cached_text:
                cached_text = other_text
                cached_shingles = similarity.shingles(other_text)
            is_similar.append(
                similarity.holds(similarity.shingles(text), cached_shingles)
            )
        yield chunk.select(["node", "other"]).filter(pa.array(is_similar))


def _build_similarity_edges(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    texts = texts.select("node", col("text").cast("binary"))
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return text_pairs.mapInArrow(
        partial(_verify_pairs, similarity=similarity), "node bigint, other bigint"
    )


def _group_texts(
    workspace: Workspace, texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    entries = _entries(workspace, texts, similarity, block_bytes)
    pairs = _find_likely_pairs(workspace, entries, similarity)
    roots = find_roots(workspace, _build_similarity_edges(pairs, texts, similarity))
    entries = workspace.store(relabel(entries, "node", roots, "root"))
    pairs = _find_unconnected_pairs(workspace, entries, texts, similarity)
    edges = relabel(
        relabel(_build_similarity_edges(pairs, texts, similarity), "node", roots),
        "other",
        roots,
    )
    return connected_components(workspace, edges, roots)


def _compute_duplicate_groups(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the set ``size``, group ``name`` and ``leads`` flag for each ``KEY`` with words."""
    key = struct(*KEY)
    with Workspace(docs.sparkSession) as workspace:
        screened = _screen_documents(
            workspace, select_keyed_texts(docs), similarity, block_bytes
        )
        candidates = select_keyed_texts(docs).join(
            screened.where("suspect"), list(KEY), "semi"
        )
        candidates = workspace.store(
            candidates.withColumn("digest", unhex(sha2("text", 256)))
        )
        texts = workspace.store(
            candidates.groupBy("digest")
            .agg(any_value("text").alias("text"), F.min(key).alias("first"))
            .withColumn("node", monotonically_increasing_id())
        )
        roots = _group_texts(workspace, texts, similarity, block_bytes)
        grouped = relabel(texts.drop("text"), "node", roots)
        leaders = workspace.store(
            grouped.groupBy("node").agg(F.min("first").alias("leader"))
        )
        members = candidates.join(grouped.join(leaders, "node"), "digest").select(
            *KEY, "leader"
        )
        leader = coalesce("leader", key)
        return workspace.keep(
            screened.join(members.distinct(), list(KEY), "left").select(
                *KEY,
                "size",
                leader["doc_rank"].alias("name"),
                (leader == key).alias("leads"),
            )
        )


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = SIMILARITY, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group similar documents into connected components, each labeled with its smallest ID.

    Words are split on ASCII whitespace, with A to Z lowercased. Adds ``n_shingles`` (the number of
    distinct 64-bit shingle hashes), ``component_id``, and ``leads_group`` (true for each group's
    first document). Every edge is verified against the actual words, and no edge is missed.
    Null texts and texts without words match nothing. Exact duplicates and repeated rows share a
    group, a group whose IDs are all null has a null label, and texts are never truncated.
    ``block_bytes`` sets how much text a task hashes at a time and does not affect the result.
    """
    return annotate(
        docs,
        _compute_duplicate_groups(docs, similarity, block_bytes),
        lambda found: {
            "n_shingles": coalesce(found["size"], lit(0)),
            "component_id": coalesce(rank_to_id(found["name"]), "doc_id"),
            "leads_group": coalesce(found["leads"], lit(True)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = SIMILARITY
) -> DataFrame:
    """Return one row for the first document of each group, preserving the input columns."""
    duplicates = _compute_duplicate_groups(docs, similarity, BLOCK_BYTES).where(
        "NOT leads"
    )
    leaders = (
        packed(docs).select(*key_columns(), "*").join(duplicates, list(KEY), "anti")
    )
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy(to_json("row")))
    return restore_columns(
        leaders.withColumn("copy_no", row_number).where("copy_no = 1"), docs.columns
    )
