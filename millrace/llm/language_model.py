"""Score documents with a hierarchical Pitman-Yor n-gram model of the whole corpus.

In the Chinese restaurant franchise representation, each context is a restaurant, and each of its
tables adds a customer to the restaurant of the next shorter context. An n-gram is a dish in the
restaurant of its first n - 1 tokens, and its backoff parent is its last n - 1 tokens. The model is
fully distributed: texts are split into *blocks*, the n-grams of each level (n-gram order) are
hash-partitioned into *shards*, and Spark shuffles pre-aggregated messages between them, so a
frequent word or context costs one entry per sender.

1. For each level, blocks send their distinct n-grams to the shards, which count them and assign
   ids. A singleton n-gram always has one customer at one table, so it is pruned, along with the
   longer n-grams that contain it.
2. A Gibbs sweep resamples the seating from the highest order down. Each level sends count deltas
   for customers that share a table to the lower order, and the rates for the next draw to the
   higher order. As in other distributed samplers, all shards of a level sample in parallel from
   the same rates.
3. Blocks fetch the seatings of their n-grams and average the samples' predictive probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from millrace.llm.arrays import (
    sizes_to_offsets,
    rebatch_by_size,
    hash_strings,
    mix_hash64,
    concat_ranges,
    split_words,
    sum_by,
)
from millrace.llm.corpus import count_blocks, rank_to_id, id_to_rank, text_or_empty
from millrace.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    apply_per_receiver,
    index_keys_by_shard,
    filter_by_kind,
    messages_to_table,
    report,
    build_messages,
)
from millrace.llm.seating import sample_new_table_weight, sample_table_counts
from millrace.scratch import Workspace

BLOCK_BYTES = 4 << 20

_BLOCKS_PER_SHARD = 2
# Fetch seatings for one subset of the blocks at a time to limit peak disk usage.
_SCORING_WAVES = 3


@dataclass(frozen=True)
class PitmanYor:
    """Model and sampler hyperparameters. ``discounts`` has one value per level, unigrams first."""

    discounts: tuple[float, ...] = (0.6, 0.8, 0.9)
    strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.discounts or not all(
            0 < discount < 1 for discount in self.discounts
        ):
            raise ValueError("every level needs a discount between 0 and 1")
        if self.strength <= 0 or self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "strength and samples must be positive, and burn_in not negative"
            )

    @property
    def levels(self) -> range:
        """The n-gram orders of the model."""
        return range(1, len(self.discounts) + 1)


TRIGRAMS = PitmanYor()


class _RootState(NamedTuple):
    """Training token count, vocabulary size, and the empty context's customer and table counts."""

    tokens: int
    types: int
    customers: int
    tables: int


class _NGrams:
    """Distinct n-grams encoded as integer pairs. ``slot`` maps each token to its n-gram's index."""

    def __init__(self, first: np.ndarray, second: np.ndarray, n_shards: int) -> None:
        keys = mix_hash64(mix_hash64(first) + second.view(np.uint64))
        self.slot, unique_idx, self._shards = index_keys_by_shard(keys, n_shards)
        self._pairs = first[unique_idx], second[unique_idx]

    def request(self, block_id: int, train_mask: np.ndarray) -> pa.RecordBatch:
        """Build id requests for the n-grams, including their training and total counts."""
        occurrences = (self.slot[train_mask], self.slot)
        counts = (
            np.bincount(slots, minlength=len(self._shards)) for slots in occurrences
        )
        return build_messages("grams", block_id, self._shards, [*self._pairs, *counts])


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into blocks, encoding words as (hash, length) and the end token as (0, 0)."""
    for batch_idx, batch in enumerate(rebatch_by_size(batches, block_bytes)):
        block_id = TaskContext.get().partitionId() << 32 | batch_idx
        words, n_words = split_words(batch["text"])
        offsets = sizes_to_offsets(n_words + 1)
        train_mask = np.asarray(batch["trains"])
        tokens = np.zeros((2, offsets[-1]), np.int64)
        tokens[:, concat_ranges(offsets[:-1], n_words)] = (
            hash_strings(words).view(np.int64),
            pc.binary_length(words).to_numpy(),
        )
        ngrams = _NGrams(*tokens, n_shards)
        yield build_messages(
            "documents",
            block_id,
            block_id,
            [batch["doc_rank"].to_numpy(), n_words + 1, train_mask],
        )
        yield build_messages("tokens", block_id, block_id, [ngrams.slot])
        yield ngrams.request(block_id, np.repeat(train_mask, n_words + 1))


class _Block:
    """A block's tokens at one level. Each token represents the n-gram that ends with it."""

    def __init__(self, parcels: pa.Table, n_shards: int) -> None:
        self.inbox = Inbox(parcels)
        self.level = 1
        self._n_shards = n_shards
        self.ranks, self.sizes, doc_train_flags = self.inbox.read("documents", 3)
        self.trains, self._positions = np.repeat(
            doc_train_flags > 0, self.sizes
        ), concat_ranges(0, self.sizes)
        self._asking, (self._slot,) = slice(None), self.inbox.read("tokens", 1)

    @property
    def has_gram(self) -> np.ndarray:
        """Mask of tokens with enough context. The end token also serves as the start token."""
        return self._positions >= self.level - 2

    def _per_token(self, ngram_values: np.ndarray) -> np.ndarray:
        token_values = np.zeros(len(self.trains), np.int64)
        token_values[self._asking] = ngram_values[self._slot]
        return token_values

    def lengthen(self) -> None:
        """Advance one level. An n-gram needs an id only if both its prefix and suffix repeat."""
        shards, (cell_ids,) = self.inbox.read_with_senders(f"ids{self.level}", 1)
        ids = self._per_token((cell_ids * self._n_shards + shards) * (cell_ids > 0))
        self.level += 1
        is_repeated = ids > 0
        self._asking = token_idx = np.flatnonzero(
            is_repeated & np.roll(is_repeated, 1) & self.has_gram
        )
        self._grams = _NGrams(ids[token_idx - 1], ids[token_idx], self._n_shards)
        self._slot = self._grams.slot

    def request(self) -> pa.RecordBatch:
        """Build id requests for the current level. Call ``lengthen`` first."""
        return self._grams.request(self.inbox.owner, self.trains[self._asking])

    def seatings(self, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the seating statistics fetched for this level and each token's index into them.

        Entries 0 (all zeros) and 1 (all ones) represent held-out and training singleton n-grams.
        """
        is_repeated = self.inbox.read(f"ids{self.level}", 1)[0] > 0
        stats_idx = self._per_token((np.cumsum(is_repeated) + 1) * is_repeated)
        fetched = self.inbox.read(f"seatings{self.level}", n_columns)
        stats = np.hstack([np.tile([0, 1], (n_columns, 1)), fetched])
        return stats, np.where(stats_idx > 0, stats_idx, self.trains)


def _request_level_ngrams(parcels: pa.Table, level: int, n_shards: int) -> pa.Table:
    block = _Block(parcels, n_shards)
    while block.level < level:
        block.lengthen()
    return messages_to_table(block.request())


def _send_lower_order_deltas(
    shard: int,
    lower_order_ids: np.ndarray,
    cells: Sequence[np.ndarray],
    n_shards: int,
    *seating: np.ndarray,
) -> pa.RecordBatch:
    """Build deltas from the raw counts for parent customers and context customers and tables."""
    (counts, context_idx, parent_idx), (customers, tables) = cells, seating
    delta_inputs = (
        (parent_idx, tables),
        (context_idx, customers),
        (context_idx, tables),
    )
    deltas = [
        sum_by(link_idx, counts - seating_counts, len(lower_order_ids))
        for link_idx, seating_counts in delta_inputs
    ]
    return build_messages(
        "shortfalls",
        shard,
        lower_order_ids % n_shards,
        [lower_order_ids // n_shards - 1, *deltas],
    )


def _index_ngrams(
    parcels: pa.Table, level: int, model: PitmanYor, n_shards: int
) -> pa.Table:
    """Count a shard's n-grams and assign each repeated one an entry (*cell*) with a 1-based id."""
    inbox = Inbox(parcels)
    shard = inbox.owner
    block_ids, (first, second, train_counts, total_counts) = inbox.read_with_senders(
        "grams", 4
    )
    ngram_idx, unique_idx, _ = index_keys_by_shard(
        mix_hash64(first) + second.view(np.uint64), 1
    )
    train_counts = sum_by(ngram_idx, train_counts, len(unique_idx))
    is_repeated = sum_by(ngram_idx, total_counts, len(unique_idx)) > 1
    id_messages = build_messages(
        f"ids{level}",
        shard,
        block_ids,
        [np.cumsum(is_repeated) * is_repeated],
        ngram_idx,
    )
    counts = train_counts[is_repeated]
    unique_idx = unique_idx[is_repeated]
    if level == 1:
        cells = build_messages("cells", shard, shard, [counts, 0 * counts, 0 * counts])
        totals = report("n_tokens", train_counts.sum()), report(
            "n_types", np.count_nonzero(train_counts)
        )
        return messages_to_table(id_messages, cells, *totals)
    context_and_parent_ids = np.concatenate([first[unique_idx], second[unique_idx]])
    link_idx, unique_idx, _ = index_keys_by_shard(context_and_parent_ids, n_shards)
    cells = [counts, *np.split(link_idx, 2)]
    lower_order_ids = context_and_parent_ids[unique_idx]
    # Table counts grow roughly as customers ** discount, so use that as the initial state.
    tables = np.round(counts ** model.discounts[level - 1]).astype(np.int64)
    return messages_to_table(
        id_messages,
        build_messages("cells", shard, shard, cells),
        build_messages("links", shard, shard, [lower_order_ids]),
        _send_lower_order_deltas(
            shard, lower_order_ids, cells, n_shards, counts, tables
        ),
    )


def _resample_seating(
    parcels: pa.Table,
    level: int,
    turn: int,
    is_sample: bool,
    root: _RootState,
    model: PitmanYor,
    n_shards: int,
) -> pa.Table:
    inbox = Inbox(parcels)
    shard = inbox.owner
    discount = model.discounts[level - 1]
    strength = model.strength
    rng = np.random.default_rng([model.seed, turn, shard + 1])
    counts, context_idx, parent_idx = cells = inbox.read("cells", 3)
    higher_order_shards, (requested_idx, *deltas) = inbox.read_with_senders(
        "shortfalls", 4
    )
    customers, context_customers, context_tables = (
        counts - sum_by(requested_idx, delta, len(counts)) for delta in deltas
    )

    if level == 1:
        new_table_weight = sample_new_table_weight(
            root.tables, discount, strength, np.random.default_rng([model.seed, turn])
        )
        rates = np.array(
            [
                [1 / (root.types + 1)],
                [new_table_weight],
                [root.customers],
                [root.tables],
            ]
        )
    else:
        rates = inbox.read("rates", 4).astype(np.int32).view(np.float32).astype(float)
    base_prob = rates[0][parent_idx]
    new_table_weight = rates[1][context_idx]
    tables = sample_table_counts(customers, new_table_weight * base_prob, discount, rng)

    seating = [counts, customers, tables, context_customers, context_tables]
    messages = (
        [build_messages(f"sample{level}", turn, shard, seating)] if is_sample else []
    )
    if level == 1:
        messages.append(report("fewer_customers", (counts - customers).sum()))
        messages.append(report("fewer_tables", (counts - tables).sum()))
    else:
        (lower_order_ids,) = inbox.read("links", 1)
        messages.append(
            _send_lower_order_deltas(
                shard, lower_order_ids, cells, n_shards, customers, tables
            )
        )
    if len(requested_idx):
        total_customers, total_tables = rates[2:].take(context_idx, axis=1)
        probability = _predict_probability(
            customers - discount * tables,
            total_customers,
            total_tables,
            base_prob,
            model,
            level,
        )
        new_table_weight = sample_new_table_weight(
            context_tables, model.discounts[level], strength, rng
        )
        next_rates = np.array(
            [
                np.minimum(probability, 1),
                new_table_weight,
                context_customers,
                context_tables,
            ],
            np.float32,
        )
        messages.append(
            build_messages(
                "rates",
                shard,
                higher_order_shards,
                next_rates.view(np.int32),
                requested_idx,
            )
        )
    return messages_to_table(*messages)


def _predict_probability(
    weight: np.ndarray,
    customers: np.ndarray,
    tables: np.ndarray,
    base_prob: np.ndarray,
    model: PitmanYor,
    level: int,
) -> np.ndarray:
    """Return an n-gram's predictive probability from its discounted count and context totals."""
    new_table_weight = model.strength + model.discounts[level - 1] * tables
    return (weight + new_table_weight * base_prob) / (model.strength + customers)


def _send_seatings(parcels: pa.Table, model: PitmanYor) -> pa.Table:
    inbox, messages = Inbox(parcels), []
    for level in model.levels:
        samples = np.hsplit(inbox.read(f"sample{level}", 5), model.samples)
        stats = [
            samples[0][0],
            *(column for sample in samples for column in sample[1:]),
        ]
        block_ids, (cell_ids,) = inbox.read_with_senders(f"ids{level}", 1)
        requested_idx = np.flatnonzero(cell_ids)
        messages.append(
            build_messages(
                f"seatings{level}",
                inbox.owner,
                block_ids[requested_idx],
                stats,
                cell_ids[requested_idx] - 1,
            )
        )
    return messages_to_table(*messages)


def _update_probabilities(
    probability: np.ndarray,
    weight: np.ndarray,
    lower_order_seating: np.ndarray,
    context_idx: np.ndarray,
    model: PitmanYor,
    level: int,
) -> None:
    """Apply ``_predict_probability`` in place, with context totals from ``lower_order_seating``."""
    _, _, context_customers, context_tables = lower_order_seating
    probability *= (model.strength + model.discounts[level - 1] * context_tables).take(
        context_idx
    )
    probability += weight
    probability /= (model.strength + context_customers).take(context_idx)


def _score_block(
    parcels: pa.Table, roots: Sequence[_RootState], model: PitmanYor, n_shards: int
) -> pa.Table:
    block = _Block(parcels, n_shards)
    n_tokens, n_types, _, _ = roots[0]
    stats, stats_idx = block.seatings(1 + 4 * len(roots))
    counts = stats[0][stats_idx]
    samples = np.split(stats[1:], len(roots))
    probabilities = []
    for root, (customers, tables, _, _) in zip(roots, samples):
        weight = customers - model.discounts[0] * tables
        unigram_probs = _predict_probability(
            weight, root.customers, root.tables, 1 / (n_types + 1), model, 1
        )
        probabilities.append(unigram_probs.take(stats_idx))
    for level, discount in zip(model.levels[1:], model.discounts[1:]):
        block.lengthen()
        lower_order_samples = samples
        context_idx = np.roll(stats_idx, 1)
        stats, stats_idx = block.seatings(1 + 4 * len(roots))
        samples = np.split(stats[1:], len(roots))
        short_context_idx = np.flatnonzero(~block.has_gram)
        for probability, lower_order_seating, seating in zip(
            probabilities, lower_order_samples, samples
        ):
            (customers, tables, _, _), backoff_probs = (
                seating,
                probability[short_context_idx],
            )
            weight = (customers - discount * tables).take(stats_idx)
            _update_probabilities(
                probability, weight, lower_order_seating, context_idx, model, level
            )
            probability[short_context_idx] = backoff_probs
    token_metrics = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10((counts + 1) / (n_tokens + n_types + 1)),
        "score": np.log10(sum(probabilities) / len(roots)),
    }
    doc_starts = sizes_to_offsets(block.sizes)[:-1]
    doc_columns = {
        "doc_rank": block.ranks,
        "trained": block.trains[doc_starts],
        "n_tokens": block.sizes,
    }
    return pa.table(
        doc_columns
        | {k: np.add.reduceat(v, doc_starts) for k, v in token_metrics.items()}
    )


def _sum_amounts_by_kind(parcels: DataFrame, *kinds: str) -> list[int]:
    sums = dict(filter_by_kind(parcels, *kinds).groupBy("kind").sum("amount").collect())
    return [sums.get(kind, 0) for kind in kinds]


class _RestaurantFranchise:
    """Distributed model state: the materialized text blocks and n-gram shards of one corpus."""

    def __init__(
        self, workspace: Workspace, texts: DataFrame, model: PitmanYor, block_bytes: int
    ):
        self._work, self._model = workspace, model
        n_shards = count_blocks(texts, _BLOCKS_PER_SHARD * block_bytes)
        self._settings = {"model": model, "n_shards": n_shards}
        encode = partial(_encode_blocks, block_bytes=block_bytes, n_shards=n_shards)
        encoded = workspace.store(texts.mapInArrow(encode, MESSAGE_SCHEMA), "kind")
        self._blocks = filter_by_kind(encoded, "documents", "tokens")
        self._numbered = {
            1: self._step([filter_by_kind(encoded, "grams")], _index_ngrams, level=1)
        }
        workspace.discard(encoded, kind="grams")
        for level in model.levels[1:]:
            request_ngrams = partial(
                _request_level_ngrams, level=level, n_shards=n_shards
            )
            ngrams = apply_per_receiver([self._blocks, *self._ids()], request_ngrams)
            self._numbered[level] = self._step([ngrams], _index_ngrams, level=level)
        self.n_tokens, self._n_types = _sum_amounts_by_kind(
            self._numbered[1], "n_tokens", "n_types"
        )

    def _ids(self) -> list[DataFrame]:
        return [
            filter_by_kind(messages, f"ids{level}")
            for level, messages in self._numbered.items()
        ]

    def _step(
        self, parcels: Sequence[DataFrame], handler: Callable, **kwargs: object
    ) -> DataFrame:
        messages = apply_per_receiver(
            parcels, partial(handler, **kwargs, **self._settings)
        )
        return self._work.store(messages, "kind")

    def sample(self) -> tuple[list[DataFrame], list[_RootState]]:
        """Run the Gibbs sampler and return the shard and root seatings sampled after burn-in."""
        model = self._model
        workspace = self._work
        levels = list(self._model.levels)
        # Start with a pass from the lowest order up to initialize every level's rates.
        burn_in_schedule = levels[:-1] + levels[::-1] * model.burn_in
        root = _RootState(self.n_tokens, self._n_types, self.n_tokens, self._n_types)
        latest = dict(self._numbered)
        samples = []
        roots = []
        for turn, level in enumerate(burn_in_schedule + levels[::-1] * model.samples):
            messages = [filter_by_kind(self._numbered[level], "cells", "links")]
            for adjacent_level, kind in (
                (level + 1, "shortfalls"),
                (level - 1, "rates"),
            ):
                messages += (
                    [filter_by_kind(latest[adjacent_level], kind)]
                    if adjacent_level in latest
                    else []
                )
            for stale_kind in ("shortfalls", "rates"):
                workspace.discard(latest[level], kind=stale_kind)
            is_sample = turn >= len(burn_in_schedule)
            step_kwargs = {
                "level": level,
                "turn": turn,
                "is_sample": is_sample,
                "root": root,
            }
            latest[level] = self._step(messages, _resample_seating, **step_kwargs)
            if level == 1:
                deltas = _sum_amounts_by_kind(
                    latest[1], "fewer_customers", "fewer_tables"
                )
                root = _RootState(
                    *root[:2], *(self.n_tokens - delta for delta in deltas)
                )
            if is_sample:
                samples.append(filter_by_kind(latest[level], f"sample{level}"))
                roots += [root] if level == 1 else []
        for consumed_kind in ("shortfalls", "rates", "cells", "links"):
            workspace.discard(
                *latest.values(), *self._numbered.values(), kind=consumed_kind
            )
        return samples, roots

    def score(
        self, samples: Sequence[DataFrame], roots: Sequence[_RootState], wave: int
    ) -> DataFrame:
        """Score the documents in the blocks assigned to ``wave``."""
        in_wave = pmod(xxhash64("receiver"), lit(_SCORING_WAVES)) == wave
        blocks, *ids = (
            messages.filter(in_wave) for messages in (self._blocks, *self._ids())
        )
        # The ids a shard sent to a block identify the seatings it needs, so reuse them as requests.
        requests = [
            df.withColumns({"receiver": df.sender, "sender": df.receiver}) for df in ids
        ]
        seatings = apply_per_receiver(
            [*samples, *requests], partial(_send_seatings, model=self._model)
        )
        return apply_per_receiver(
            [blocks, *ids, seatings],
            partial(_score_block, roots=roots, **self._settings),
            "doc_rank bigint, trained boolean, n_tokens bigint, n_known bigint, "
            "base_score double, score double",
        )


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    model: PitmanYor = TRIGRAMS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``training`` is true (default: all) and score every document.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. The root
    base distribution is uniform over the training vocabulary plus one unknown type. Returns one row
    per input row with only these columns: ``doc_id``, ``trained``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, the log10 probabilities ``base_score`` (unigrams
    with add-one smoothing) and ``score``, and ``perplexity``.

    A null or empty text contains only the end token, texts are never truncated, and duplicate rows
    each count toward training. With no training documents, all scores are 0. Sampling is
    deterministic for a given seed and input partitioning.
    """
    is_training = lit(True) if training is None else training.eqNullSafe(True)
    texts = docs.select(
        id_to_rank("doc_id").alias("doc_rank"),
        is_training.alias("trains"),
        text_or_empty().alias("text"),
    )
    with Workspace(docs.sparkSession) as workspace:
        franchise = _RestaurantFranchise(workspace, texts, model, block_bytes)
        seatings = franchise.sample()
        wave_scores = [
            workspace.keep(franchise.score(*seatings, wave))
            for wave in range(_SCORING_WAVES)
        ]
    return reduce(DataFrame.union, wave_scores).select(
        rank_to_id("doc_rank").alias("doc_id"),
        "trained",
        "n_tokens",
        "n_known",
        lit(franchise.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
