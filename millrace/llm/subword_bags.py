"""A bag-of-subwords text classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is represented by itself and its character n-grams, so an unseen misspelling shares most
of its embeddings with the correct spelling. A text is the average of its word vectors, which a
linear softmax layer maps to class probabilities. Both layers are trained jointly.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    as_bytes,
    sizes_to_offsets,
    hash_ranges,
    sizes_to_group_ids,
    concat_ranges,
    split_words,
)

NGRAM_SIZES = range(3, 7)

# Symbols commonly substituted for letters (@, $, *) are not treated as separators.
_SEPARATORS = bytes(
    b for b in range(128) if not chr(b).isalnum() and chr(b) not in "@$*"
)
# Added to each text's word count so that a single word cannot dominate a very short text.
_SMOOTHING_WORDS = 50
_ADAM_DECAYS = 0.9, 0.99


class Bags(NamedTuple):
    """A sparse COO matrix where ``share`` is the weight of subword ``slot`` in text ``row``."""

    row: np.ndarray
    slot: np.ndarray
    share: np.ndarray
    n_rows: int


class Words:
    """A batch of texts split into words, with the subword hashes of each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.sizes = split_words(texts, _SEPARATORS)
        words = words.dictionary_encode()
        self._codes = words.indices.to_numpy()
        self._n_distinct = len(words.dictionary)
        prefix, suffix, sep = pa.array([b"<", b">", b""], pa.large_binary())
        data, offsets = as_bytes(
            pc.binary_join_element_wise(prefix, words.dictionary, suffix, sep)
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        word_starts = np.searchsorted(char_offsets, offsets)
        lengths = np.diff(word_starts)
        long_words = np.flatnonzero(lengths > NGRAM_SIZES[-1])
        word_ids = [long_words]
        hashes = [hash_ranges(data, offsets[long_words], np.diff(offsets)[long_words])]
        for size in NGRAM_SIZES:
            counts = np.maximum(lengths - size + 1, 0)
            starts = concat_ranges(word_starts[:-1], counts)
            word_ids.append(sizes_to_group_ids(counts))
            hashes.append(
                hash_ranges(
                    data,
                    char_offsets[starts],
                    char_offsets[starts + size] - char_offsets[starts],
                )
            )
        self._owner = np.concatenate(word_ids)
        self._hashes = np.concatenate(hashes).view(np.int64)

    def tally(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subwords and their counts for labels 0 and 1. A word counts once per text."""
        pairs = pd.unique(
            sizes_to_group_ids(self.sizes) * self._n_distinct + self._codes
        )
        rows, word_ids = np.divmod(pairs, max(self._n_distinct, 1))
        codes, subwords = pd.factorize(self._hashes)
        word_counts = (
            np.bincount(word_ids[labels[rows] == k], minlength=self._n_distinct)
            for k in (0, 1)
        )
        return subwords, *(
            np.bincount(codes, counts[self._owner]).astype(float)
            for counts in word_counts
        )

    def bags(self, vocabulary: np.ndarray) -> Bags:
        """Vectorize the texts as bags of subwords. Out-of-vocabulary subwords contribute zero."""
        vocab_indices = pd.Index(vocabulary).get_indexer(self._hashes)
        matched_word_ids = self._owner[vocab_indices >= 0]
        slots = vocab_indices[vocab_indices >= 0][
            np.argsort(matched_word_ids, kind="stable")
        ]
        n_slots = np.bincount(matched_word_ids, minlength=self._n_distinct)
        positions = np.flatnonzero(n_slots[self._codes])
        word_ids = self._codes[positions]
        rows = np.repeat(sizes_to_group_ids(self.sizes)[positions], n_slots[word_ids])
        cells = (
            rows * len(vocabulary)
            + slots[
                concat_ranges(sizes_to_offsets(n_slots)[word_ids], n_slots[word_ids])
            ]
        )
        cells, counts = np.unique(cells, return_counts=True)
        row_indices, vocab_indices = np.divmod(cells, max(len(vocabulary), 1))
        return Bags(
            row_indices,
            vocab_indices,
            counts / (self.sizes[row_indices] + _SMOOTHING_WORDS),
            len(self.sizes),
        )


@dataclass(frozen=True)
class Classifier:
    """A vocabulary of subword hashes, one embedding per subword, and the softmax layer."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return one row of class probabilities per text."""
        # Both layers are linear, so project the subwords before averaging, which is much cheaper.
        subword_logits = (self.embeddings @ self.weights).T
        logits = [
            np.bincount(bags.row, bags.share * x[bags.slot], bags.n_rows)
            for x in subword_logits
        ]
        logits = np.stack(logits, axis=1) + self.biases
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self.probabilities(Words(texts).bags(self.vocabulary))[:, 1]


def train(
    vocabulary: np.ndarray,
    bags: Bags,
    labels: np.ndarray,
    embedding_dim: int = 16,
    epochs: int = 300,
    weight_decay: float = 1.0,
    seed: int = 0,
) -> Classifier:
    """Minimise cross-entropy with Adam, applying ``weight_decay`` to both layers."""
    rng = np.random.default_rng(seed)
    targets = np.eye(2)[labels]
    # The bag weights are small, so the embeddings are scaled up to compensate.
    scales = (_SMOOTHING_WORDS, 1.0, 1.0)
    model = Classifier(
        vocabulary,
        np.zeros((len(vocabulary), embedding_dim)),
        rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2)),
        np.log(targets.sum(0) + [1.0, 0.1]),
    )
    parameters = (model.embeddings, model.weights, model.biases)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for epoch in range(1, epochs + 1):
        errors = model.probabilities(bags) - targets
        weighted_errors = (bags.share * error[bags.row] for error in errors.T)
        subword_grads = np.stack(
            [np.bincount(bags.slot, e, len(vocabulary)) for e in weighted_errors],
            axis=1,
        )
        gradients = (
            subword_grads @ model.weights.T
            + weight_decay * model.embeddings / scales[0] ** 2,
            model.embeddings.T @ subword_grads + weight_decay * model.weights,
            errors.sum(0),
        )
        learning_rate = 0.05 * (1 - epoch / (epochs + 1))
        for parameter, gradient, moment, scale in zip(
            parameters, gradients, moments, scales
        ):
            for i, beta in enumerate(_ADAM_DECAYS):
                weight = (1 - beta) / (1 - beta**epoch)
                moment[i] += weight * (gradient ** (i + 1) - moment[i])
            parameter -= (
                learning_rate * scale * moment[0] / (np.sqrt(moment[1]) + 1e-12)
            )
    return model
