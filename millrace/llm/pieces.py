"""SentencePiece vocabulary loading and batch word segmentation with shared-prefix Viterbi.

The Viterbi state after a prefix of a word depends only on that prefix. Sorted words are the leaves
of their trie from left to right, so a single stack of states, truncated to the common prefix with
the previous word, traverses the trie depth-first and computes each node once.

A unigram model selects the highest-scoring path. A byte-pair encoding (BPE) model has exactly one
valid path, regardless of its score: the one in which every pair of adjacent pieces, encoded in
isolation, yields the same two pieces (Berglund and van der Merwe, 2023). All other transitions are
disallowed for BPE.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

# The whitespace marker, piece type codes and model type codes used in the model file.
_SPACE_MARK = "▁"
_NORMAL_PIECE, _USER_PIECE, _BYTE_PIECE = 1, 4, 6
_UNIGRAM_MODEL, _BYTE_PAIR_MODEL = 1, 2
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


@dataclass(frozen=True)
class Vocabulary:
    """The id and score of each text piece, plus the ids of the 256 byte-fallback pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    merges_pairs: bool
    prefixes_space: bool = True

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a lossless model, i.e. one with byte fallback and no normalisation."""
        fields = list(_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        pieces, byte_ids = {}, {}
        for piece_id, entry in enumerate(entries):
            text = entry[1].decode()
            piece_type = entry.get(3, _NORMAL_PIECE)
            if piece_type == _BYTE_PIECE:
                byte_ids[int(text[1:-1], 16)] = piece_id
            elif piece_type == _NORMAL_PIECE:
                (score,) = struct.unpack("<f", entry.get(2, bytes(4)))
                pieces[text.replace(_SPACE_MARK, " ")] = piece_id, score
            elif piece_type == _USER_PIECE:
                raise ValueError(f"{path} has user-defined pieces")
        model_type = trainer.get(3, _UNIGRAM_MODEL)
        charsmap = normalizer.get(2)
        trims_spaces = normalizer.get(4, True)
        if (
            model_type > _BYTE_PAIR_MODEL
            or charsmap
            or trims_spaces
            or len(byte_ids) < 256
        ):
            raise ValueError(f"{path} is not a lossless unigram or byte-pair model")
        ordered_ids = tuple(byte_ids[byte] for byte in range(256))
        return cls(
            pieces,
            ordered_ids,
            model_type == _BYTE_PAIR_MODEL,
            bool(normalizer.get(3, True)),
        )

    def __post_init__(self) -> None:
        if any(" " in piece.lstrip(" ") for piece in self.pieces):
            raise ValueError("pieces must not reach across words")

    def spellings(self) -> dict[int, bytes]:
        """Map each token id to its bytes. Control tokens have no bytes and are omitted."""
        texts = {piece_id: text.encode() for text, (piece_id, _) in self.pieces.items()}
        return texts | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }


class Segmenter:
    """Splits words into pieces. A word is its leading spaces plus the text up to the next space."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._scores = {text: score for text, (_, score) in vocabulary.pieces.items()}
        suffixes = (text[start:] for text in self._scores for start in range(len(text)))
        self._endings = dict.fromkeys(suffixes) | self._scores
        self._unknown_score = min(self._scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._apart: dict[str, dict[str, bool]] = defaultdict(dict)
        self._n_pairs = 0

    def _may_follow(self, left: str, right: str) -> bool:
        if self._n_pairs >= _PAIR_CACHE_SIZE:
            self._apart.clear()
            self._n_pairs = 0
        self._n_pairs += 1
        is_valid = self._apart[left][right] = self._stay_apart(left, right)
        return is_valid

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE-encoding ``left + right`` yields exactly these pieces."""
        parts = list(left + right)
        get_score = self._scores.get
        no_merge = -math.inf
        pair_scores = [get_score(a + b, no_merge) for a, b in zip(parts, parts[1:])]
        boundary = len(left) - 1
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            i = pair_scores.index(best_score)
            if i == boundary:
                return False
            boundary -= i < boundary
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], no_merge)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], no_merge)
        return len(parts) == 1 + bool(left)

    def _step(
        self, word: str, end: int, states: list[tuple[float, str]]
    ) -> tuple[float, str]:
        """Return the best score of ``word[:end]`` and its last piece (empty if unknown)."""
        best = None
        suffixes = self._endings
        is_bpe = self._vocabulary.merges_pairs
        start = end - 1
        while start >= 0 and (piece := word[start:end]) in suffixes:
            if (score := suffixes[piece]) is not None:
                prefix_score, prev_piece = states[start]
                if is_bpe:
                    is_valid = self._apart[prev_piece].get(piece)
                    if (
                        is_valid
                        or is_valid is None
                        and self._may_follow(prev_piece, piece)
                    ):
                        return prefix_score + score, piece
                elif best is None or prefix_score + score >= best[0]:
                    best = prefix_score + score, piece
            start -= 1
        return best or (states[end - 1][0] + self._unknown_score, "")

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with its piece ids, sorted by word."""
        pieces = self._vocabulary.pieces
        byte_ids = self._vocabulary.byte_ids
        states, prev_word = [(0.0, "")], ""
        for word in sorted(words):
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                states.append(self._step(word, end, states))
            ids, end, prev_word = [], len(word), word
            while end:
                piece = states[end][1]
                if piece:
                    ids.append(pieces[piece][0])
                else:
                    ids.extend(
                        byte_ids[byte] for byte in reversed(word[end - 1].encode())
                    )
                end -= len(piece) or 1
            yield word, ids[::-1]
