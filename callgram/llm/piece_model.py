"""A SentencePiece BPE vocabulary and an exact backtracking encoder for it.

BPE merging produces the only tokenisation in which all adjacent tokens are *compatible*: running BPE on just their
characters gives the same two tokens (van Antwerpen and Neubeck, 2024). The encoder therefore takes the longest
piece that is compatible with the previous token. If there is none, it backtracks and marks the position as failed,
so that no position is explored twice.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick

# SentencePiece encodes a space as this character. This module stores pieces and texts with plain spaces.
SPACE_MARK = "▁"

# Piece types, as numbered in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Model settings this encoder requires, as name: (message, field, protobuf default, required value).
_REQUIRED_SETTINGS = {
    "model_type": (2, 3, 1, 2),
    "treat_whitespace_as_suffix": (2, 24, 0, 0),
    "byte_fallback": (2, 35, 0, 1),
    "precompiled_charsmap": (3, 2, b"", b""),
    "add_dummy_prefix": (3, 3, 1, 1),
    "remove_extra_whitespaces": (3, 4, 1, 0),
    "escape_whitespaces": (3, 5, 1, 1),
}

_PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a vocabulary indexed by id, with their merge ``scores`` and ``kinds``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    end_id: int
    unknown_surface: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Read a ``.model`` file. It must be a BPE model with byte fallback that normalises only spaces."""
        with open(path, "rb") as file:
            fields = list(_fields(file.read()))
        specs = {2: {}, 3: {}} | {
            field_number: dict(_fields(value))
            for field_number, value in fields
            if field_number in (2, 3)
        }
        for name, (message, field, default, required) in _REQUIRED_SETTINGS.items():
            if specs[message].get(field, default) != required:
                raise ValueError(
                    f"The setting {name} of the model '{path}' is not supported."
                )
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        kinds = tuple(entry.get(3, NORMAL) for entry in entries)
        if set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(
                f"The user-defined or unused pieces of the model '{path}' are not supported."
            )
        return cls(
            pieces=tuple(
                entry[1].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=kinds,
            end_id=specs[2].get(42, 2),
            unknown_surface=specs[2].get(44, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces of the given kind."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


class BacktrackingEncoder:
    """Encodes normalised text to the same token ids as standard BPE merging."""

    def __init__(self, model: PieceModel):
        self._ids = model.ids_of(NORMAL)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in model.ids_of(BYTE).items()
        }
        self._matcher = ahocorasick.Automaton()
        for piece in self._ids:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._shorter = {
            piece: self._longest_prefix(piece) for piece in self._ids if len(piece) > 1
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids. Out-of-vocabulary characters fall back to the ids of their UTF-8 bytes."""
        # Matches are ordered by end index, so the last one to start at a position is the longest.
        longest_match = [None] * (len(text) + 1)
        for last_idx, piece in self._matcher.iter(text):
            longest_match[last_idx + 1 - len(piece)] = piece

        failed = bytearray(len(text) // 8 + 1)
        tokens = [""]
        position = 0
        piece = longest_match[0] or text[:1]
        while position < len(text):
            end = position + len(piece)
            if not piece:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(tokens[-1])
                piece = self._shorter.get(tokens.pop(), "")
            elif failed[end >> 3] >> (end & 7) & 1 or not self._compatible(
                tokens[-1], piece
            ):
                piece = self._shorter.get(piece, "")
            else:
                tokens.append(piece)
                position = end
                piece = longest_match[end] or text[end : end + 1]

        ids = []
        for token in tokens[1:]:
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._byte_ids[byte] for byte in token.encode())
        return ids

    def _longest_prefix(self, piece: str) -> str:
        """Return the piece's longest proper prefix in the vocabulary, falling back to its first character."""
        return next(
            (
                piece[:size]
                for size in range(len(piece) - 1, 1, -1)
                if piece[:size] in self._ids
            ),
            piece[0],
        )

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether BPE on two tokens' characters (highest score first, then leftmost) reproduces both tokens."""
        symbols, scores = list(left + right), self._scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            i = min(merges)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a Protocol Buffers message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[position : position + size]
            position += size
