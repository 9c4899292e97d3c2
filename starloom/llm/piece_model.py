"""Parse a SentencePiece model file into the piece table used to build the lattice."""

import functools
import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa

from starloom.errors import ConfigurationError

DEFAULT_MODEL = "piece_bpe_32k.model"
# Model files encode a space as this character. Parsed pieces use plain spaces instead.
SPACE_MARK = "▁"
# Each merge is packed into an integer that sorts by rank, then end position, then length.
MERGE_END_UNIT = 1 << 12
_MERGE_RANK_UNIT = 1 << 32

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIMS_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
# Append to a serialized model to override its normalizer setting and disable the dummy prefix.
_NO_DUMMY_PREFIX = bytes([_NORMALIZER << 3 | 2, 2, _DUMMY_PREFIX << 3, 0])
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model that loses no text: it has byte fallback and does not normalize."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    adds_space: bool
    serialized: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("pass the path of a model or set TOKENIZER_DIR")
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        return cls.parse(model_path.read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized model, rejecting unsupported features that would produce wrong ids."""
        model = _parse_proto_fields(serialized)
        trainer, normalizer = (
            _parse_singular_fields(b"".join(model[field]))
            for field in (_TRAINER, _NORMALIZER)
        )
        pieces = tuple(
            Piece(
                entry[_TEXT].decode().replace(SPACE_MARK, " "),
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
                entry.get(_KIND, _NORMAL),
            )
            for entry in map(_parse_singular_fields, model[_PIECES])
        )
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        unsupported = {
            "a word or character algorithm": algorithm not in (_UNIGRAM, _BPE),
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "normalization": normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_TRIMS_SPACES, True),
            "user-defined or unused pieces": any(
                piece.kind not in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)
                for piece in pieces
            ),
        }
        if violations := [
            feature for feature, is_present in unsupported.items() if is_present
        ]:
            raise ConfigurationError(f"cannot use a model with {', '.join(violations)}")
        return cls(
            pieces,
            algorithm == _BPE,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            serialized,
        )

    def for_single_words(self) -> bytes:
        """Return the serialized model with the dummy prefix (leading space) disabled."""
        return self.serialized + _NO_DUMMY_PREFIX

    def unknown_id(self) -> int:
        """Return the id of the unknown (out-of-vocabulary) piece."""
        return [piece.kind for piece in self.pieces].index(_UNKNOWN)

    def unknown_cost(self) -> float:
        """Return the unigram path cost of an out-of-vocabulary character."""
        return _UNKNOWN_PENALTY - min(piece.score for piece in self.pieces)

    def byte_ids(self) -> list[int]:
        """Return the piece ids for byte values 0 to 255."""
        ids = {
            piece.text: id_
            for id_, piece in enumerate(self.pieces)
            if piece.kind == _BYTE
        }
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by id."""
        special_surfaces = {_UNKNOWN: _UNKNOWN_TEXT, _CONTROL: ""}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == _BYTE
                else special_surfaces.get(kind, text).encode()
            )
            for text, _, kind in self.pieces
        ]

    @functools.cached_property
    def table(self) -> pa.Table:
        """The `piece`, `id` and `cost` of every piece available for segmentation.

        The cost is the negated score for unigram, or the merges that build the piece for BPE.
        """
        vocab = {
            piece.text: id_
            for id_, piece in enumerate(self.pieces)
            if piece.kind == _NORMAL
        }
        costs = {text: -self.pieces[id_].score for text, id_ in vocab.items()}
        if self.is_bpe:
            rank_by_cost = {
                cost: rank for rank, cost in enumerate(sorted(set(costs.values())))
            }
            ranks = {text: rank_by_cost[cost] for text, cost in costs.items()}
            costs = {text: _compute_merges(text, ranks) for text in vocab}
        columns = {"piece": list(vocab), "id": pa.array(vocab.values(), pa.int32())}
        cost_type = pa.list_(pa.int64()) if self.is_bpe else pa.float64()
        return pa.table(
            {**columns, "cost": pa.array(costs.values(), cost_type)}
        ).drop_null()


def _compute_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece from its characters, or None if unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        spans = zip(boundaries, boundaries[1:], boundaries[2:], strict=False)
        candidates = [
            (ranks[piece[a:c]], a, b, c) for a, b, c in spans if piece[a:c] in ranks
        ]
        if not candidates:
            return None
        rank, start, middle, end = min(candidates)
        boundaries.remove(middle)
        merges.append(rank * _MERGE_RANK_UNIT + end * MERGE_END_UNIT + end - start)
    if merges != sorted(merges):
        raise ConfigurationError(
            f"the piece {piece!r} outranks a piece that it is made of"
        )
    return merges


def _parse_proto_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers and byte strings, keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _parse_singular_fields(message: bytes) -> dict:
    return {field: values[-1] for field, values in _parse_proto_fields(message).items()}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
