"""Load a SentencePiece vocabulary from its model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Protobuf enum values: piece types, then model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
PIECES, TRAINER, NORMALISER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM = 3
REWRITING_RULES, ADDS_SPACE, SQUEEZES_SPACES = 2, 3, 4


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary indexed by piece id, with space marks replaced by spaces. Unknown characters use byte fallback."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    adds_space: bool

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a lossless unigram or BPE model. Requires byte fallback, no text normalisation and no custom pieces."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer_spec, normaliser_spec = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER, NORMALISER)
        )
        model = cls(
            pieces=tuple(
                entry[TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(entry.get(KIND, NORMAL) for entry in entries),
            algorithm=trainer_spec.get(ALGORITHM, UNIGRAM),
            adds_space=bool(normaliser_spec.get(ADDS_SPACE, True)),
        )
        normalises_text = normaliser_spec.get(REWRITING_RULES) or normaliser_spec.get(
            SQUEEZES_SPACES, True
        )
        is_lossless = len(model.ids_of(BYTE)) == 256 and not normalises_text
        if (
            not is_lossless
            or model.algorithm not in (UNIGRAM, BPE)
            or {USER_DEFINED, UNUSED} & set(model.kinds)
        ):
            raise ValueError(
                f"{path} is not a lossless unigram or BPE model without custom pieces"
            )
        return model

    def ids_of(self, kind: int) -> list[int]:
        """Return the ids of all pieces of the given kind. Byte pieces are ordered by byte value."""
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each piece."""
        special_surfaces = {UNKNOWN: " ⁇ ".encode(), CONTROL: b""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(kind, piece.encode())
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 127) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 128:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
