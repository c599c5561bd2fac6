"""Hand-encoded SentencePiece model files and variants of the public model."""

import os
import struct
from pathlib import Path

from speedspan.llm.piece_model import DEFAULT_MODEL, ModelType, PieceType


def load_public_model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


def as_unigram(model: bytes) -> bytes:
    return model + _encode_field(2, _encode_field(3, ModelType.UNIGRAM))


def with_normalizer(model: bytes, normalizer_spec: bytes) -> bytes:
    return model + _encode_field(3, normalizer_spec)


def build_model_bytes(
    scores: dict[str, float],
    algorithm: ModelType = ModelType.UNIGRAM,
    byte_fallback: bool = False,
    dummy_prefix: bool = True,
    squeeze_spaces: bool = False,
    character_map: bytes = b"",
    kind: PieceType = PieceType.NORMAL,
) -> bytes:
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [
        (text, score, kind if index else PieceType.NORMAL)
        for index, (text, score) in enumerate(scores.items())
    ]
    messages = (
        _encode_field(1, text.encode())
        + _encode_field(2, float(score))
        + _encode_field(3, kind)
        for text, score, kind in pieces
    )
    piece_fields = (_encode_field(1, message) for message in messages)
    trainer_spec = _encode_field(3, algorithm) + _encode_field(35, byte_fallback)
    normalizer_spec = (
        _encode_field(2, character_map)
        + _encode_field(3, dummy_prefix)
        + _encode_field(4, squeeze_spaces)
    )
    return (
        b"".join(piece_fields)
        + _encode_field(2, trainer_spec)
        + _encode_field(3, normalizer_spec)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
