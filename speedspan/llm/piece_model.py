"""SentencePiece model parsing (without a protobuf dependency) and text normalization."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Regex, normalizers

from speedspan.llm.batches import flatten_bytes
from speedspan.llm.words import Words, build_words
from speedspan.sinks.filesystem import FileSystem

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
# A unigram model scores an unknown character as its lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class ModelType(IntEnum):
    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


# Field numbers from the public protobuf schema: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by piece ID, and its encoding settings."""

    pieces: list[Piece] = field(repr=False)
    algorithm: ModelType
    byte_fallback: bool
    character_map: bytes = field(repr=False)
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized model. Raises ValueError if it is corrupt or uses unsupported settings."""
        fields = list(_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        model = cls(
            pieces=[
                _parse_piece(value)
                for field_number, value in fields
                if field_number == _PIECES
            ],
            algorithm=ModelType(trainer_spec.get(_ALGORITHM, ModelType.UNIGRAM)),
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK, False)),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )
        piece_types = {piece.kind for piece in model.pieces}
        if not {PieceType.NORMAL, PieceType.UNKNOWN} <= piece_types:
            raise ValueError(
                "not a SentencePiece model: it lacks normal pieces or the unknown piece"
            )
        if model.algorithm not in (ModelType.UNIGRAM, ModelType.BPE):
            raise ValueError(f"{model.algorithm.name} models are not supported")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("only models that mark the start of a word are supported")
        if piece_types & {PieceType.USER_DEFINED, PieceType.UNUSED}:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return model

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == PieceType.UNKNOWN
        )

    def scores(self) -> dict[str, float]:
        """Return the score of each normal piece. Control and byte pieces never match literal input text."""
        return {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }

    def keeps_words_apart(self) -> bool:
        """Return whether every run of space markers starts a new token, so words can be encoded independently."""
        vocab = self.scores()
        return SPACE_MARKER in vocab and not any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in vocab
        )

    def cleaning_steps(self) -> list[normalizers.Normalizer]:
        """Return the normalizers that run before spaces are replaced with the space marker."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
            ]
        return steps


class WordSplitter:
    """Pre-tokenizer that normalizes texts and splits them at boundaries no piece can span.

    A word is a run of spaces plus the characters up to the next space; spaces represent the space marker.
    If the model has pieces that span words, each text is treated as a single word.
    """

    def __init__(self, model: PieceModel):
        steps = model.cleaning_steps()
        self._cleaner = normalizers.Sequence(steps) if steps else None
        self._prefix = " " * model.dummy_prefix
        self._at_spaces = model.keeps_words_apart()

    def __call__(self, texts: pa.Array) -> Words:
        if self._cleaner is not None:
            texts = pa.array(
                [self._cleaner.normalize_str(text.as_py()) for text in texts],
                pa.string(),
            )
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._prefix),
        )
        data, offsets = flatten_bytes(pc.replace_substring(prefixed, SPACE_MARKER, " "))
        is_separator = (data == ord(" ")) & self._at_spaces
        is_word_start = is_separator.copy()
        is_word_start[1:] &= ~is_separator[:-1]
        is_word_start[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(is_word_start)
        return build_words(data, starts, starts, offsets)


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model file from any Spark-supported file system. Defaults to the model in ``TOKENIZER_DIR``."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    fs = FileSystem(spark, path)
    if fs.size(path) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is too large to send to every task: over {MAX_MODEL_BYTES} bytes"
        )
    return fs.read_bytes(path)


def disable_normalisation(serialized: bytes) -> bytes:
    """Return the model with normalization disabled. In protobuf, appended fields override earlier ones."""
    overrides = bytes(
        [
            _CHARACTER_MAP << 3 | 2,
            0,
            _DUMMY_PREFIX << 3,
            False,
            _SQUEEZE_SPACES << 3,
            False,
        ]
    )
    return serialized + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields.get(_TEXT, b"").decode(),
        score,
        fields.get(_KIND, PieceType.NORMAL.value),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message. Varints are ints; all other values are bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        match wire_type:
            case 0:
                value, offset = _read_varint(message, offset)
                yield field_number, value
                continue
            case 1:
                length = 8
            case 2:
                length, offset = _read_varint(message, offset)
            case 5:
                length = 4
            case _:
                raise ValueError(f"not a SentencePiece model: wire type {wire_type}")
        if offset + length > len(message):
            raise ValueError("not a SentencePiece model: a field is cut off")
        yield field_number, message[offset : offset + length]
        offset += length


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model: a number is cut off")
