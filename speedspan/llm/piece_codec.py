"""SentencePiece encoding and decoding using the multithreaded ``tokenizers`` library.

The model file is converted to an equivalent ``tokenizers`` tokenizer. When no piece crosses a word
boundary, each task encodes every distinct word once with both that tokenizer and SentencePiece, then
assembles documents from the encoded words. This verifies parity for every word of every document at
a fraction of the cost of encoding all text twice.
"""

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, models, normalizers, pre_tokenizers

from speedspan.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
)
from speedspan.llm.corpus import doc_id, valid_text
from speedspan.llm.piece_model import (
    SPACE_MARKER,
    UNKNOWN_PENALTY,
    ModelType,
    PieceType,
    Piece,
    PieceModel,
    WordSplitter,
    disable_normalisation,
)
from speedspan.llm.words import WordCache

UNKNOWN_SURFACE = " ⁇ "

_ENCODING_SCHEMA = "struct<ids: array<int>, parity: boolean, round_trip: boolean>"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode_documents(docs: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens`` and two checks for every row, including duplicates and null ids.

    ``parity`` is true if SentencePiece produces the same ids for every word. ``round_trip`` is true if
    the ids decode to the original text, which normalisation or a literal space marker can prevent.
    Empty or null text yields no ids and passes both. Each task uses ``threads`` threads; there is no shuffle.
    """
    PieceModel.parse(model)
    encoding = map_slices(
        valid_text(), _ENCODING_SCHEMA, lambda: BatchEncoder(model, threads)
    )
    return docs.select(doc_id(), encoding.alias("encoding")).select(
        "doc_id",
        "encoding.ids",
        F.size("encoding.ids").cast("long").alias("n_tokens"),
        "encoding.parity",
        "encoding.round_trip",
    )


def decode_documents(encoded_docs: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null ``ids`` array decodes to an empty string. Null or out-of-vocabulary ids decode as the unknown piece.
    """
    PieceModel.parse(model)
    ids = F.coalesce(F.col("ids"), F.array()).cast("array<int>")
    text = map_slices(ids, "string", lambda: BatchDecoder(PieceModel.parse(model)))
    return encoded_docs.select(doc_id(), text.alias("text"))


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Convert the model to a complete ``tokenizers`` tokenizer, which can also be saved as JSON."""
    tokenizer = Tokenizer(
        _build_unigram_model(model)
        if model.algorithm == ModelType.UNIGRAM
        else _build_bpe_model(model)
    )
    # Unlike SentencePiece, Metaspace would omit the prefix when the text starts with a space.
    prefix = [normalizers.Prepend(SPACE_MARKER)] * model.dummy_prefix
    tokenizer.normalizer = normalizers.Sequence([*model.cleaning_steps(), *prefix])
    metaspace = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [metaspace, *_build_byte_piece_splitters(model)]
    )
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Strip(" ", left=int(model.dummy_prefix)),
        ]
    )
    return tokenizer


class BatchEncoder:
    """Encodes an array of texts into token ids, with parity and round-trip check results."""

    def __init__(self, serialized_model: bytes, threads: int):
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(threads > 1).lower(),
            RAYON_NUM_THREADS=str(threads),
        )
        model = PieceModel.parse(serialized_model)
        # The splitter already normalises whole texts, so the words must not be normalised again.
        self._split = WordSplitter(model)
        self._tokenizer = build_tokenizer(model)
        self._tokenizer.normalizer = None
        self._original = SentencePieceProcessor(
            model_proto=disable_normalisation(serialized_model), num_threads=1
        )
        self._decode = BatchDecoder(model)
        self._encodings = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = self._split(texts)
        word_ids, word_parity = self._encodings(words.distinct).flatten()
        ordered_ids = word_ids.take(words.codes)
        ids = pa.ListArray.from_arrays(
            ordered_ids.offsets.take(words.offsets), ordered_ids.values
        )
        cumulative_mismatches = lengths_to_offsets(
            ~word_parity.to_numpy(zero_copy_only=False)[words.codes]
        )[words.offsets]
        checks = [
            pa.array(np.diff(cumulative_mismatches) == 0),
            pc.equal(self._decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(
            [ids, *checks], ["ids", "parity", "round_trip"]
        )

    def _encode_words(self, words: list[str]) -> pa.StructArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]
        parity = pa.array(
            list(map(list.__eq__, ids, self._original.encode(words))), pa.bool_()
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64, len(ids))
        ).astype(np.int32)
        id_lists = pa.ListArray.from_arrays(
            offsets, np.fromiter(itertools.chain.from_iterable(ids), np.int32)
        )
        return pa.StructArray.from_arrays([id_lists, parity], ["ids", "parity"])


class BatchDecoder:
    """Decodes an array of token id lists into texts by concatenating each piece's surface bytes.

    As in SentencePiece, control pieces are dropped, the dummy prefix added during encoding is
    stripped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def __init__(self, model: PieceModel):
        surfaces = [_get_surface_bytes(piece) for piece in model.pieces]
        strip_prefix = model.dummy_prefix or model.squeeze_spaces
        leading_surfaces = [
            _get_surface_bytes(
                piece._replace(
                    text=piece.text.removeprefix(SPACE_MARKER * strip_prefix)
                )
            )
            for piece in model.pieces
        ]
        self._size = len(surfaces)
        self._unknown_id = model.unknown_id
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        # If spaces are collapsed, strip leading markers until the output is non-empty; otherwise strip only one.
        self._opens_text = np.array(
            list(map(bool, leading_surfaces if model.squeeze_spaces else surfaces))
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        doc_offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        non_empty_positions = np.append(np.flatnonzero(self._opens_text[ids]), len(ids))
        prefix_ends = np.minimum(
            non_empty_positions[np.searchsorted(non_empty_positions, doc_offsets[:-1])]
            + 1,
            doc_offsets[1:],
        )
        for start, end in zip(doc_offsets.tolist(), prefix_ends.tolist()):
            ids[start:end] += self._size
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        text_bytes = to_binary_array(data, offsets[doc_offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                text.decode(errors="surrogateescape").translate(
                    _INVALID_BYTE_REPLACEMENTS
                )
                for text in text_bytes.to_pylist()
            )
            return pa.array(list(texts), pa.string())


def _build_unigram_model(model: PieceModel) -> models.Unigram:
    """Build a Unigram model in which only normal pieces match the input text.

    ``tokenizers`` matches every piece by its literal text. Byte pieces must keep their names, so they
    get a prohibitively low score. Control pieces get a trailing space, which never occurs in the input
    once spaces have been replaced with markers.
    """
    penalty_score = min(0.0, *model.scores().values()) - 2 * UNKNOWN_PENALTY

    def to_vocab_entry(piece: Piece) -> tuple[str, float]:
        if piece.kind == PieceType.NORMAL:
            return piece.text, piece.score
        return (
            (piece.text, len(piece.text) * penalty_score)
            if piece.kind == PieceType.BYTE
            else (f"{piece.text} ", 0.0)
        )

    return models.Unigram(
        list(map(to_vocab_entry, model.pieces)), model.unknown_id, model.byte_fallback
    )


def _build_byte_piece_splitters(model: PieceModel) -> list[pre_tokenizers.PreTokenizer]:
    """Build pre-tokenizers that isolate the out-of-vocabulary characters used in byte piece names.

    Even a heavily penalised byte piece would be preferred over unknown characters. Splitting on those
    characters prevents that match without otherwise changing the encoding.
    """
    if model.algorithm != ModelType.UNIGRAM:
        return []
    byte_piece_chars = {
        character
        for piece in model.pieces
        if piece.kind == PieceType.BYTE
        for character in piece.text
    }
    return [
        pre_tokenizers.Split(character, "isolated")
        for character in sorted(byte_piece_chars.difference(*model.scores()))
    ]


def _build_bpe_model(model: PieceModel) -> models.BPE:
    """Build a BPE model, deriving the merge rules because the model file does not store them.

    Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score, highest first.
    """
    scores = model.scores()
    merges = [
        (text[:split_index], text[split_index:])
        for text in sorted(scores, key=scores.get, reverse=True)
        for split_index in range(1, len(text))
        if text[:split_index] in scores and text[split_index:] in scores
    ]
    vocab = {piece.text: piece_id for piece_id, piece in enumerate(model.pieces)}
    unk_token = model.pieces[model.unknown_id].text
    # Disable the per-thread word cache: it outlives the tokenizer and would leak worker memory with each task.
    return models.BPE(
        vocab,
        merges,
        cache_capacity=0,
        unk_token=unk_token,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _get_surface_bytes(piece: Piece) -> bytes:
    match piece.kind:
        case PieceType.CONTROL:
            return b""
        case PieceType.UNKNOWN:
            return UNKNOWN_SURFACE.encode()
        case PieceType.BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        case _:
            return piece.text.replace(SPACE_MARKER, " ").encode()
