"""Executor-side steps of cross-entropy scoring, each run on one document chunk or one n-gram bucket.

Each chunk emits *partial counts* of its n-grams per hash bucket. Each bucket sums them and returns
the corpus-wide *global counts* to every chunk, in the same key order. Counts are stored as
(target, background) pairs, one value per model, and are varint-encoded for the shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from speedspan.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_into_slices,
)
from speedspan.llm.words import WHITE_SPACE_AND_PUNCTUATION, extend_hashes, split_words

CHUNK_SCHEMA = "doc_ids array<long>, in_target array<boolean>, lengths array<long>, words binary, tokens binary"
PARTIAL_COUNTS_SCHEMA = "chunk long, n int, bucket long, keys binary, counts binary"
GLOBAL_COUNTS_SCHEMA = "chunk long, n int, bucket long, counts binary"
GLOBAL_WORD_COUNTS_SCHEMA = (
    f"{GLOBAL_COUNTS_SCHEMA}, size long, target_known long, background_known long"
)
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, target_entropy double, background_entropy double"
)

# The high bits of a hash select its bucket; this many low bytes form its key within the bucket.
_KEY_BYTES = 6
# Sentinel hashes for the end-of-document and out-of-vocabulary tokens.
_END, _UNKNOWN = np.uint64(1), np.uint64(2)


@dataclass(frozen=True)
class NgramModel:
    """Hyperparameters shared by the target and background models.

    The vocabulary consists of words occurring at least ``min_count`` times in the target documents,
    plus an out-of-vocabulary token and an end-of-document token. The unigram probability is
    (count + ``pseudo_count``) / (total tokens + ``pseudo_count`` * vocabulary size). Higher orders use
    (count + ``prior_weight`` * lower-order probability) / (context count + ``prior_weight``).
    """

    order: int = 2
    min_count: int = 2
    pseudo_count: float = 0.5
    prior_weight: float = 500.0

    def __post_init__(self) -> None:
        if (
            min(self.order, self.min_count) < 1
            or min(self.pseudo_count, self.prior_weight) <= 0
        ):
            raise ValueError("all parameters of the model must be positive")


class CorpusStats(NamedTuple):
    """Corpus-wide statistics. Each pair is (target, background)."""

    vocabulary: int
    documents: tuple[int, int]
    words: tuple[int, int]
    known_words: tuple[int, int]


def make_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack ``doc_id``, ``in_target`` and ``text`` into :data:`CHUNK_SCHEMA`. Frequent words get the shortest codes."""
    for batch in batches:
        for row_slice in split_into_slices(batch["text"], chunk_bytes):
            words = split_words(batch["text"][row_slice], WHITE_SPACE_AND_PUNCTUATION)
            frequency_order = np.argsort(-np.bincount(words.codes))
            list_fields = [
                batch["doc_id"][row_slice],
                batch["in_target"][row_slice],
                pa.array(np.diff(words.offsets)),
            ]
            binary_fields = [
                words.distinct_hashes()[frequency_order],
                encode_varints(np.argsort(frequency_order)[words.codes])[0],
            ]
            columns = [
                *(
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in list_fields
                ),
                *(
                    pa.array([values.tobytes()], pa.binary())
                    for values in binary_fields
                ),
            ]
            yield pa.record_batch(
                columns, ["doc_ids", "in_target", "lengths", "words", "tokens"]
            )


def tally_words(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's word counts as :data:`PARTIAL_COUNTS_SCHEMA` rows."""
    for batch in batches:
        for row in range(batch.num_rows):
            chunk = _Chunk(batch.slice(row, 1))
            keys, codes = np.unique(chunk.words, return_inverse=True)
            yield _build_partial_counts(
                chunk.number,
                1,
                keys,
                codes[chunk.codes],
                np.repeat(chunk.in_target, chunk.lengths),
                buckets,
            )


def count_chunk_ngrams(
    row: pa.Table, global_counts: pa.Table, model: NgramModel, buckets: int
) -> pa.Table:
    """Count a chunk's n-grams (n >= 2) as :data:`PARTIAL_COUNTS_SCHEMA`. Global word counts define the vocabulary."""
    chunk = _Chunk(row)
    in_vocab = chunk.word_counts(global_counts)[:, 0] >= model.min_count
    in_target = np.repeat(chunk.in_target, chunk.lengths + 1)
    partial_counts = [
        _build_partial_counts(
            chunk.number, n, *np.unique(ngrams, return_inverse=True), in_target, buckets
        )
        for n, ngrams in chunk.longer_ngrams(in_vocab, model.order)
    ]
    return pa.Table.from_batches(partial_counts)


def add_up(tallies: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts into :data:`GLOBAL_COUNTS_SCHEMA` rows."""
    return _aggregate_counts(tallies)[0]


def aggregate_word_counts(tallies: pa.Table, model: NgramModel) -> pa.Table:
    """Sum one bucket's word counts into :data:`GLOBAL_WORD_COUNTS_SCHEMA` rows, each with the bucket's vocabulary totals."""
    global_counts, counts = _aggregate_counts(tallies)
    vocab_counts = counts[counts[:, 0] >= model.min_count]
    for name, value in zip(
        ("size", "target_known", "background_known"),
        (len(vocab_counts), *vocab_counts.sum(axis=0)),
    ):
        global_counts = global_counts.append_column(
            name, pa.array(np.full(global_counts.num_rows, value, np.int64))
        )
    return global_counts


def score(
    row: pa.Table, global_counts: pa.Table, model: NgramModel, stats: CorpusStats
) -> pa.Table:
    """Score a chunk's documents as :data:`SCORE_SCHEMA` rows, excluding each document's own n-grams from the counts."""
    chunk = _Chunk(row)
    doc_offsets = lengths_to_offsets(chunk.lengths + 1)
    doc_indices = offsets_to_parent_indices(doc_offsets)
    model_mask = np.stack([chunk.in_target, np.ones_like(chunk.in_target)], axis=1)

    def leave_one_out(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
        _, pair_indices, own_counts = np.unique(
            doc_indices * len(counts) + codes, return_inverse=True, return_counts=True
        )
        return counts[codes] - own_counts[pair_indices, None] * model_mask[doc_indices]

    word_counts = chunk.word_counts(global_counts)
    in_vocab = word_counts[:, 0] >= model.min_count
    token_counts = np.concatenate(
        [[stats.documents, np.subtract(stats.words, stats.known_words)], word_counts]
    )
    counts = leave_one_out(
        token_counts,
        chunk.tokens(np.where(in_vocab, np.arange(len(in_vocab)) + 2, 1), end=0),
    )
    total_tokens = (
        np.add(stats.words, stats.documents) - (chunk.lengths + 1)[:, None] * model_mask
    )
    probs = (counts + model.pseudo_count) / (
        total_tokens + model.pseudo_count * (stats.vocabulary + 2)
    )[doc_indices]
    for n, ngrams in chunk.longer_ngrams(in_vocab, model.order):
        context_counts = np.roll(counts, 1, axis=0)
        context_counts[doc_offsets[:-1]] = np.subtract(stats.documents, model_mask)
        counts = leave_one_out(
            _get_ngram_counts(global_counts, n),
            np.unique(ngrams, return_inverse=True)[1],
        )
        probs = (counts + model.prior_weight * probs) / (
            context_counts + model.prior_weight
        )

    entropies = (
        -np.add.reduceat(np.log2(probs), doc_offsets[:-1])
        / (chunk.lengths + 1)[:, None]
    )
    columns = [
        chunk.doc_ids,
        chunk.lengths + 1,
        entropies[:, 0].copy(),
        entropies[:, 1].copy(),
    ]
    return pa.table(
        columns, ["doc_id", "n_tokens", "target_entropy", "background_entropy"]
    )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as unsigned LEB128 varints and return the bytes and each value's offset."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] >= 0x80
        positions = positions[has_more] - 1
        pending = pending[has_more]
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
    return values


class _Chunk:
    """A deserialised :data:`CHUNK_SCHEMA` row."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["chunk"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.in_target = row["in_target"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.words = np.frombuffer(row["words"][0].as_py(), np.uint64)
        self.codes = decode_varints(flatten_bytes(row["tokens"])[0])

    def word_counts(self, global_counts: pa.Table) -> np.ndarray:
        return _get_ngram_counts(global_counts, 1)[
            np.unique(self.words, return_inverse=True)[1]
        ]

    def tokens(self, word_values: np.ndarray, end: int) -> np.ndarray:
        """Concatenate the documents, mapping words through ``word_values`` and appending ``end`` to each document."""
        return np.insert(word_values[self.codes], np.cumsum(self.lengths), end)

    def longer_ngrams(
        self, in_vocab: np.ndarray, order: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n >= 2 with the hash of the n-gram ending at each token. Documents are left-padded with end tokens."""
        tokens = self.tokens(np.where(in_vocab, self.words, _UNKNOWN), _END)
        ngrams, padding = tokens, np.array([_END])
        for n in range(2, order + 1):
            contexts = np.roll(ngrams, 1)
            contexts[lengths_to_offsets(self.lengths + 1)[:-1]] = padding
            ngrams = extend_hashes(contexts, tokens)
            padding = extend_hashes(padding, _END)
            yield n, ngrams


def _build_partial_counts(
    chunk_id: int,
    n: int,
    keys: np.ndarray,
    codes: np.ndarray,
    in_target: np.ndarray,
    buckets: int,
) -> pa.RecordBatch:
    """Build one row of counts per bucket. ``keys`` must be sorted, distinct hashes so that each bucket is contiguous."""
    counts = np.stack(
        [
            np.bincount(model_codes, minlength=len(keys))
            for model_codes in (codes[in_target], codes)
        ],
        axis=1,
    )
    bucket_ids, bucket_sizes = np.unique(
        (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32),
        return_counts=True,
    )
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    columns = [
        np.full(len(bucket_ids), chunk_id),
        np.full(len(bucket_ids), n, np.int32),
        bucket_ids.astype(np.int64),
    ]
    packed = [
        to_binary_array(low_bytes, bucket_offsets * _KEY_BYTES),
        _pack_counts(counts, bucket_offsets),
    ]
    return pa.record_batch(
        [*columns, *packed], ["chunk", "n", "bucket", "keys", "counts"]
    )


def _aggregate_counts(tallies: pa.Table) -> tuple[pa.Table, np.ndarray]:
    low_bytes, offsets = flatten_bytes(tallies["keys"])
    keys = (
        np.pad(low_bytes.reshape(-1, _KEY_BYTES), ((0, 0), (0, 8 - _KEY_BYTES)))
        .view("<u8")
        .ravel()
    )
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    partial_counts = _unpack_counts(tallies["counts"])
    counts = np.stack(
        [np.bincount(codes, model_counts) for model_counts in partial_counts.T], axis=1
    ).astype(np.int64)
    packed_counts = _pack_counts(counts[codes], offsets // _KEY_BYTES)
    return (
        tallies.select(["chunk", "n", "bucket"]).append_column("counts", packed_counts),
        counts,
    )


def _get_ngram_counts(global_counts: pa.Table, n: int) -> np.ndarray:
    return _unpack_counts(
        global_counts.filter(pc.equal(global_counts["n"], n)).sort_by("bucket")[
            "counts"
        ]
    )


def _pack_counts(counts: np.ndarray, row_offsets: np.ndarray) -> pa.BinaryArray:
    data, offsets = encode_varints(counts.ravel())
    return to_binary_array(data, offsets[2 * row_offsets])


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    return decode_varints(flatten_bytes(packed)[0]).reshape(-1, 2)
