"""Executor-side steps of near-duplicate detection: shingling, MinHash sketching and pairwise comparison.

A *tile* is a bounded set of rows in which every ``left`` row is compared with every ``right`` row.
A row can be on both sides. Each task's input is sorted by ``tile``.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from speedspan.llm.batches import (
    to_binary_array,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_into_slices,
    iter_grouped_batches,
)
from speedspan.llm.words import WHITE_SPACE, extend_hashes, split_words

SKETCH_TOKENS = 128
TOKEN_BYTES = 2

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch binary"
CANDIDATE_SCHEMA = "doc_id long, block long, other_blocks array<long>"
EDGE_SCHEMA = "a long, b long"

# Each odd multiplier defines a different permutation of the 32-bit shingle hashes, giving one MinHash value.
_MINHASH_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"ordering", seed) | 1 for seed in range(SKETCH_TOKENS)],
    np.uint32,
)
_SHINGLE_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 8192


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A non-empty text with fewer than ``width`` words produces a single shingle of all its words.
    """
    for row_slice in split_into_slices(texts):
        words = split_words(texts[row_slice], WHITE_SPACE)
        # Zero-pad after each text to fill out short texts and stop shingles from crossing text boundaries.
        padded = np.zeros(len(words.codes) + width * len(words.offsets), np.uint64)
        padded[
            np.arange(len(words.codes))
            + width * offsets_to_parent_indices(words.offsets)
        ] = words.distinct_hashes()[words.codes]
        hashes = padded[:-width]
        for shift in range(1, width):
            hashes = extend_hashes(hashes, padded[shift : shift - width])
        for text_idx, (word_offset, n_words) in enumerate(
            zip(words.offsets.tolist(), np.diff(words.offsets).tolist())
        ):
            start = word_offset + width * text_idx
            yield distinct(
                hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
            )


def sketch_documents(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, 128-bit shingle set digest and MinHash sketch.

    Input batches have ``doc_id`` and ``text``; output batches follow :data:`SKETCH_SCHEMA`.
    """
    for batch in batches:
        shingle_counts, digests = [], []
        signatures = np.full(
            (batch.num_rows, SKETCH_TOKENS), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(
            signatures, iter_shingle_sets(batch["text"], width)
        ):
            shingle_counts.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            high_bits = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
            for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    (
                        high_bits[start : start + _SHINGLE_BATCH_SIZE]
                        * _MINHASH_MULTIPLIERS
                    ).min(axis=0),
                    out=signature,
                )
        sketches = to_binary_array(
            signatures.astype("<u2"),
            np.arange(batch.num_rows + 1) * SKETCH_TOKENS * TOKEN_BYTES,
        )
        columns = [
            batch["doc_id"],
            pa.array(shingle_counts, pa.int64()),
            pa.array(digests, pa.binary()),
            sketches,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "sketch"])


def agreeing_tokens(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Count the positions at which two MinHash sketches match, row by row."""
    return pa.array(
        (_unpack_sketches(ours) == _unpack_sketches(theirs)).sum(axis=1, dtype=np.int32)
    )


def compare_sketches(
    batches: Iterable[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches within each tile and yield documents with the blocks of their candidate matches.

    Output batches follow :data:`CANDIDATE_SCHEMA`. Emitting blocks instead of pairs keeps the output small
    when thousands of documents are similar. Pairs with the same ``label`` are already connected and are skipped.
    """
    for batch, tiles in iter_grouped_batches(batches, "tile"):
        signatures = _unpack_sketches(batch["sketch"])
        doc_ids, labels, blocks = (
            batch[name].to_numpy() for name in ("doc_id", "label", "block")
        )
        unique_blocks, block_codes = np.unique(blocks, return_inverse=True)
        candidates = [np.empty(0, np.int64)]
        for left_rows, right_rows in _iter_tile_sides(batch, tiles):
            chunk_size, right_signatures = (
                max(1, _PAIR_BATCH_SIZE // len(right_rows)),
                signatures[right_rows],
            )
            tile_candidates = []
            for left_chunk in (
                left_rows[start : start + chunk_size]
                for start in range(0, len(left_rows), chunk_size)
            ):
                is_similar = (signatures[left_chunk, None] == right_signatures).sum(
                    axis=2, dtype=np.uint8
                ) >= min_agreement
                i, j = np.nonzero(
                    is_similar & (labels[left_chunk, None] != labels[right_rows])
                )
                if len(i):
                    a, b = left_chunk[i], right_rows[j]
                    tile_candidates += [
                        a * len(unique_blocks) + block_codes[b],
                        b * len(unique_blocks) + block_codes[a],
                    ]
            if tile_candidates:
                candidates.append(distinct(np.concatenate(tile_candidates)))
        rows, other_codes = np.divmod(np.concatenate(candidates), len(unique_blocks))
        rows, counts = np.unique(rows, return_counts=True)
        other_blocks = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), unique_blocks[other_codes]
        )
        yield pa.record_batch(
            [doc_ids[rows], blocks[rows], other_blocks],
            ["doc_id", "block", "other_blocks"],
        )


def compare_texts(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare texts within each tile by exact Jaccard similarity and yield a spanning forest of its matches.

    Output batches follow :data:`EDGE_SCHEMA`.
    """
    sliced_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in split_into_slices(batch["text"])
    )
    for batch, tiles in iter_grouped_batches(sliced_batches, "tile"):
        shingle_sets = list(iter_shingle_sets(batch["text"], width))
        doc_ids = batch["doc_id"].to_numpy()
        roots = doc_ids.copy()
        for left_rows, right_rows in _iter_tile_sides(batch, tiles):
            tile_roots = roots[
                min(left_rows[0], right_rows[0]) : max(left_rows[-1], right_rows[-1])
                + 1
            ]
            for row, is_match in zip(
                left_rows,
                _iter_jaccard_matches(
                    [shingle_sets[i] for i in left_rows],
                    [shingle_sets[i] for i in right_rows],
                    threshold,
                ),
            ):
                roots_to_merge = np.append(roots[right_rows[is_match]], roots[row])
                if roots_to_merge.min() != roots_to_merge.max():
                    tile_roots[np.isin(tile_roots, roots_to_merge)] = (
                        roots_to_merge.min()
                    )
        yield pa.record_batch(
            [doc_ids[doc_ids != roots], roots[doc_ids != roots]], ["a", "b"]
        )


def _iter_jaccard_matches(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray], threshold: Fraction
) -> Iterator[np.ndarray]:
    """For each left set, yield a mask of the right sets that meet the Jaccard threshold. Sets must be non-empty."""
    right_sizes = np.array([len(shingles) for shingles in right_sets])
    offsets = lengths_to_offsets(right_sizes)[:-1]
    vocab, codes = np.unique(np.concatenate(right_sets), return_inverse=True)
    for shingles in left_sets:
        indices = np.minimum(np.searchsorted(vocab, shingles), len(vocab) - 1)
        in_left_set = np.zeros(len(vocab), np.int32)
        in_left_set[indices[vocab[indices] == shingles]] = 1
        intersection_sizes = np.add.reduceat(
            in_left_set.take(codes), offsets, dtype=np.int32
        ).astype(np.int64)
        yield intersection_sizes * threshold.denominator >= (
            len(shingles) + right_sizes - intersection_sizes
        ) * threshold.numerator


def _iter_tile_sides(
    batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile, skipping tiles with an empty side."""
    is_left, is_right = (
        batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
    )
    row_indices = np.arange(batch.num_rows)
    for tile in tiles:
        left_rows = row_indices[tile][is_left[tile]]
        right_rows = row_indices[tile][is_right[tile]]
        if len(left_rows) and len(right_rows):
            yield left_rows, right_rows


def _unpack_sketches(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].view("<u2").reshape(-1, SKETCH_TOKENS)
