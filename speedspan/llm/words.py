"""Vectorised tokenisation of a batch of texts, so that Python processes each distinct word only once."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from speedspan.llm.batches import to_binary_array, flatten_bytes

WHITE_SPACE = string.whitespace.encode()
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation.encode()

# An odd 64-bit constant with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    distinct: pa.StringArray
    codes: np.ndarray  # index of each word in ``distinct``
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    offsets: (
        np.ndarray
    )  # text i contains the words from offsets[i] up to offsets[i + 1]

    def distinct_hashes(self) -> np.ndarray:
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into words on the given ASCII separators, lowercasing ASCII letters only."""
    data, text_bounds = flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = ~byte_membership_mask(data, separators)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = text_bounds[text_bounds < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    starts = np.flatnonzero(is_word_start)
    return build_words(
        data[is_word_byte],
        np.flatnonzero(is_word_start[is_word_byte]),
        starts,
        text_bounds,
    )


def build_words(
    word_bytes: np.ndarray,
    word_offsets: np.ndarray,
    starts: np.ndarray,
    text_bounds: np.ndarray,
) -> Words:
    """Dictionary-encode the words that begin at ``word_offsets`` in ``word_bytes`` and at ``starts`` in the texts."""
    encoded = to_binary_array(
        word_bytes, np.append(word_offsets, len(word_bytes))
    ).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string())
    return Words(
        distinct,
        encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, text_bounds),
    )


def byte_membership_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    lookup_table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def extend_hashes(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each n-gram extended by one word."""
    mixed = ngram_hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += word_hashes
    mixed *= _HASH_MULTIPLIER
    return mixed


class WordCache:
    """Caches the per-word results of an expensive function, using roughly ``max_bytes`` of memory.

    When full, it evicts the words that have had no cache hit since the previous eviction.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        max_bytes: int = 8 << 20,
        at_once: int = 4096,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._at_once = at_once
        self._words = pa.array([], pa.string())
        self._results = compute([])
        self._reused = np.zeros(0, np.bool_)

    def __call__(self, distinct_words: pa.StringArray) -> pa.Array:
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = self._words.filter(
                self._reused
            ), self._results.filter(self._reused)
            self._reused = np.zeros(len(self._words), np.bool_)
        # Look up the cached words in the requested ones, rather than the reverse, to keep the hash table small.
        request_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        batches = (
            misses[start : start + self._at_once]
            for start in range(0, len(misses), self._at_once)
        )
        results = (
            self._compute(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        )
        self._results = pa.concat_arrays([self._results, *results])
        self._words = pa.concat_arrays([self._words, misses])
        self._reused = np.pad(self._reused | (request_indices >= 0), (0, len(misses)))
        return self._results.take(cache_indices)
