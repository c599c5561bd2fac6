"""Lempel-Ziv phrase fingerprints: fixed-size signatures whose similarity behaves like compression distance.

Text is parsed into LZ78 phrases, each of which extends an earlier phrase by one code point. The
fingerprint is a bottom-k MinHash sketch of that phrase set, and comparing two fingerprints estimates the
Jaccard similarity of the sets (Raff and Nicholas, "An Alternative to NCD for Large Sequences", 2017).
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.llm.batches import distinct
from speedspan.llm.corpus import doc_id, valid_text

SIGNATURE_SIZE = 128

_HASH_DTYPE = np.dtype(">u4")


def fingerprint_documents(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null IDs, without a shuffle."""
    return docs.select(
        doc_id(), compute_fingerprints(F.col("text"), size=size)[0].alias("fingerprint")
    )


def compute_fingerprints(*texts: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return an array with one fingerprint per text column. Duplicate texts within a batch are parsed only once.

    A fingerprint is a binary value holding up to ``size`` 32-bit hashes in ascending order. Empty or
    null text produces an empty fingerprint.
    """
    if size < 1:
        raise ValueError("a signature needs at least one hash")

    @F.arrow_udf("array<binary>")
    def compute_batch_signatures(text_lists: pa.Array) -> pa.Array:
        cache: dict[bytes, bytes] = {}

        def get_signature(text: pa.StringScalar) -> bytes:
            digest = xxhash.xxh3_128_digest(text.as_buffer())
            if digest not in cache:
                cache[digest] = _compute_signature(text.as_py(), size)
            return cache[digest]

        offsets = text_lists.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0],
            pa.array(map(get_signature, text_lists.flatten()), pa.binary()),
        )

    return compute_batch_signatures(F.array(*map(valid_text, texts)))


def fingerprint_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two fingerprints, from 0 to 1.

    The estimate is the fraction of the ``size`` smallest hashes in their union that appear in both.
    The result is 1 if both fingerprints are empty and null if either is null.
    """

    @F.arrow_udf("double")
    def estimate_jaccard(
        left_signatures: pa.Array, right_signatures: pa.Array
    ) -> pa.Array:
        pairs = zip(left_signatures.to_pylist(), right_signatures.to_pylist())
        return pa.array(
            [
                None if None in pair else _signature_similarity(*pair, size)
                for pair in pairs
            ],
            pa.float64(),
        )

    return estimate_jaccard(left, right)


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text, built by repeatedly adding the shortest unseen prefix of the remainder."""
    phrases: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def _compute_signature(text: str, size: int) -> bytes:
    phrases = extract_lz78_phrases(text)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, phrases)), np.uint32, len(phrases)
    )
    return distinct(hashes)[:size].astype(_HASH_DTYPE).tobytes()


def _signature_similarity(left: bytes, right: bytes, size: int) -> float:
    _, hash_counts = np.unique(
        np.frombuffer(left + right, _HASH_DTYPE).astype(np.uint32), return_counts=True
    )
    return (
        np.count_nonzero(hash_counts[:size] == 2) / len(hash_counts[:size])
        if len(hash_counts)
        else 1.0
    )
