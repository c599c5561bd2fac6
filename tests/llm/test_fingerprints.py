import pytest
import xxhash
from pyspark.sql import functions as F

from speedspan.llm.fingerprints import (
    SIGNATURE_SIZE,
    fingerprint_documents,
    compute_fingerprints,
    fingerprint_similarity,
    extract_lz78_phrases,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, random_text


def reference_phrases(text: str) -> set[str]:
    phrases, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in phrases:
            phrases.add(text[start:end])
            start = end
    return phrases


def compute_similarities(spark, pairs, size=SIGNATURE_SIZE) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        compute_fingerprints(F.col("a"), F.col("b"), size=size).alias("prints")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(F.col("prints")[0], F.col("prints")[1], size)
        ).collect()
    ]


def test_extracts_lz78_phrases():
    assert extract_lz78_phrases("abababaab") == {"a", "b", "ab", "aba"}


def test_fingerprint_is_bottom_k_phrase_hashes(spark):
    def expected_fingerprint(text: str) -> bytes:
        hashes = sorted(
            {
                xxhash.xxh32_intdigest(phrase.encode())
                for phrase in reference_phrases(text)
            }
        )
        return b"".join(value.to_bytes(4, "big") for value in hashes[:SIGNATURE_SIZE])

    result = fingerprint_documents(make_corpus(spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        result,
        [(doc_id, expected_fingerprint(text or "")) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert "Exchange" not in get_physical_plan(result)


def test_similarity_estimates_jaccard_of_phrase_sets(spark):
    text = random_text(1, 2000)
    others = [
        text,
        text[:9000] + random_text(2, 400),
        random_text(3, 2000),
        "Quite other letters: " * 50,
    ]
    exact_jaccard = [
        len(reference_phrases(text) & reference_phrases(o))
        / len(reference_phrases(text) | reference_phrases(o))
        for o in others
    ]
    pairs = [(text, other) for other in others]
    assert compute_similarities(spark, pairs, size=100_000) == pytest.approx(
        exact_jaccard
    )
    assert compute_similarities(spark, pairs) == pytest.approx(exact_jaccard, abs=0.1)


def test_empty_and_null_texts_match_only_each_other(spark):
    assert compute_similarities(spark, [("", None), (None, None), ("", "a")]) == [
        1.0,
        1.0,
        0.0,
    ]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The first row deliberately contains invalid UTF-8.
    docs = spark.sql(
        "SELECT * FROM VALUES (1, string(x'61ff62')), (2, 'a�b') AS docs(doc_id, text)"
    )
    assert fingerprint_documents(docs).select("fingerprint").distinct().count() == 1


def test_empty_corpus_returns_no_fingerprints(spark):
    assert fingerprint_documents(make_corpus(spark, [])).count() == 0
