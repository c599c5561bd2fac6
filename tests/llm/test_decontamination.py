import re

import pytest
from pyspark.sql import functions as F

from speedspan.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from speedspan.llm.statements import BENCHMARK_CONTAMINATION_SQL
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_corpus_equal,
    make_corpus,
    random_text,
)

QUESTION = "one two three four five six seven eight nine ten eleven"
CONTAMINATED_ROWS = [
    (10, f"¿Sí? {QUESTION.upper().replace(' ', ', ')}! Then 😀 more."),
    (11, f"... {QUESTION} {QUESTION}"),
    (11, f"... {QUESTION} {QUESTION}"),
    (None, QUESTION),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").withColumn(
        "words", F.lit(1)
    )


def brute_force_contamination(rows, items, ngram_size: int) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    expected = []
    for doc_id, text in set(rows):
        doc_words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (item_id, tokenize(item_text))
            for item_id, item_text in items
            if tokenize(item_text)
        ):
            width = min(ngram_size, len(item_words))
            ngrams = {
                tuple(item_words[i : i + width])
                for i in range(len(item_words) - width + 1)
            }
            for start in (
                i
                for i in range(len(doc_words))
                if tuple(doc_words[i : i + width]) in ngrams
            ):
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(doc_words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return expected


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 4000])
def test_matches_brute_force_with_whole_or_chunked_benchmark(
    spark, max_broadcast_bytes
):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "ÉLAN"),
        *(
            (doc_id, random_text(doc_id, doc_id, vocabulary=4))
            for doc_id in range(10, 60)
        ),
    ]
    items = [
        (item_id, random_text(-item_id - 1000, item_id, vocabulary=4))
        for item_id in range(2, 13)
    ]
    items += [(20, "one"), (21, "Élan"), (21, "Élan"), (22, "élan"), (None, "an id")]
    items += [(23, None), (24, "?!"), (25, "one more")]
    result = find_contamination(
        make_corpus(spark, rows), benchmark(spark, items), 4, max_broadcast_bytes
    )
    assert_rows_equal(result.drop("spans"), brute_force_contamination(rows, items, 4))


def test_drops_contaminated_documents_but_keeps_nine_word_overlap(spark):
    clean_rows = [*EDGE_CASE_ROWS, (12, QUESTION.replace("ten", "10"))]
    assert_corpus_equal(
        drop_contaminated(
            make_corpus(spark, clean_rows + CONTAMINATED_ROWS),
            benchmark(spark, [(1, QUESTION)]),
        ),
        clean_rows,
    )


def test_removes_only_contaminated_spans(spark):
    result = remove_contaminated_spans(
        make_corpus(spark, EDGE_CASE_ROWS + CONTAMINATED_ROWS),
        benchmark(spark, [(1, QUESTION)]),
    )
    assert_corpus_equal(
        result,
        [
            *EDGE_CASE_ROWS,
            (10, "¿Sí? Then 😀 more."),
            (11, "... "),
            (11, "... "),
            (None, ""),
        ],
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, QUESTION)]), (EDGE_CASE_ROWS, [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result = find_contamination(make_corpus(spark, rows), benchmark(spark, items))
    assert_rows_equal(result.drop("spans"), brute_force_contamination(rows, items, 10))
