"""Tests for toxicity training, scoring and filtering. The insults in this file are made-up words."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from speedspan.llm.corpus import read_table
from speedspan.llm.noisy_or import NoisyOr
from speedspan.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_corpus_equal,
    make_corpus,
    random_text,
)

INSULTS = ["grok", "zorbleface", "zorblehead", "zorblenose"]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", F.lit("grok")
    )


@pytest.fixture(scope="module")
def training_set(spark):
    """Return documents and noisy labels.

    Every fifth document has one toxic sentence out of twenty, and a few clean documents are mislabelled.
    """
    rng = random.Random(3)
    rows = []
    for doc_id in range(100, 500):
        sentences = [
            random_text(100 * doc_id + i, 8, vocabulary=300) for i in range(20)
        ]
        if doc_id % 5 == 0:
            sentences[rng.randrange(20)] += f" {rng.choice(INSULTS)}"
        rows.append((doc_id, ". ".join(sentences)))
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id % 47 == 0)) for doc_id, _ in rows]
    edge_case_labels = [
        (1, 0),
        (2, 1),
        (6, 0),
        (6, 0),
        (5, None),
        (None, 1),
        (99, 1),
        (2**63 - 1, 0),
    ]
    return make_corpus(spark, rows + EDGE_CASE_ROWS), make_labelled_df(
        spark, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training_set) -> NoisyOr:
    return fit_toxicity(*training_set)


def test_learns_toxic_sentences_from_document_labels(spark, model):
    text = "Déjà 😀 w1 w2. You GROK, w3! w4 w5\n“w6 zorblefoot”? w7"
    (row,) = (
        score_toxicity(make_corpus(spark, [(0, "é" * 9), (1, text)]).coalesce(1), model)
        .filter("score > 0.7")
        .collect()
    )
    assert [text[span.start : span.end] for span in row.offending] == [
        "You GROK, w3",
        "“w6 zorblefoot”",
    ]
    assert row.n_sentences == 5


def test_detects_insult_that_only_co_occurred_with_another_in_training(spark):
    endings = ["Grok. Blarg."] * 20 + ["Grok."] * 10 + [""] * 170
    docs = make_corpus(
        spark,
        [
            (doc_id, f"{random_text(doc_id, 30, 300)}. {ending}")
            for doc_id, ending in enumerate(endings)
        ],
    )
    model = fit_toxicity(
        docs,
        make_labelled_df(spark, [(doc_id, int(doc_id < 30)) for doc_id in range(200)]),
    )
    assert_corpus_equal(
        drop_toxic(make_corpus(spark, [(1, "w1 w2. Blarg"), (2, "w1 w2")]), model),
        [(2, "w1 w2")],
    )


def test_keeps_long_clean_document_and_detects_toxic_last_sentence(spark, model):
    long_text = ". ".join(random_text(seed, 8, vocabulary=300) for seed in range(3000))
    rows = [*EDGE_CASE_ROWS, (10, long_text)]
    assert_corpus_equal(
        drop_toxic(make_corpus(spark, [*rows, (11, f"{long_text}. Grok")]), model), rows
    )


def test_score_is_noisy_or_of_sentences_and_leak_term(spark):
    model = NoisyOr({"row": 2.0, "twic*": 1.5, "élan": 1.0}, bias=-3.0, leak=-2.0)

    def expected_score_and_count(text: str) -> tuple[float, int]:
        sentences = [
            set(words)
            for part in re.split(r"[.!?\n]", text.lower())
            if (words := re.findall(r"\w+", part))
        ]
        logits = [
            -3 + 2 * ("row" in words) + 1.5 * ("twice" in words) + ("élan" in words)
            for words in sentences
        ]
        return 1 - math.prod(1 / (1 + math.exp(logit)) for logit in [-2, *logits]), len(
            sentences
        )

    rows = [*EDGE_CASE_ROWS, (10, "Row row... Twice?!\n\nrow")]
    result = score_toxicity(make_corpus(spark, rows), model)
    assert_rows_equal(
        result.drop("offending"),
        [(doc_id, *expected_score_and_count(text or "")) for doc_id, text in rows],
    )
    assert "Exchange" not in get_physical_plan(result)


def test_training_respects_limits_and_is_deterministic(training_set):
    docs, labels = training_set
    config = TrainingConfig(max_documents=200, max_features=2)
    first, second = (
        fit_toxicity(df, labels, config) for df in (docs, docs.repartition(5))
    )
    assert first == second and len(first.weights) == 2


def test_duplicate_doc_ids_do_not_exceed_max_documents(spark, monkeypatch):
    monkeypatch.setattr(NoisyOr, "fit", lambda bags, *_: len(bags.labels))
    docs = make_corpus(spark, [(i % 2, random_text(i, 10)) for i in range(100)])
    assert (
        fit_toxicity(
            docs,
            make_labelled_df(spark, [(0, 0), (1, 1)]),
            TrainingConfig(max_documents=7),
        )
        == 7
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(4, 0), (5, 0)])],
)
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, rows, labels):
    docs = make_corpus(spark, rows)
    assert_corpus_equal(
        drop_toxic(docs, fit_toxicity(docs, make_labelled_df(spark, labels))), rows
    )
