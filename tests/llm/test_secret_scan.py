"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from speedspan.llm.secret_scan import EXAMPLE, find_secrets, redact_secrets
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, assert_corpus_equal, make_corpus

HEX_SECRET = "9f86d081884c7d659a2feaa0c55ad015"
AWS_ACCESS_KEY = "AKIA" + "Q7ZP3M9XW2LK5RT8"
OPAQUE_TOKEN = "Zk3vQ8rT1mX6pL9wB4nY7cJ2"


def reference_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def ownership_columns() -> dict:
    """Derive the owner from the hundreds of doc_id and the repository from its tens digit."""
    return {
        "owner": F.expr("doc_id div 100"),
        "repository": F.expr("doc_id div 10 % 10"),
    }


def test_high_confidence_findings_match_reference_regexes(spark):
    rng = random.Random(5)
    parts = [
        "token",
        "API_KEY",
        "Secret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "😀",
        "\n",
    ]
    parts += ["abc", "AKIA", "A1B2C3", HEX_SECRET[:16], HEX_SECRET]
    rows = [(doc_id, "".join(rng.choices(parts, k=40))) for doc_id in range(10, 400)]
    rows += [
        *EDGE_CASE_ROWS,
        (None, HEX_SECRET),
        (7, f"token=secret = {HEX_SECRET[:9]}"),
        (8, f"é {HEX_SECRET}" * 3000),
    ]
    rows += [(9, AWS_ACCESS_KEY)] * 2
    findings_df = find_secrets(make_corpus(spark, rows), **ownership_columns()).filter(
        "kind IN ('assign', 'access', 'hex')"
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in set(rows)
        for span in reference_spans(text or "")
    ]
    assert_rows_equal(findings_df.select("doc_id", "kind", "start", "end"), expected)


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    cases = {
        "n0b0dyElse1": ([100, 101, 110], 2, 1, "live"),
        "twoOwn3rsHold": ([102, 200], 2, 2, "shared"),
        "thr33OwnersDo": ([103, 201, None], 3, 3, "example"),
        "inT3nRepos9z": ([*range(304, 390, 10), 400], 10, 2, "example"),
        "oneOwn3rTen7": (range(505, 600, 10), 10, 1, "live"),
        "aaaaaaaaaaa1": ([106], 1, 1, "placeholder"),
        "your_key_h3re": ([107], 1, 1, "placeholder"),
    }
    docs = make_corpus(
        spark,
        [
            (doc_id, f"passwd: {secret}")
            for secret, (doc_ids, *_) in cases.items()
            for doc_id in doc_ids
        ],
    )
    findings_df = (
        find_secrets(docs, **ownership_columns())
        .select("secret_hash", "n_repositories", "n_owners", "verdict")
        .distinct()
    )
    assert_rows_equal(
        findings_df,
        [
            (hashlib.sha256(secret.encode()).hexdigest(), *expected)
            for secret, (_, *expected) in cases.items()
        ],
    )


def test_low_confidence_candidates_require_single_owner(spark):
    shared_token = OPAQUE_TOKEN[::-1]
    rows = [
        (100, f"{OPAQUE_TOKEN} {shared_token} averyveryverylongwordwithoutanydigit"),
        (200, f"{shared_token} db://user:s3cr3tPw9q@host"),
        (300, f"x_{HEX_SECRET} secret={OPAQUE_TOKEN.lower()}"),
    ]
    assert_rows_equal(
        find_secrets(make_corpus(spark, rows), **ownership_columns()).select(
            "doc_id", "kind", "start", "end"
        ),
        [
            (100, "opaque", 0, 24),
            (200, "url", 35, 45),
            (300, "hex", 2, 34),
            (300, "assign", 42, 66),
        ],
    )


def test_redaction_merges_overlapping_findings_and_preserves_all_rows(spark):
    secret_rows = [
        (10, f'😀 token = "{HEX_SECRET}.x" and {AWS_ACCESS_KEY}'),
        (None, OPAQUE_TOKEN),
        (11, HEX_SECRET),
        (11, HEX_SECRET),
    ]
    redacted_rows = [
        (10, '😀 token = "[SECRET]" and [SECRET]'),
        (None, "[SECRET]"),
        (11, "[SECRET]"),
        (11, "[SECRET]"),
    ]
    assert_corpus_equal(
        redact_secrets(
            make_corpus(spark, EDGE_CASE_ROWS + secret_rows), **ownership_columns()
        ),
        EDGE_CASE_ROWS + redacted_rows,
    )
    assert_corpus_equal(
        redact_secrets(make_corpus(spark, []), **ownership_columns()), []
    )


def test_redaction_can_skip_examples_and_updates_n_chars(spark):
    docs = make_corpus(
        spark,
        [(100, HEX_SECRET), (200, HEX_SECRET), (300, f"{HEX_SECRET} {AWS_ACCESS_KEY}")],
        clashing=False,
    )
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", F.length("text").cast("long")),
        **ownership_columns(),
        spare=[EXAMPLE],
    )
    assert_rows_equal(
        redacted_df,
        [
            (100, HEX_SECRET, 32),
            (200, HEX_SECRET, 32),
            (300, f"{HEX_SECRET} [SECRET]", 41),
        ],
    )
