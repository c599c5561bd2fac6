import itertools
import random

import pytest

from speedspan.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from speedspan.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_corpus_equal,
    make_corpus,
    random_text,
)


def brute_force_near_duplicates(rows, width: int = 5) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        [(i, s) for i, s in shingle_sets if i is not None and s], 2
    ):
        if roots[a] != roots[b] and 5 * len(shingles_a & shingles_b) >= 4 * len(
            shingles_a | shingles_b
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def number_sequence_text(first: int, last: int) -> str:
    return " ".join(map(str, range(first, last + 1)))


def test_groups_edge_cases_short_texts_and_threshold_boundary(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "ONE\n"),
        (11, "élan İstanbul 😀 a b"),
        (12, "Élan İstanbul 😀 a b"),
        (13, "A row without an id."),
        (20, number_sequence_text(1, 104)),
        (21, number_sequence_text(1, 84)),
        (22, number_sequence_text(26, 104)),
        (30, number_sequence_text(500, 600)),
        (31, number_sequence_text(500, 601)),
        (31, number_sequence_text(700, 800)),
        (32, number_sequence_text(700, 801)),
    ]
    expected = brute_force_near_duplicates(rows)
    hand_computed = {
        (10, 1, 4, False),
        (12, 1, 12, True),
        (21, 80, 20, False),
        (22, 75, 22, True),
        (32, 98, 30, False),
    }
    assert hand_computed < set(expected)
    assert_rows_equal(find_near_duplicate_groups(make_corpus(spark, rows)), expected)


def test_groups_larger_than_block_size_match_brute_force(spark):
    """Force deep branching and many blocks with repeated edits, a similarity chain, exact duplicates and a shared passage."""
    rng = random.Random(1)
    variants = [random_text(1, 120).split()]
    for i in range(150):
        words = list(rng.choice(variants))
        for _ in range(rng.choice([1, 2, 3])):
            words[rng.randrange(len(words))] = f"edit{i}"
        variants.append(words)
    texts = [" ".join(words) for words in variants]
    texts += [number_sequence_text(8 * step, 8 * step + 100) for step in range(20)]
    texts += [random_text(2, 50)] * 100
    texts += [f"{random_text(3, 70)} {random_text(100 + i, 20)}" for i in range(80)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = find_near_duplicate_groups(
        make_corpus(spark, rows), ChosenPathConfig(leaf_size=8, block_size=8)
    )
    assert_rows_equal(result, brute_force_near_duplicates(rows))


def test_pairs_at_threshold_meet_target_recall(spark):
    rows = enumerate(
        number_sequence_text(100 * pair, 100 * pair + last)
        for pair in range(2000)
        for last in (43, 53)
    )
    duplicate_count = (
        find_near_duplicate_groups(make_corpus(spark, rows)).filter("NOT kept").count()
    )
    assert ChosenPathConfig().recall * 2000 <= duplicate_count <= 2000


def test_higher_recall_requires_more_trees():
    assert ChosenPathConfig(recall=0.9).trees < ChosenPathConfig().trees
    with pytest.raises(ValueError, match="between 0 and 1"):
        ChosenPathConfig(recall=1)


def test_keeps_one_row_per_group(spark):
    duplicates = [
        (20, number_sequence_text(1, 100)),
        (19, number_sequence_text(1, 99)),
        (21, number_sequence_text(1, 100)),
        (21, number_sequence_text(1, 100)),
    ]
    deduplicated_df = drop_near_duplicates(
        make_corpus(spark, [*EDGE_CASE_ROWS, *duplicates])
    )
    assert_corpus_equal(
        deduplicated_df, [*set(EDGE_CASE_ROWS), (19, number_sequence_text(1, 99))]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert_corpus_equal(drop_near_duplicates(make_corpus(spark, [])), [])
