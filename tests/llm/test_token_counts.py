import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from speedspan.llm.piece_codec import build_tokenizer
from speedspan.llm.piece_model import PieceModel
from speedspan.llm.token_counts import ViterbiCounter, count_tokens
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.llm.piece_models import as_unigram, build_model_bytes, load_public_model


def counts(model: bytes, texts: list[str]) -> list[int]:
    return ViterbiCounter(PieceModel.parse(model))(
        pa.array(texts, pa.string())
    ).to_pylist()


def expected_rows(rows) -> list[tuple]:
    tokenizer = build_tokenizer(PieceModel.parse(as_unigram(load_public_model())))
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    model = build_model_bytes(
        {"a": -1, "b": -1, "cd": -2, "abc": -3, "d": -1, "c": -9}, dummy_prefix=False
    )
    assert SentencePieceProcessor(model_proto=model).encode("abcd", out_type=str) == [
        "a",
        "b",
        "cd",
    ]
    assert counts(model, ["abcd"]) == [3]


@pytest.mark.parametrize(("byte_fallback", "expected"), [(False, 3), (True, 8)])
def test_consecutive_unknown_characters_count_as_one_token_or_fall_back_to_bytes(
    byte_fallback, expected
):
    assert counts(
        build_model_bytes({"▁": -1, "a": -1}, byte_fallback=byte_fallback), ["é😀a"]
    ) == [expected]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.integers(-4, -1),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("abéx  ▁", max_size=30), max_size=5),
    st.fixed_dictionaries(
        dict.fromkeys(
            ["byte_fallback", "dummy_prefix", "squeeze_spaces"], st.booleans()
        )
    ),
)
def test_counts_match_sentencepiece_with_tied_scores(scores, texts, options):
    model = build_model_bytes(scores, **options)
    assert counts(model, texts) == [
        len(SentencePieceProcessor(model_proto=model).encode(text)) for text in texts
    ]


def test_counts_tokens_for_edge_cases_without_shuffle(spark):
    result = count_tokens(make_corpus(spark, EDGE_CASE_ROWS), load_public_model())
    assert_rows_equal(result, expected_rows(EDGE_CASE_ROWS))
    assert "Exchange" not in get_physical_plan(result)
    assert count_tokens(make_corpus(spark, []), load_public_model()).count() == 0
