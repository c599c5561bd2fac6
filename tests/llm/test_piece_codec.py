import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from speedspan.llm import piece_codec
from speedspan.llm.piece_codec import (
    BatchDecoder,
    BatchEncoder,
    build_tokenizer,
    decode_documents,
    encode_documents,
)
from speedspan.llm.piece_model import ModelType, PieceType, PieceModel
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.llm.piece_models import build_model_bytes, load_public_model, with_normalizer

MODEL_OPTIONS = st.fixed_dictionaries(
    dict.fromkeys(["byte_fallback", "dummy_prefix", "squeeze_spaces"], st.booleans())
)


@pytest.fixture(scope="module")
def original() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=load_public_model())


@pytest.fixture(scope="module")
def encoder() -> BatchEncoder:
    return BatchEncoder(load_public_model(), threads=2)


def test_parsed_model_matches_sentencepiece(original):
    model = PieceModel.parse(load_public_model())
    expected = [
        (original.id_to_piece(piece_id), original.get_score(piece_id))
        for piece_id in range(len(original))
    ]
    assert [piece[:2] for piece in model.pieces] == expected
    assert (model.algorithm, model.byte_fallback, model.unknown_id) == (
        ModelType.BPE,
        True,
        original.unk_id(),
    )


@pytest.mark.parametrize(
    ("model", "complaint"),
    [
        (b"", "lacks normal pieces"),
        (build_model_bytes({"a": -1})[:-1], "cut off"),
        (build_model_bytes({"a": -1}, ModelType.WORD), "WORD models"),
        (
            build_model_bytes({"a": -1, "b": 0}, kind=PieceType.USER_DEFINED),
            "user-defined",
        ),
    ],
)
def test_rejects_invalid_or_unsupported_models(model, complaint):
    with pytest.raises(ValueError, match=complaint):
        PieceModel.parse(model)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁a\n1"), max_size=5))
def test_encoding_matches_sentencepiece(original, encoder, texts):
    expected = [original.encode(text) for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == [
        {"ids": ids, "parity": True, "round_trip": original.decode(ids) == text}
        for ids, text in zip(expected, texts)
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.text("abé▁", min_size=2, max_size=3), unique=True, max_size=20),
    st.lists(st.text("abéx  ▁", max_size=30) | st.just("a<s>b<0x61>"), max_size=4),
    st.sampled_from([ModelType.UNIGRAM, ModelType.BPE]),
    MODEL_OPTIONS,
)
def test_unigram_and_bpe_tokenizers_match_sentencepiece(
    pieces, texts, algorithm, options
):
    model = build_model_bytes(
        {piece: -1 - rank for rank, piece in enumerate([*pieces, *"abé▁"])},
        algorithm,
        **options,
    )
    expected = [
        SentencePieceProcessor(model_proto=model).encode(text) for text in texts
    ]
    assert [
        build_tokenizer(PieceModel.parse(model)).encode(text).ids for text in texts
    ] == expected
    assert (
        BatchEncoder(model, threads=1)(pa.array(texts, pa.string()))
        .field("ids")
        .to_pylist()
        == expected
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.data(), MODEL_OPTIONS)
def test_decoding_matches_sentencepiece(data, options):
    model = build_model_bytes(
        dict.fromkeys(["▁", "▁▁", "▁a", "é", "a▁"], -1), **options
    )
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [
        "<unk>",
        "<s>",
        "▁",
        "▁▁",
        "▁a",
        "é",
        "a▁",
        "<0xC3>",
        "<0xA9>",
        "<0xE2>",
        "<0x20>",
    ]
    id_sequences = data.draw(
        st.lists(
            st.lists(st.sampled_from(processor.piece_to_id(pieces)), max_size=6),
            max_size=4,
        )
    )
    decoded = BatchDecoder(PieceModel.parse(model))(
        pa.array(id_sequences, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [processor.decode(ids) for ids in id_sequences]


def test_tokenizer_works_standalone_after_serialization(original):
    tokenizer = Tokenizer.from_str(
        build_tokenizer(PieceModel.parse(load_public_model())).to_str()
    )
    text = "  Two spaces,\ta tab and 😀 "
    assert tokenizer.encode(text).ids == original.encode(text)
    assert tokenizer.decode(original.encode(text)) == text


def test_applies_precompiled_normalizer():
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model = with_normalizer(
        load_public_model(), normalizer.serialized_normalizer_spec()
    )
    texts = ["  Ｆｕｌｌ\twidth  ①ﬁ ㍿ ", "e\u0301 and\u200b zero width", "\n"]
    encoded = BatchEncoder(model, threads=1)(pa.array(texts))
    assert encoded.field("ids").to_pylist() == SentencePieceProcessor(
        model_proto=model
    ).encode(texts)
    assert encoded.field("round_trip").to_pylist() == [False] * 3


def test_parity_check_detects_tokenizer_mismatch(monkeypatch):
    scores = {"▁": -1, "a": -1, "b": -1, "ab": -1}
    mismatched_tokenizer = build_tokenizer(
        PieceModel.parse(build_model_bytes(scores | {"ab": -9}))
    )
    monkeypatch.setattr(
        piece_codec, "build_tokenizer", lambda model: mismatched_tokenizer
    )
    encoded = BatchEncoder(build_model_bytes(scores), threads=1)(
        pa.array(["a b", "a ab"])
    )
    assert encoded.field("parity").to_pylist() == [True, False]


def test_encodes_and_decodes_edge_cases_without_shuffle(spark, original):
    encoded_df = encode_documents(
        make_corpus(spark, EDGE_CASE_ROWS), load_public_model()
    )
    expected = [
        (doc_id, original.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        encoded_df,
        [(doc_id, ids, len(ids), True, doc_id != 5) for doc_id, ids in expected],
    )
    decoded_df = decode_documents(encoded_df, load_public_model())
    assert_rows_equal(
        decoded_df,
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert (
        decode_documents(
            encode_documents(make_corpus(spark, []), load_public_model()),
            load_public_model(),
        ).count()
        == 0
    )


def test_decodes_null_and_out_of_range_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None]), (3, [-1, 32_000])], "doc_id long, ids array<int>"
    )
    assert_rows_equal(
        decode_documents(encoded_df, load_public_model()),
        [(1, ""), (2, " ⁇ "), (3, " ⁇  ⁇ ")],
    )
