import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from speedspan.llm.batches import split_into_slices, iter_grouped_batches
from speedspan.llm.words import WHITE_SPACE, WordCache, split_words


@given(st.lists(st.none() | st.text(max_size=20)), st.integers(1, 50))
def test_slices_cover_every_text_once(texts, size):
    assert [
        text
        for row_slice in split_into_slices(pa.array(texts, pa.string()), size)
        for text in texts[row_slice]
    ] == texts


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_merges_groups_that_span_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    actual = [
        batch["key"][group].to_pylist()
        for batch, groups in iter_grouped_batches(batches, "key")
        for group in groups
    ]
    assert actual == [[key] * keys.count(key) for key in sorted(set(keys))]


@given(st.lists(st.text("aB É\t\x0b\x1c 😀", max_size=12)))
def test_words_do_not_cross_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], WHITE_SPACE)
    word_bytes = [
        word.encode() for word in words.distinct.take(words.codes).to_pylist()
    ]
    actual = [
        word_bytes[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [text.encode().lower().split() for text in texts]


def test_word_cache_computes_once_and_retains_reused_words_on_eviction():
    computed_words = []

    def compute_lengths(words: list[str]) -> pa.Array:
        computed_words.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=100, at_once=1)
    requests = [["a", "bb"], ["c" * 100, "a"], ["bb", "a"]]
    assert [cache(pa.array(words)).to_pylist() for words in requests] == [
        [1, 2],
        [100, 1],
        [2, 1],
    ]
    assert computed_words == ["a", "bb", "c" * 100, "bb"]
