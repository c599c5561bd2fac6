"""Finding and removing benchmark passages in a training corpus, with built-in functions only.

The benchmark's normalised word windows are broadcast as a hash table. Each document's windows probe
it in the stage that scans the text, and a matching hash is verified on the words themselves, so
only true hits are ever shuffled.
"""

import functools
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.llm.corpus import (
    extract_text_outside_spans,
    doc_id,
    drop_rows,
    merge_spans,
    rewrite_texts,
    row_key,
    valid_text,
)
from speedspan.workspace import cut_lineage

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 256 << 20

# Words are runs of anything but ASCII controls, spaces and punctuation. Java matches this class many
# times faster than the negation of those ranges.
_WORD_CHARS = r"0-9A-Za-z\x80-\x{10FFFF}"
_WORD = f"[{_WORD_CHARS}]++"
_SEPARATORS = f"[^{_WORD_CHARS}]*+"
# At most this many bytes of a broadcast row go to each array element, and to the row, beyond the text itself.
_ELEMENT_BYTES, _ROW_BYTES = 16, 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, the ``items`` that occur in it, and the ``spans`` they cover.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item, or
    all of a shorter item; an item without words has none. A to Z count as lower case. A word of a
    document is hit if it lies in any occurrence of a window. ``spans`` are the stretches of hit words,
    counted in words from 0 with the end excluded. ``items`` are ids as sorted strings; an item without
    an id hits words but is not listed. Rows with equal ids, null or not, and equal texts give one row.

    A benchmark whose windows exceed ``max_broadcast_bytes`` is split into parts, each of which costs
    one scan of the corpus.
    """
    return _scan_contamination(
        docs, benchmark, window, max_broadcast_bytes, with_clean=True
    ).drop("row_key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The rows of the corpus in which no word is hit."""
    return drop_rows(
        docs,
        cut_lineage(
            _scan_contamination(docs, benchmark, window, max_broadcast_bytes).select(
                "row_key"
            )
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Every row of the corpus, without its hit words and the separators that follow them."""

    def without_spans(text: Column, spans: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(_WORD + _SEPARATORS), 0)
        return F.concat(
            F.regexp_extract(text, _SEPARATORS, 0),
            F.array_join(extract_text_outside_spans(words, spans), ""),
        )

    found = _scan_contamination(docs, benchmark, window, max_broadcast_bytes).select(
        "row_key", "spans"
    )
    return rewrite_texts(docs, cut_lineage(found), without_spans)


def extract_normalised_words(text: Column) -> Column:
    """The words of a text with A to Z, and no other letters, in lower case."""
    is_ascii = F.octet_length(text) == F.length(text)
    letter_by_letter = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(letter_by_letter)
    return F.regexp_extract_all(valid_text(lowered), F.lit(_WORD), 0)


def _scan_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_bytes: int,
    with_clean: bool = False,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    windows = cut_lineage(_build_benchmark_windows(benchmark, window))
    elements = F.concat("window", "items")
    row_bytes = (
        F.octet_length(F.array_join(elements, ""))
        + _ELEMENT_BYTES * F.size(elements)
        + _ROW_BYTES
    )
    size, widths = windows.agg(
        F.sum(row_bytes), F.collect_set(F.size("window"))
    ).first()
    parts = max(1, math.ceil((size or 0) / max_bytes))

    probes = _build_document_windows(docs, sorted(widths) or [window])
    in_part = (
        [F.pmod("window_hash", F.lit(parts)) == part for part in range(parts)]
        if parts > 1
        else [F.lit(True)]
    )
    hits = [
        _find_verified_matches(probes, windows.filter(chosen), with_clean and not no)
        for no, chosen in enumerate(in_part)
    ]
    # Each part but the last is finished before the next begins, so that their tables are not held together.
    found = functools.reduce(
        DataFrame.unionByName, [*map(cut_lineage, hits[:-1]), hits[-1]]
    )
    found = found.groupBy("row_key", "doc_id", "n_words").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
        merge_spans(F.collect_list("span")).alias("spans"),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return found.select(
        "row_key", "doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans"
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct ``window`` with its ``window_hash`` and the ``items`` that have it."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        extract_normalised_words(F.col("text")).alias("words"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), window).alias("window"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("window_hash", F.xxhash64(_hash_words("window")))
    )


def _build_document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """A row for each start and each width that benchmark windows have. Each document has one ``opening`` row."""
    count = F.size("words")
    start = F.col("start")
    width = F.col("width")
    # Hashing skips nulls and treats an array as its elements, so this equals the hash of the window's word hashes.
    in_window = (
        F.when(width > place, F.get("hashes", start + place))
        for place in range(widths[-1])
    )
    return (
        docs.select(
            row_key(),
            doc_id(),
            F.explode(F.array(extract_normalised_words(F.col("text")))).alias("words"),
        )
        .withColumn("hashes", _hash_words("words"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.greatest(count - width, F.lit(0)))),
        )
        .select(
            "row_key",
            "doc_id",
            count.cast("long").alias("n_words"),
            start,
            F.xxhash64(*in_window).alias("window_hash"),
            F.slice("words", start + 1, width).alias("candidate"),
            ((start == 0) & (width == widths[0])).alias("opening"),
        )
    )


def _hash_words(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _find_verified_matches(
    probes: DataFrame, windows: DataFrame, with_clean: bool
) -> DataFrame:
    """The occurrences of the windows; ``with_clean`` adds a row without a span for documents that may have none."""
    always = F.col("opening") & F.lit(with_clean)
    # Only rows whose hash matches should have their words copied. A plain equality would become a join key.
    joined = probes.join(F.broadcast(windows), "window_hash", "left").filter(
        F.col("window").isNotNull() | always
    )
    verified = F.array_contains(F.array("window"), F.col("candidate"))
    span = F.struct("start", (F.col("start") + F.size("window")).alias("end"))
    return joined.filter(verified | always).select(
        "row_key",
        "doc_id",
        "n_words",
        F.when(verified, span).alias("span"),
        F.when(verified, F.col("items")).alias("items"),
    )
