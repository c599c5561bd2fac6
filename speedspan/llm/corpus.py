"""Shared helpers for corpus operators: reading tables, sanitising the text column and rewriting documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.scaling.joins import join_lookup
from speedspan.sources.tables import Tables


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables(spark, data_dir).as_stored(name)


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def valid_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def row_key() -> Column:
    """Return a non-null join key built from the document ID and a hash of the text."""
    return F.concat_ws(":", doc_id().cast("string"), F.hex(F.xxhash64("text"))).alias(
        "row_key"
    )


def drop_rows(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the documents whose :func:`row_key` is not in ``keys_to_drop``."""
    return join_lookup(
        pack_rows_with_key(docs),
        keys_to_drop.select("row_key"),
        ["row_key"],
        "left_anti",
    ).select("doc.*")


def rewrite_texts(
    docs: DataFrame, edits: DataFrame, rewrite_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each edited text with ``rewrite_fn(text, spans)`` and update the ``n_chars`` column if present.

    ``edits`` must have at most one row of ``spans`` per :func:`row_key`. Documents without edits are
    returned unchanged.
    """
    joined = join_lookup(
        pack_rows_with_key(docs), edits.select("row_key", "spans"), ["row_key"], "left"
    )
    rewritten_text = F.when(
        F.col("spans").isNotNull(), rewrite_fn(valid_text("doc.text"), F.col("spans"))
    )
    updated_doc = F.col("doc").withField("text", F.col("rewritten"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("rewritten").cast(docs.schema["n_chars"].dataType)
        )
    output_doc = F.when(F.col("rewritten").isNull(), F.col("doc")).otherwise(
        updated_doc
    )
    return joined.select("doc", rewritten_text.alias("rewritten")).select(
        F.inline(F.array(output_doc))
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (``start``, ``end``) spans into sorted, disjoint spans.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return once(sorted_bounds, merge_sorted_bounds)


def extract_text_outside_spans(tokens: Column, spans: Column) -> Column:
    """Return the text segments before, between and after ``spans``.

    ``tokens`` is an array of characters or words. The spans must be sorted and disjoint.
    """
    starts = F.array_prepend(spans["end"], 0)

    def extract_segments(token_array: Column) -> Column:
        ends = F.array_append(spans["start"], F.size(token_array))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(
                F.slice(token_array, start + 1, end - start), ""
            ),
        )

    return once(tokens, extract_segments)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every element of an array."""
    return F.transform(F.array(value), func)[0]


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``doc`` struct alongside its ``row_key`` to avoid column name collisions in joins."""
    return docs.select(F.struct("*").alias("doc"), row_key())
