"""Score documents by cross-entropy difference.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). One n-gram
model is trained on the target documents and a background model on the whole corpus, with the same
order, smoothing and vocabulary. A document resembles the target if its cross-entropy is lower under
the target model than under the background model.

Both models stay distributed across the cluster and are never pruned or broadcast. The corpus is
tokenised once into chunks. Counts are pre-aggregated per chunk before the shuffle, so even the most
frequent n-gram contributes only one entry per chunk, and there are enough buckets to keep each one
small. Entries are shuffled between chunks and buckets as packed arrays instead of one row per n-gram.
"""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.llm import ngram_chunks
from speedspan.llm.corpus import doc_id, valid_text
from speedspan.llm.ngram_chunks import NgramModel, CorpusStats
from speedspan.session import get_shuffle_partitions
from speedspan.workspace import cut_lineage

# Larger chunks pre-aggregate more counts before the shuffle but use more memory.
CHUNK_BYTES = 8 << 20

_TOKENS_PER_BUCKET = 1_000_000


def compute_cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    model: NgramModel = NgramModel(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_entropy``, ``background_entropy`` and ``difference`` for each row.

    Entropies are mean losses in bits per token; a lower difference means more similar to the target.
    ``in_target`` flags the target documents, with null treated as false. Scoring is leave-one-out:
    each row is scored by models trained on all other rows, so target rows get no advantage from their
    own counts. Text is split into words on ASCII whitespace and punctuation, and only A-Z are
    lowercased. An end token is appended to every document and is the only token of an empty or null
    one. Duplicate rows are counted separately, and IDs may be null.
    """
    labelled_docs = docs.select(
        doc_id(), F.coalesce(in_target, F.lit(False)).alias("in_target"), valid_text()
    )
    chunks = labelled_docs.mapInArrow(
        functools.partial(ngram_chunks.make_chunks, chunk_bytes=chunk_bytes),
        ngram_chunks.CHUNK_SCHEMA,
    )
    # Global counts are matched to chunks by position, so a lost chunk must be reread rather than recomputed.
    chunks = cut_lineage(chunks.withColumn("chunk", F.monotonically_increasing_id()))
    doc_totals, word_totals = _count_docs_and_words(chunks)
    num_buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(word_totals[1] / _TOKENS_PER_BUCKET),
    )

    global_word_counts = cut_lineage(
        chunks.mapInArrow(
            functools.partial(ngram_chunks.tally_words, buckets=num_buckets),
            ngram_chunks.PARTIAL_COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda partial_counts: ngram_chunks.aggregate_word_counts(
                partial_counts, model
            ),
            ngram_chunks.GLOBAL_WORD_COUNTS_SCHEMA,
        )
    )
    vocab_size, in_vocab_totals = _compute_vocabulary_stats(global_word_counts)
    corpus_stats = CorpusStats(vocab_size, doc_totals, word_totals, in_vocab_totals)
    global_counts = global_word_counts.select("chunk", "n", "bucket", "counts")
    if model.order > 1:
        global_counts = global_counts.unionByName(
            chunks.groupBy("chunk")
            .cogroup(global_counts.groupBy("chunk"))
            .applyInArrow(
                lambda chunk, counts: ngram_chunks.count_chunk_ngrams(
                    chunk, counts, model, num_buckets
                ),
                ngram_chunks.PARTIAL_COUNTS_SCHEMA,
            )
            .groupBy("n", "bucket")
            .applyInArrow(ngram_chunks.add_up, ngram_chunks.GLOBAL_COUNTS_SCHEMA)
        )
    return (
        chunks.groupBy("chunk")
        .cogroup(global_counts.groupBy("chunk"))
        .applyInArrow(
            lambda chunk, counts: ngram_chunks.score(
                chunk, counts, model, corpus_stats
            ),
            ngram_chunks.SCORE_SCHEMA,
        )
        .withColumn("difference", F.col("target_entropy") - F.col("background_entropy"))
    )


def _count_docs_and_words(chunks: DataFrame) -> tuple[tuple[int, int], tuple[int, int]]:
    """Return the document counts and the word counts, each as a (target, background) pair."""
    doc_lengths = chunks.select(F.inline(F.arrays_zip("in_target", "lengths")))
    target_lengths = F.when(F.col("in_target"), F.col("lengths"))
    totals = doc_lengths.agg(
        F.count_if("in_target"), F.count("*"), F.sum(target_lengths), F.sum("lengths")
    ).first()
    return (totals[0], totals[1]), (totals[2] or 0, totals[3] or 0)


def _compute_vocabulary_stats(
    global_word_counts: DataFrame,
) -> tuple[int, tuple[int, int]]:
    """Return the vocabulary size and the (target, background) occurrence counts of in-vocabulary words."""
    stat_cols = ["size", "target_known", "background_known"]
    vocab_size, target_count, background_count = (
        global_word_counts.select("bucket", *stat_cols)
        .distinct()
        .agg(*map(F.sum, stat_cols))
        .first()
    )
    return vocab_size or 0, (target_count or 0, background_count or 0)
