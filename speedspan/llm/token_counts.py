"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds every piece that occurs in a word. The Viterbi recurrence then tracks
only the best score and its path's token count at each position, so no lattice or backtracking is
needed. Word counts are cached per task.
"""

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.llm.batches import map_slices, lengths_to_offsets
from speedspan.llm.corpus import doc_id, valid_text
from speedspan.llm.piece_model import (
    SPACE_MARKER,
    UNKNOWN_PENALTY,
    PieceModel,
    WordSplitter,
)
from speedspan.llm.words import WordCache


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, including duplicates and null IDs.

    Empty and null texts have zero tokens. No shuffle is required.
    """
    n_bytes = F.octet_length(valid_text()).cast("long")
    return docs.select(
        doc_id(),
        n_bytes.alias("n_bytes"),
        token_count(F.col("text"), model).alias("n_tokens"),
    )


def token_count(text: Column, model: bytes) -> Column:
    """Return the token count of a text's best segmentation under a serialized SentencePiece ``model``.

    The pieces and scores are treated as a unigram vocabulary regardless of the training algorithm. For a
    BPE model, the result is not the BPE token count; use :mod:`speedspan.llm.piece_codec` for that.
    """
    PieceModel.parse(model)
    return map_slices(
        valid_text(text), "long", lambda: ViterbiCounter(PieceModel.parse(model))
    )


class ViterbiCounter:
    """Token counter that follows the unigram tokenizer's segmentation rules.

    Score ties are broken in favor of the path whose last piece starts earliest. An out-of-vocabulary
    character counts as one token per UTF-8 byte if byte fallback is enabled; otherwise consecutive
    unknown characters count as a single token. Scores are summed in double precision.
    """

    def __init__(self, model: PieceModel):
        scores = {
            text.replace(SPACE_MARKER, " "): score
            for text, score in model.scores().items()
            if " " not in text
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback
        self._alphabet = frozenset(text for text in scores if len(text) == 1)
        self._automaton = ahocorasick.Automaton()
        for text, score in scores.items():
            self._automaton.add_word(text, (len(text), score, 1))
        self._automaton.make_automaton()
        self._split = WordSplitter(model)
        self._counts = WordCache(
            lambda words: pa.array(list(map(self._count_word, words)), pa.int64())
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._split(texts)
        token_counts = self._counts(words.distinct).to_numpy()
        return pa.array(
            np.diff(lengths_to_offsets(token_counts[words.codes])[words.offsets])
        )

    def _count_word(self, word: str) -> int:
        """Return the token count of the word's best segmentation.

        Matches are ordered by end position, longest first, so only a strictly higher score replaces the best path.
        """
        matches = self._automaton.iter(word)
        if not self._alphabet.issuperset(word):
            matches = sorted(
                [*matches, *self._unknowns(word)], key=lambda match: match[0]
            )
        # Both lists are indexed by a path's end position; the extra entry at index -1 is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        token_counts = [0] * (len(word) + 1)
        last_unknown_end = None
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if n_tokens is None:
                    n_tokens = last_unknown_end != end - 1
                    last_unknown_end = end
                best_scores[end], token_counts[end] = (
                    score,
                    token_counts[end - length] + n_tokens,
                )
        return token_counts[len(word) - 1]

    def _unknowns(self, word: str) -> list[tuple[int, tuple[int, float, int | None]]]:
        """Return matches for out-of-vocabulary characters.

        A token count of ``None`` means one token, or zero if the character continues a run of unknowns.
        """
        return [
            (
                end,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else None,
                ),
            )
            for end, char in enumerate(word.replace(" ", SPACE_MARKER))
            if word[end] not in self._alphabet
        ]
