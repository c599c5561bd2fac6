"""Multiple-instance classifier: a document is a bag of sentences and is positive if any sentence is.

Each sentence's probability is a logistic function of its features: words and word prefixes, which act
as stems that cover inflected forms. Probabilities are combined by noisy-OR, with a *leak* term for
positive labels that no sentence explains. Expressed in hazards, -log(1 - p), noisy-OR becomes a sum,
which is numerically stable even for documents with thousands of sentences.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from speedspan.llm.batches import (
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from speedspan.llm.words import (
    WHITE_SPACE_AND_PUNCTUATION,
    byte_membership_mask,
    split_words,
)

STEM_LENGTHS = (4, 5, 6, 7, 8)
SENTENCE_TERMINATORS = b".!?\n"

ASSESSMENT_SCHEMA = "struct<score: double, n_sentences: long, offending: array<struct<start: int, end: int, score: double>>>"
BAG_SCHEMA = "struct<n_sentences: long, sentences: array<int>, features: array<int>>"

# Initialise weights well above zero. Near zero, sentence probabilities are so low that gradients vanish.
_START_WEIGHT = 3.0
_START_BIAS = -9.0
_START_LEAK = -3.0
# During training, cap the probability that one offending sentence explains its document's positive label.
# Without the cap, a word that only ever co-occurs with other insults would learn no weight.
_NOTICED = 0.5


class Sentences:
    """Sentences of a batch of texts, indexed across the batch. Each spans from its first word to its last."""

    def __init__(self, texts: pa.Array):
        self._data, self._bounds = flatten_bytes(texts)
        self._words = split_words(texts, WHITE_SPACE_AND_PUNCTUATION)
        boundaries = np.append(
            np.flatnonzero(byte_membership_mask(self._data, SENTENCE_TERMINATORS)),
            self._bounds,
        )
        self._word_offsets = np.unique(np.searchsorted(self._words.starts, boundaries))
        self.count = len(self._word_offsets) - 1
        # Text i contains the sentences in the range [offsets[i], offsets[i + 1]).
        self.offsets = np.searchsorted(self._word_offsets, self._words.offsets)

    def all_features(self) -> pa.StringArray:
        return pa.concat_arrays(self._features_of_words()).drop_null().unique()

    def with_features(self, names: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index in ``names``) pairs as two arrays, sorted by sentence."""
        sentence_indices = offsets_to_parent_indices(self._word_offsets)
        pairs = []
        for features in self._features_of_words():
            feature_indices = (
                pc.index_in(features, names).fill_null(-1).to_numpy()[self._words.codes]
            )
            pairs.append(
                sentence_indices[feature_indices >= 0] * len(names)
                + feature_indices[feature_indices >= 0]
            )
        return np.divmod(distinct(np.concatenate(pairs)), max(len(names), 1))

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given sentences within their texts, in code points."""
        first_words = self._word_offsets[sentence_indices]
        last_words = self._word_offsets[sentence_indices + 1] - 1
        last_word_lengths = pc.binary_length(self._words.distinct).to_numpy()[
            self._words.codes[last_words]
        ]
        continuation_bytes = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                self._bounds[offsets_to_parent_indices(self.offsets)[sentence_indices]],
                self._words.starts[first_words],
                self._words.starts[last_words] + last_word_lengths,
            )
        )
        return starts - text_starts, ends - text_starts

    def _features_of_words(self) -> list[pa.StringArray]:
        """Return the lowercased distinct words, then one array of asterisk-suffixed stems per stem length.

        A stem is null unless the word is longer than it, so a benign word does not lower the score of
        longer words that start with it.
        """
        words = pc.utf8_lower(self._words.distinct)
        lengths = pc.utf8_length(words)
        stems = (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            )
            for length in STEM_LENGTHS
        )
        return [
            words,
            *(
                pc.if_else(pc.greater(lengths, n), stem, None)
                for n, stem in zip(STEM_LENGTHS, stems)
            ),
        ]


class Bags(NamedTuple):
    """Sparse representation of labelled documents, storing only sentences that contain a selected feature."""

    labels: np.ndarray  # label of each document
    plain: np.ndarray  # number of sentences with no selected features in each document
    documents: np.ndarray  # document index of each stored sentence
    sentences: np.ndarray  # sentence index of each feature occurrence
    features: np.ndarray  # feature index of each feature occurrence

    @classmethod
    def of(cls, table: pa.Table) -> "Bags":
        """Build bags from a table with a ``label`` and the :data:`BAG_SCHEMA` fields for each document."""
        sentence_counts = table["n_sentences"].to_numpy()
        doc_indices = np.repeat(
            np.arange(len(sentence_counts)),
            pc.list_value_length(table["sentences"]).to_numpy(),
        )
        global_indices = (
            lengths_to_offsets(sentence_counts)[doc_indices]
            + pc.list_flatten(table["sentences"]).to_numpy()
        )
        _, first_occurrences, sentence_indices = np.unique(
            global_indices, return_index=True, return_inverse=True
        )
        featureless_counts = sentence_counts - np.bincount(
            doc_indices[first_occurrences], minlength=len(sentence_counts)
        )
        feature_indices = pc.list_flatten(table["features"]).to_numpy()
        return cls(
            table["label"].to_numpy(),
            featureless_counts,
            doc_indices[first_occurrences],
            sentence_indices,
            feature_indices,
        )


@dataclass(frozen=True)
class NoisyOr:
    """Noisy-OR model with feature weights, a bias (log-odds of a featureless sentence) and the leak log-odds."""

    weights: dict[str, float]
    bias: float = _START_BIAS
    leak: float = _START_LEAK

    @classmethod
    def fit(
        cls, bags: Bags, names: list[str], penalty: float, steps: int = 600
    ) -> "NoisyOr":
        """Maximise the likelihood of the document labels using Adam, constraining weights to be non-negative.

        Each weight w has an elastic-net penalty of ``penalty`` * (w + w * w / 20). The L1 term zeroes
        out redundant features; the L2 term spreads weight across features that frequently co-occur.
        """
        params = np.append(
            np.full(len(names), _START_WEIGHT), [_START_BIAS, _START_LEAK]
        )
        first_moment, second_moment = np.zeros((2, len(params)))
        for step in range(1, steps + 1):
            gradient = _compute_gradient(bags, params[:-2], *params[-2:])
            gradient[:-2] += penalty * (1 + params[:-2] / 10)
            gradient[-2:] += penalty * (params[-2:] - [_START_BIAS, _START_LEAK])
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
            )
            params -= 0.2 * (1 - step / steps) * direction
            params[:-2] = np.maximum(params[:-2], 0)
        weights = {
            name: weight for name, weight in zip(names, params.tolist()) if weight > 0
        }
        return cls(weights, *params[-2:].tolist())

    def assess(self, texts: pa.Array, offending_from: float) -> pa.StructArray:
        """Score each text as :data:`ASSESSMENT_SCHEMA`, flagging sentences with probability >= ``offending_from``."""
        sentences = Sentences(texts)
        sentence_indices, feature_indices = sentences.with_features(
            pa.array(list(self.weights), pa.string())
        )
        weights = np.fromiter(self.weights.values(), np.float64)
        hazards = _softplus(
            self.bias
            + np.bincount(sentence_indices, weights[feature_indices], sentences.count)
        )
        doc_hazards = _softplus(self.leak) + np.bincount(
            offsets_to_parent_indices(sentences.offsets), hazards, len(texts)
        )

        probs = -np.expm1(-hazards)
        flagged = np.flatnonzero(probs >= offending_from)
        span_bounds = [bound.astype(np.int32) for bound in sentences.spans(flagged)]
        spans = pa.StructArray.from_arrays(
            [*span_bounds, probs[flagged]], ["start", "end", "score"]
        )
        offending = pa.ListArray.from_arrays(
            np.searchsorted(flagged, sentences.offsets).astype(np.int32), spans
        )
        fields = [-np.expm1(-doc_hazards), np.diff(sentences.offsets), offending]
        return pa.StructArray.from_arrays(fields, ["score", "n_sentences", "offending"])


def to_bags(texts: pa.Array, names: list[str]) -> pa.StructArray:
    """Convert each text to :data:`BAG_SCHEMA`, pairing zero-based sentence indices with feature indices in ``names``."""
    sentences = Sentences(texts)
    sentence_indices, feature_indices = sentences.with_features(
        pa.array(names, pa.string())
    )
    offsets = np.searchsorted(sentence_indices, sentences.offsets).astype(np.int32)
    local_indices = (
        sentence_indices - sentences.offsets[offsets_to_parent_indices(offsets)]
    )
    list_fields = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (local_indices, feature_indices)
    ]
    return pa.StructArray.from_arrays(
        [np.diff(sentences.offsets), *list_fields],
        ["n_sentences", "sentences", "features"],
    )


def count_features(texts: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
    """Count the ``documents`` containing each ``feature`` and how many of them are ``positive``."""
    sentences = Sentences(texts)
    names = sentences.all_features()
    sentence_indices, feature_indices = sentences.with_features(names)
    pairs = distinct(
        offsets_to_parent_indices(sentences.offsets)[sentence_indices] * len(names)
        + feature_indices
    )
    doc_indices, feature_indices = np.divmod(pairs, max(len(names), 1))
    counts = [
        np.bincount(indices, minlength=len(names))
        for indices in (feature_indices, feature_indices[labels[doc_indices]])
    ]
    return pa.record_batch([names, *counts], ["feature", "documents", "positive"])


def _softplus(log_odds: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, log_odds)


def _compute_gradient(
    bags: Bags, weights: np.ndarray, bias: float, leak: float
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights, bias and leak."""
    hazards = _softplus(
        bias + np.bincount(bags.sentences, weights[bags.features], len(bags.documents))
    )
    probs = -np.expm1(-hazards)
    in_positive_doc = bags.labels[bags.documents]
    scaled_probs = _NOTICED * probs
    hazards = np.where(in_positive_doc, -np.log1p(-scaled_probs), hazards)
    hazard_derivatives = np.where(
        in_positive_doc, scaled_probs * (1 - probs) / (1 - scaled_probs), probs
    )
    doc_hazards = (
        _softplus(leak)
        + bags.plain * _softplus(bias)
        + np.bincount(bags.documents, hazards, len(bags.labels))
    )
    grad_doc_hazards = np.where(
        bags.labels, np.exp(-doc_hazards) / np.expm1(-doc_hazards), 1.0
    )
    grad_logits = grad_doc_hazards[bags.documents] * hazard_derivatives
    grad_bias = grad_logits.sum() + (grad_doc_hazards * bags.plain).sum() * -np.expm1(
        -_softplus(bias)
    )
    grad_leak = grad_doc_hazards.sum() * -np.expm1(-_softplus(leak))
    return np.append(
        np.bincount(bags.features, grad_logits[bags.sentences], len(weights)),
        [grad_bias, grad_leak],
    )
