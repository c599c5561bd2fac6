"""Toxicity detection by multiple-instance learning: trains on document labels and flags individual sentences.

See :mod:`speedspan.llm.noisy_or` for the model. Spark counts every feature in the training documents
and selects those significantly associated with the toxic label. Each document is then reduced to the
few sentences that contain a selected feature, which leaves little enough data to fit on the driver.
Scoring is a single pass over the corpus without a shuffle.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speedspan.llm import noisy_or
from speedspan.llm.batches import map_slices, split_into_slices
from speedspan.llm.corpus import doc_id, valid_text
from speedspan.llm.noisy_or import Bags, NoisyOr
from speedspan.workspace import cut_lineage

THRESHOLD = 0.7
OFFENDING_THRESHOLD = 0.5

_EXPECTED_FALSE_FEATURES = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: fit on at most ``max_documents`` labelled documents with at most ``max_features`` features.

    Larger inputs are sampled by taking the smallest id hashes. If duplicate ids still push the sample
    over the limit, the smallest text hashes are taken. ``penalty`` is the regularisation cost per unit
    of weight, in nats.
    """

    max_documents: int = 30_000
    max_features: int = 2_000
    penalty: float = 0.16


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> NoisyOr:
    """Fit a model on the documents listed in ``labels``, which has columns ``doc_id`` and ``toxic`` (1 or 0).

    Null labels and ids are ignored. A document with several labels is toxic if any of them is. Identical
    texts are deduplicated and labelled by majority vote, with ties counted as toxic. Unless both classes
    are present, no features are learned and the scores follow the base rate.
    """
    sample = cut_lineage(_sample_labelled_texts(docs, labels, config.max_documents))
    feature_names = _select_features(sample, config.max_features)
    bag = map_slices(
        F.col("text"),
        noisy_or.BAG_SCHEMA,
        lambda: functools.partial(noisy_or.to_bags, names=feature_names),
    )
    bags = sample.select("digest", "label", bag.alias("bag")).select(
        "digest", "label", "bag.*"
    )
    training_table = bags.orderBy("digest").limit(config.max_documents).toArrow()
    return NoisyOr.fit(Bags.of(training_table), feature_names, config.penalty)


def score_toxicity(
    docs: DataFrame, model: NoisyOr, offending_from: float = OFFENDING_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_sentences`` and ``offending`` for every row, including duplicates and null ids.

    The score is the probability of a toxic label and depends only on the text; empty or null text gets
    the model's leak probability. ``offending`` lists the sentences whose own probability is at least
    ``offending_from``, each with its ``start`` and ``end`` offsets in code points and its ``score``.
    """
    return docs.select(
        doc_id(), _build_assessment_column(model, offending_from).alias("found")
    ).select("doc_id", "found.*")


def drop_toxic(
    docs: DataFrame, model: NoisyOr, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold."""
    return docs.filter(_build_assessment_column(model, math.inf)["score"] < threshold)


def _build_assessment_column(model: NoisyOr, offending_from: float) -> Column:
    assess = functools.partial(model.assess, offending_from=offending_from)
    return map_slices(valid_text(), noisy_or.ASSESSMENT_SCHEMA, lambda: assess)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return the distinct texts of at most ``sample_size`` labelled ids, with their ``digest`` and ``label``."""
    sampled_labels = (
        labels.select(doc_id(), (F.col("toxic").cast("int") == 1).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return (
        docs.select(doc_id(), valid_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg((F.avg(F.col("label").cast("int")) >= 0.5).alias("label"))
        .withColumn("digest", F.xxhash64("text"))
    )


def _select_features(sample: DataFrame, max_features: int) -> list[str]:
    """Return the features associated with toxic documents, most significant first.

    Each feature is scored by the log-likelihood ratio of its documents' labels against the base rate.
    To correct for multiple testing, the threshold rises with the number of candidates, so that at most
    about :data:`_EXPECTED_FALSE_FEATURES` pass by chance.
    """
    document_count, toxic_count = sample.agg(F.count("*"), F.count_if("label")).first()
    if not 0 < toxic_count < document_count:
        return []
    base_rate = toxic_count / document_count
    feature_counts = cut_lineage(
        sample.select("text", "label")
        .mapInArrow(_count_features, "feature string, documents long, positive long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"), F.sum("positive").alias("positive"))
        .filter(F.col("documents") > 2)
    )

    def compute_llr_term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (rate * F.col("documents")))
        ).otherwise(0)

    positive = F.col("positive")
    llr = compute_llr_term(positive, base_rate) + compute_llr_term(
        F.col("documents") - positive, 1 - base_rate
    )
    llr_threshold = math.log1p(feature_counts.count() / _EXPECTED_FALSE_FEATURES)
    significant = feature_counts.filter(
        (positive > base_rate * F.col("documents")) & (llr > llr_threshold)
    )
    return [
        row.feature
        for row in significant.orderBy(llr.desc(), "feature")
        .select("feature")
        .take(max_features)
    ]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_into_slices(batch["text"]):
            yield noisy_or.count_features(
                batch["text"][row_slice],
                batch["label"][row_slice].to_numpy(zero_copy_only=False),
            )
