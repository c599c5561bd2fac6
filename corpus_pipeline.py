"""Pipeline that cleans raw documents and encodes them as token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the data directory, from which it reads
the ``labels`` or ``benchmark`` table if needed. Every stage except the last preserves the document schema.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.llm.batches import use_small_batches
from speedspan.llm.corpus import read_table
from speedspan.llm.decontamination import drop_contaminated
from speedspan.llm.near_duplicates import drop_near_duplicates
from speedspan.llm.piece_codec import encode_documents
from speedspan.llm.piece_model import read_model
from speedspan.llm.secret_scan import redact_secrets
from speedspan.llm.toxicity import drop_toxic, fit_toxicity
from speedspan.session import build_session
from speedspan.workspace import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    use_small_batches(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact obvious credentials, plus other random-looking values that appear in only one source."""
    return redact_secrets(docs, owner=F.col("source"), repository=F.col("doc_id"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs using the SentencePiece model in ``TOKENIZER_DIR``."""
    use_small_batches(spark)
    return encode_documents(docs, read_model(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the Parquet table of token ids"
    )
    arguments = parser.parse_args(argv)
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
