"""Explicit join strategies for skewed keys or two large inputs, where size estimates cannot be relied on."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedspan.session import get_shuffle_partitions
from speedspan.workspace import persisted

MAX_BROADCAST_BYTES = 32 << 20
DEFAULT_SALT_BUCKETS = 16

# A key is hot, and gets salted, if its rows exceed this fraction of an average shuffle partition.
_HOT_KEY_SHARE = 0.25


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    typical: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table (inner, left, semi or anti) without sending a hot key to a single task.

    The lookup table is measured first, which triggers a Spark job. If it is small it is broadcast,
    and the facts are not shuffled; otherwise this falls back to :func:`join_salted`.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return join_salted(facts, lookup, keys, how, typical)


def join_large(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    by_hash: bool = False,
) -> DataFrame:
    """Sort-merge join two DataFrames that both grow with the number of readings.

    Spark estimates sizes from compressed files, and could otherwise broadcast a large side by mistake.
    ``by_hash`` uses a shuffled hash join, which sorts neither side, but the caller must ensure that
    each partition of ``right`` fits in memory.
    """
    return left.join(
        right.hint("shuffle_hash" if by_hash else "merge"), list(keys), how
    )


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether broadcast joins are enabled and the rows, serialised as JSON, fit in ``max_bytes``.

    File size is not a reliable measure, since a small compressed file can hold many long names.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    (size_bytes,) = (
        rows.select(F.to_json(F.struct("*")).alias("text"))
        .agg(F.sum(F.octet_length("text")))
        .first()
    )
    return (size_bytes or 0) <= max_bytes


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    typical: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its row count.

    Only the lookup rows of hot keys are replicated. Key frequencies come from ``facts``, or from
    ``typical``, a representative DataFrame to pass when it is cheaper to scan or ``facts`` is a stream.
    For a stream without ``typical``, every key gets :data:`DEFAULT_SALT_BUCKETS` salt buckets. The
    result is the same in all three cases.
    """
    sample_df = facts if typical is None else typical
    if sample_df.isStreaming:
        facts, lookup = (
            side.withColumn("salts", F.lit(DEFAULT_SALT_BUCKETS))
            for side in (facts, lookup)
        )
    elif hot_keys := find_hot_keys(sample_df, keys):
        facts, lookup = (with_salts(side, keys, hot_keys) for side in (facts, lookup))
    else:
        return join_large(facts, lookup, keys, how)

    # The salt must be deterministic so that a retried task routes each row the same way. The input
    # partition ID is included in the hash so that duplicate rows are spread out as well.
    hashable_cols = [
        name
        for name, data_type in facts.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    salted_facts = facts.withColumn(
        "salt", F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), "salts")
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return join_large(
        salted_facts.drop("salts"),
        replicated_lookup.drop("salts"),
        [*keys, "salt"],
        how,
    ).drop("salt")


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to its number of salt buckets.

    Regardless of table size, there are at most four hot keys per shuffle partition.
    ``num_partitions`` defaults to the session's shuffle partition count.
    """
    num_buckets = math.ceil(
        (num_partitions or get_shuffle_partitions(rows.sparkSession)) / _HOT_KEY_SHARE
    )
    with persisted(rows.groupBy(F.xxhash64(*keys)).count()) as key_counts:
        (total_rows,) = key_counts.agg(F.sum("count")).first()
        rows_per_bucket = math.ceil((total_rows or 0) / num_buckets)
        hot_key_counts = key_counts.filter(F.col("count") > rows_per_bucket).collect()
    return {
        key_hash: math.ceil(count / rows_per_bucket)
        for key_hash, count in hot_key_counts
    }


def with_salts(rows: DataFrame, keys: Sequence[str], hot: dict[int, int]) -> DataFrame:
    """Add ``salts``: the key's salt bucket count from :func:`find_hot_keys`, or 1 if the key is not hot."""
    if not hot:
        return rows.withColumn("salts", F.lit(1).cast("long"))
    salt_counts = rows.sparkSession.createDataFrame(
        pa.table({"key_hash": list(hot), "salts": list(hot.values())})
    )
    return (
        rows.withColumn("key_hash", F.xxhash64(*keys))
        .join(F.broadcast(salt_counts), "key_hash", "left")
        .fillna({"salts": 1})
        .drop("key_hash")
    )
