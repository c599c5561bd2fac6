"""Exact ranks and percentiles without sorting a whole group in one task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedspan.scaling.joins import join_large


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column
) -> DataFrame:
    """Add ``row_no``, a 1-based row number per key. ``bucket`` must be non-decreasing in ``order_col``."""
    bucketed = df.withColumn("bucket", bucket)
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*keys, "bucket").orderBy(order_col)
    )
    return join_large(
        bucketed, _bucket_offsets(bucketed, keys, F.count("*")), [*keys, "bucket"]
    ).select(*df.columns, (F.col("below") + bucket_row_number).alias("row_no"))


def exact_percentiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket: Column,
) -> DataFrame:
    """Compute ``total`` and the named nearest-rank percentiles per key, without interpolation.

    ``frequencies`` has one row per key and distinct value, with its ``count``. A coarse histogram
    over ``bucket``, which must be non-decreasing in the value, identifies the buckets that contain
    the target ranks, and only those are sorted.
    """
    offset, total = F.col("below"), F.col("total")
    ranks = {
        name: F.ceil(total * percentile / 100)
        for name, percentile in percentiles.items()
    }
    contains_rank = reduce(
        operator.or_,
        (rank.between(offset + 1, offset + F.col("size")) for rank in ranks.values()),
    )
    # With a nullable join key, Spark would add a filter to one side of the join and compute the input twice.
    bucketed = frequencies.withColumn("bucket", F.coalesce(bucket, F.lit(0)))
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "bucket").orderBy(value_col)
    )
    return (
        join_large(
            bucketed,
            _bucket_offsets(bucketed, keys, F.sum("count")).filter(contains_rank),
            [*keys, "bucket"],
        )
        .withColumn("reached", offset + running_count)
        .groupBy(*keys)
        .agg(
            F.max(total).alias("total"),
            *(
                F.min(F.when(F.col("reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            ),
        )
    )


def _bucket_offsets(
    bucketed: DataFrame, keys: Sequence[str], size_expr: Column
) -> DataFrame:
    """Return each bucket's ``size``, the row count of preceding buckets (``below``) and the key's ``total``."""
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.groupBy(*keys, "bucket")
        .agg(size_expr.alias("size"))
        .withColumns(
            {
                "below": F.sum("size").over(running_window) - F.col("size"),
                "total": F.sum("size").over(full_window),
            }
        )
    )
