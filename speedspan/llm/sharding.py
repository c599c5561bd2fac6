"""Partition a corpus into size-balanced shards of similar documents, using a k-d tree over their metadata.

The tree is built level by level. Each node that covers multiple shards is split along its widest
dimension at the weighted median, or at the corresponding quantile for an odd shard count. Medians
are exact. They are found by iteratively refining histograms aggregated on the executors, so no rows
are sorted or shuffled, and skewed values (e.g. one shared by a third of all rows) need no special
handling. Only the tree and its histograms are collected to the driver; the shard count bounds both.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from speedspan.llm.corpus import doc_id, row_key, pack_rows_with_key
from speedspan.scaling.joins import join_lookup
from speedspan.session import get_shuffle_partitions
from speedspan.workspace import cut_lineage

# Per-row overhead added to the text size.
ROW_OVERHEAD_BYTES = 16
TARGET_BYTES = 1 << 30
MAX_SHARDS = 1 << 20

# A point's key packs its coordinate into the high bits and a tie-breaking hash into the low bits.
_COORDINATE_BITS, _TIE_BITS = 20, 42
# Duplicate texts are colocated unless their total size exceeds both this fraction of a shard and the largest document.
_MAX_GROUP_FRACTION = 0.01
_HISTOGRAM_BINS = 1 << 15
_ROWS_PER_LANE = 1_000_000


@dataclass
class _Split:
    """Search state for splitting a node that covers ``shards`` shards.

    The search finds ``cut``, the maximum key of the left child, which lies in ``[low - 1, high]``.
    ``wanted`` is the number of bytes with keys at or above ``low`` that should go to the left child.
    """

    shards: int
    dimension: int
    low: int
    high: int
    wanted: float
    cut: int | None = None

    def narrow(self, lows: np.ndarray, highs: np.ndarray, weights: np.ndarray) -> None:
        """Narrow the range to the bin where the cumulative weight reaches ``wanted``. Bins must be in ascending order."""
        cumulative_weights = np.cumsum(weights)
        bin_idx = min(
            int(np.searchsorted(cumulative_weights, self.wanted)),
            len(cumulative_weights) - 1,
        )
        self.wanted -= int(cumulative_weights[bin_idx] - weights[bin_idx])
        self.low, self.high = int(lows[bin_idx]), int(highs[bin_idx])
        if self.low == self.high:
            self.cut = self.low if 2 * self.wanted >= weights[bin_idx] else self.low - 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Return a manifest of all rows with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards are numbered from 0, and slots are contiguous within each shard. If ``shards`` is not given,
    it is derived from ``target_bytes``. A row's size is the UTF-8 length of its text plus
    :data:`ROW_OVERHEAD_BYTES`. Numeric ``dimensions`` are min-max scaled over the corpus, with null, NaN
    and infinities ordered first; other types are hashed, which keeps equal values together.

    Duplicate texts are colocated in one shard unless that would unbalance the shards. Duplicate rows
    are always colocated, each in its own slot. Each split deviates from its target by at most half the
    size of the largest such group. IDs may be null. The result is independent of the input partitioning.
    """
    return _build_manifest(docs, dimensions, shards, target_bytes).drop("row_key")


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
) -> None:
    """Write the corpus to a new directory, with one Parquet file per ``shard=<number>/`` partition.

    An existing ``shard`` column is replaced.
    """
    manifest_df = _build_manifest(docs, dimensions, shards, target_bytes)
    assignments_df = cut_lineage(
        manifest_df.groupBy("row_key", "shard").agg(F.min("slot").alias("slot"))
    )
    sharded_df = join_lookup(
        pack_rows_with_key(docs.drop("shard")), assignments_df, ["row_key"]
    )
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def _build_manifest(
    docs: DataFrame, dimensions: Sequence[Column], shards: int | None, target_bytes: int
) -> DataFrame:
    if not dimensions:
        raise ValueError("the tree needs at least one dimension")
    axis_cols = [f"axis_{i}" for i in range(len(dimensions))]
    text = F.coalesce("text", F.lit(""))
    metadata_df = cut_lineage(
        docs.select(
            row_key(),
            doc_id(),
            (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
            *(
                _get_dimension_value(docs, dimension).alias(axis)
                for dimension, axis in zip(dimensions, axis_cols)
            ),
        )
    )
    range_aggs = [F.array(F.min(axis), F.max(axis)).alias(axis) for axis in axis_cols]
    size_aggs = [
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
    ]
    stats = metadata_df.agg(*size_aggs, *range_aggs).first()
    total_bytes = stats.bytes or 0
    shards = max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must lie from 1 to {MAX_SHARDS}, not at {shards}"
        )

    metadata_df = metadata_df.withColumns(
        {axis: _quantise_position(F.col(axis), *stats[axis]) for axis in axis_cols}
    )
    points_df = _colocate_duplicates(
        metadata_df,
        axis_cols,
        max(_MAX_GROUP_FRACTION * total_bytes / shards, stats.largest or 0),
    ).withColumn("shard", F.lit(0))
    nodes = {0: shards} if total_bytes else {}
    while nodes := {
        node_id: n_shards for node_id, n_shards in nodes.items() if n_shards > 1
    }:
        points_df, nodes = _split_level(cut_lineage(points_df), axis_cols, nodes)

    n_buckets = math.ceil(
        max(4 * get_shuffle_partitions(docs.sparkSession), stats.rows / _ROWS_PER_LANE)
        / shards
    )
    return _assign_slots(points_df, n_buckets).select(
        "row_key", "doc_id", "size", "text_crc32", "shard", "slot"
    )


def _get_dimension_value(docs: DataFrame, dimension: Column) -> Column:
    if not isinstance(docs.select(dimension).schema[0].dataType, NumericType):
        return F.xxhash64(dimension).cast("double")
    value = dimension.cast("double")
    return F.when(F.abs(value) < math.inf, value)


def _quantise_position(
    position: Column, min_value: float | None, max_value: float | None
) -> Column:
    if min_value == max_value:
        return position.isNotNull().cast("long")
    scaled = (position / 2 - min_value / 2) / (max_value / 2 - min_value / 2)
    return F.coalesce(1 + F.floor(scaled * ((1 << _COORDINATE_BITS) - 2)), F.lit(0))


def _colocate_duplicates(
    df: DataFrame, axis_cols: list[str], max_group_bytes: float
) -> DataFrame:
    """Give each small group of duplicate texts the same coordinates and ``tie`` hash, so no split separates it."""
    duplicate_groups_df = cut_lineage(
        df.groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("bytes"),
            F.array(*map(F.min, axis_cols)).alias("corner"),
        )
        .filter((F.col("rows") > 1) & (F.col("bytes") <= max_group_bytes))
        .select("group", "corner")
    )
    tie_hash = F.xxhash64("group", F.when(F.col("corner").isNull(), F.col("doc_id")))
    coordinates = {
        axis: F.coalesce(F.col("corner")[i], axis) for i, axis in enumerate(axis_cols)
    }
    joined_df = join_lookup(df, duplicate_groups_df, ["group"], "left")
    return joined_df.withColumns(
        {"tie": F.shiftrightunsigned(tie_hash, 64 - _TIE_BITS), **coordinates}
    ).drop("group", "corner")


def _split_level(
    points_df: DataFrame, axis_cols: list[str], nodes: dict[int, int]
) -> tuple[DataFrame, dict[int, int]]:
    """Split all given nodes at once. A node is named by its first shard and maps to its number of shards."""
    range_aggs = [F.array(*map(agg_fn, axis_cols)) for agg_fn in (F.min, F.max)]
    splits = {}
    for node_id, node_bytes, lows, highs in (
        points_df.groupBy("shard").agg(F.sum("size"), *range_aggs).collect()
    ):
        if n_shards := nodes.get(node_id):
            widest_axis = int(np.argmax(np.subtract(highs, lows)))
            low = lows[widest_axis] << _TIE_BITS
            high = (highs[widest_axis] + 1 << _TIE_BITS) - 1
            splits[node_id] = _Split(
                n_shards,
                widest_axis,
                low,
                high,
                node_bytes * (n_shards // 2) / n_shards,
            )

    key = F.shiftleft(
        F.get(F.array(*axis_cols), F.col("dimension").cast("int")), _TIE_BITS
    ) + F.col("tie")
    while pending_splits := {
        node_id: split for node_id, split in splits.items() if split.cut is None
    }:
        _narrow_split_ranges(
            _join_splits(points_df, pending_splits, "inner").withColumn("key", key),
            pending_splits,
        )

    shard_offset = F.when(
        key > F.col("cut"), F.expr("shards div 2").cast("int")
    ).otherwise(0)
    reassigned_df = _join_splits(points_df, splits, "left").withColumn(
        "shard", F.col("shard") + shard_offset
    )
    children = {}
    for node_id, split in splits.items():
        n_left_shards = split.shards // 2
        children |= {
            node_id: n_left_shards,
            node_id + n_left_shards: split.shards - n_left_shards,
        }
    return reassigned_df.select(*points_df.columns), children


def _narrow_split_ranges(points_df: DataFrame, splits: dict[int, _Split]) -> None:
    """In one pass, build a histogram over each split's remaining key range and narrow the range to one bin."""
    n_bins = max(8, _HISTOGRAM_BINS // len(splits))
    bin_idx = F.expr(f"(key - low) div ((high - low) div {n_bins} + 1)")
    histogram = (
        points_df.filter(F.col("key").between(F.col("low"), F.col("high")))
        .groupBy("shard", bin_idx)
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("weight"),
        )
        .toArrow()
        .sort_by([("shard", "ascending"), ("low", "ascending")])
    )
    node_ids, *columns = (
        histogram[name].to_numpy() for name in ("shard", "low", "high", "weight")
    )
    for start, end in itertools.pairwise(
        [*np.unique(node_ids, return_index=True)[1], len(node_ids)]
    ):
        splits[node_ids[start]].narrow(*(column[start:end] for column in columns))


def _join_splits(
    points_df: DataFrame, splits: dict[int, _Split], how: str
) -> DataFrame:
    """Broadcast join each point to its node's split. There are fewer than :data:`MAX_SHARDS` splits."""
    field_names = ("shards", "dimension", "low", "high", "cut")
    columns = {
        name: pa.array([getattr(split, name) for split in splits.values()], pa.int64())
        for name in field_names
    }
    splits_table = pa.table({"shard": pa.array(list(splits), pa.int32()), **columns})
    return points_df.join(
        F.broadcast(points_df.sparkSession.createDataFrame(splits_table)), "shard", how
    )


def _assign_slots(points_df: DataFrame, n_buckets: int) -> DataFrame:
    """Number each shard's rows in pseudo-random order, hash-bucketed by ``lane`` so no task sorts a whole shard."""
    row_hash = F.xxhash64("row_key")
    points_df = points_df.withColumn("lane", F.pmod(row_hash, F.lit(n_buckets)))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offsets_df = cut_lineage(
        points_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("start"))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy("shard", "lane").orderBy(row_hash, "row_key")
        )
        - 1
    )
    return join_lookup(points_df, offsets_df, ["shard", "lane"]).withColumn(
        "slot", F.col("start") + index_in_bucket
    )
