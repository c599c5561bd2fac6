"""Spatiotemporal congestion analysis: queues, congestion events and their origins.

A cell is a position (section and segment number) and a five-minute slot in which that segment
exceeds the threshold. Finding events and origins requires traversing arbitrarily long chains of
cells. The grid is partitioned into bounded tiles that are processed independently, and only links
across tile borders go through an iterative join, so neither a long section nor a long-lasting
event ends up in a single task.
"""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speedspan.functions import clock
from speedspan.functions.traffic import THRESHOLD
from speedspan.operators import tiles
from speedspan.operators.readings import find_exceeding_slots
from speedspan.operators.relation import segment_positions
from speedspan.scaling.blocks import find_consecutive_runs
from speedspan.scaling.graphs import advance, connected_components, resolve_pointers
from speedspan.session import get_shuffle_partitions
from speedspan.workspace import cut_lineage

# Pickle the tiles module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tiles)

_CELLS_PER_CALL = 100_000
_BUCKETS_PER_PARTITION = 8


class TileShape(NamedTuple):
    """Tile dimensions as base-2 exponents. The default is 256 segments by about two weeks."""

    place_bits: int = 8
    time_bits: int = 12


def find_congested_cells(
    readings: DataFrame, relation: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the distinct congested cells as ``nama_ruas``, ``nomor`` and ``slot``."""
    return slots_to_cells(find_exceeding_slots(readings, threshold), relation)


def slots_to_cells(slots: DataFrame, relation: DataFrame) -> DataFrame:
    """Map segment slots to distinct cells. A segment listed at several positions yields one cell for each."""
    return (
        slots.join(segment_positions(relation), "nama_segment")
        .select("nama_ruas", "nomor", "slot")
        .distinct()
    )


def find_queues(cells: DataFrame) -> DataFrame:
    """Find runs of consecutive segment numbers per section and slot: ``run_start``, ``run_end``, ``run_length``."""
    return find_consecutive_runs(cells, ["slot", "nama_ruas"], "nomor")


def queue_extents(cells: DataFrame) -> DataFrame:
    """Return the tail, head and length of each run of consecutive congested segments, per section and slot."""
    return find_queues(cells).select(
        "nama_ruas",
        clock.slot_start("slot").alias("slot_start"),
        F.col("run_start").alias("tail_nomor"),
        F.col("run_end").alias("head_nomor"),
        F.col("run_length").alias("queue_length"),
    )


def find_congestion_events(
    cells: DataFrame, tile_shape: TileShape = TileShape()
) -> DataFrame:
    """Find the connected components of cells adjacent in space or time, each with its extent and starting cell."""
    labelled = _apply_per_tile(
        cells, tile_shape, tiles.label_components, tiles.LABELLED_SCHEMA
    ).withColumn("node", _build_node_key("root_"))
    # A border cell is labelled in up to four tiles. Link these labels, as they belong to the same event.
    label_edges = (
        labelled.filter(F.col("at_border"))
        .groupBy("nama_ruas", "slot", "nomor")
        .agg(F.collect_set("node").alias("labels"))
        .select(F.array_min("labels").alias("a"), F.explode("labels").alias("b"))
    )
    tile_components = (
        labelled.filter(F.col("own"))
        .groupBy("node")
        .agg(
            F.max(F.struct((-F.col("slot")).alias("earliness"), "nomor")).alias(
                "start"
            ),
            F.max("slot").alias("last_slot"),
            F.min("nomor").alias("low_nomor"),
            F.max("nomor").alias("high_nomor"),
            F.count("*").alias("cells"),
        )
    )
    event_key = F.coalesce("root", "node")
    return (
        tile_components.join(connected_components(label_edges), "node", "left")
        .groupBy(event_key.alias("event"), F.col("node.nama_ruas").alias("nama_ruas"))
        .agg(
            clock.slot_start(-F.max("start")["earliness"]).alias("start_slot"),
            F.max("start")["nomor"].alias("start_nomor"),
            clock.slot_start(F.max("last_slot")).alias("end_slot"),
            F.min("low_nomor").alias("low_nomor"),
            F.max("high_nomor").alias("high_nomor"),
            F.sum("cells").alias("cells"),
        )
        .drop("event")
    )


def find_congestion_origins(
    cells: DataFrame, tile_shape: TileShape = TileShape()
) -> DataFrame:
    """Trace each cell back to the cell where its queue began, and count the hops to it.

    A cell's parent is the first of these cells that exists: the same position in the previous slot,
    the next position downstream in the previous slot, or the next position downstream in the same slot.
    """
    traced = _apply_per_tile(
        cells, tile_shape, tiles.trace_parents, tiles.TRACED_SCHEMA
    )
    pointers = traced.select(
        _build_node_key().alias("node"),
        _build_node_key("root_").alias("target"),
        "hops",
        "final",
        "at_border",
    )
    # A path can only enter a tile at its border, so resolving the border cells covers all cross-tile paths.
    border_pointers = resolve_pointers(pointers.filter(F.col("at_border")))
    return advance(pointers, border_pointers).select(
        "node.nama_ruas",
        "node.nomor",
        clock.slot_start("node.slot").alias("slot_start"),
        F.col("target.nomor").alias("origin_nomor"),
        clock.slot_start("target.slot").alias("origin_slot"),
        "hops",
    )


def compute_queue_growth(origins: DataFrame) -> DataFrame:
    """Compute how far and how fast queues spread upstream, from the output of :func:`find_congestion_origins`.

    Queues that never spread are excluded. ``segments_per_hour`` is null for a queue that reached its
    full length in its first slot.
    """
    reach = F.col("origin_nomor") - F.col("tail.nomor")
    minutes = clock.minutes_between(
        clock.to_epoch_seconds("origin_slot"), clock.to_epoch_seconds("tail.slot_start")
    )
    return (
        origins.groupBy("nama_ruas", "origin_nomor", "origin_slot")
        .agg(
            F.count("*").alias("cells"),
            F.min(F.struct("nomor", "slot_start")).alias("tail"),
        )
        .filter(reach > 0)
        .withColumns({"reach": reach, "minutes_to_reach": minutes})
        .withColumn(
            "segments_per_hour", F.try_divide(F.col("reach") * 60, "minutes_to_reach")
        )
        .drop("tail")
    )


def _build_node_key(prefix: str = "") -> Column:
    """Build the struct key that identifies a cell, or its root if ``prefix`` is ``root_``."""
    return F.struct(
        "nama_ruas",
        F.col(f"{prefix}slot").alias("slot"),
        F.col(f"{prefix}nomor").alias("nomor"),
    )


def _apply_per_tile(
    cells: DataFrame,
    tile_shape: TileShape,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every tile, including its halo of neighbouring cells, and materialise the result for reuse.

    Most tiles are sparse, so they are concatenated along the time axis, separated by a gap, and processed in batches.
    """
    tile_key = ("tile_x", "tile_y", "nama_ruas")
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(cells.sparkSession)
    length_with_halo_and_gap = (1 << tile_shape.time_bits) + 3
    tiled = (
        cells.withColumns({"own": F.lit(True), "at_border": F.lit(False)})
        .transform(_tile_along_axis, "nomor", "x", tile_shape.place_bits)
        .transform(_tile_along_axis, "slot", "y", tile_shape.time_bits)
        .withColumn("bucket", F.pmod(F.xxhash64(*tile_key), num_buckets))
        .withColumn(
            "first_cell",
            F.rank()
            .over(Window.partitionBy("bucket").orderBy(*tile_key))
            .cast("bigint"),
        )
        .withColumn("call", F.floor(F.col("first_cell") / _CELLS_PER_CALL))
        .withColumn("y", F.col("y") + F.col("first_cell") * length_with_halo_and_gap)
    )
    return cut_lineage(tiled.groupBy("bucket", "call").applyInArrow(func, schema))


def _tile_along_axis(
    cells: DataFrame, position: str, axis: str, bits: int
) -> DataFrame:
    """Assign each cell a tile and local coordinate on one axis, and replicate border cells to the adjacent tile."""
    tile_size = 1 << bits
    owner_tile = F.shiftright(position, bits)
    offset = F.col(position).bitwiseAND(tile_size - 1)
    tile = F.col(f"tile_{axis}")
    is_first = offset == 0
    is_last = offset == tile_size - 1
    target_tiles = F.sequence(
        owner_tile - is_first.cast("int"), owner_tile + is_last.cast("int")
    )
    return cells.withColumn(f"tile_{axis}", F.explode(target_tiles)).withColumns(
        {
            axis: (owner_tile - tile) * tile_size + offset,
            "own": F.col("own") & (tile == owner_tile),
            "at_border": F.col("at_border") | is_first | is_last,
        }
    )
