"""Window computations over bounded blocks, avoiding a single window partition per key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 12


def assign_overlapping_blocks(
    df: DataFrame, position_col: str, size: int, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Add ``block`` and ``own`` columns for computing windows with a bounded frame.

    Rows near a block boundary are replicated into the adjacent block with ``own`` set to false. For each
    row where ``own`` is true, its block contains all rows up to ``behind`` positions before it and ``ahead`` after it.
    """
    position = F.col(position_col)
    block_ids = F.sequence(
        F.floor((position - ahead) / size), F.floor((position + behind) / size)
    )
    return df.withColumn("block", F.explode(block_ids)).withColumn(
        "own", F.col("block") == F.floor(position / size)
    )


def with_adjacent_values(
    df: DataFrame, keys: Sequence[str], value_col: str, block: Column
) -> DataFrame:
    """Add ``previous`` and ``next``: the lag and lead of each key's distinct values, regardless of gap size.

    ``block`` must be non-decreasing in the value. Interior rows are resolved within their block;
    only the first and last row of each block share a window partition with the key's other blocks.
    """
    block_window = Window.partitionBy("block", *keys).orderBy(value_col)
    boundary_window = Window.partitionBy("inner_block", *keys).orderBy(value_col)
    return (
        df.withColumn("block", block)
        .withColumns(
            {
                "previous": F.lag(value_col).over(block_window),
                "next": F.lead(value_col).over(block_window),
            }
        )
        .withColumn(
            "inner_block",
            F.when(F.isnotnull("previous") & F.isnotnull("next"), F.col("block")),
        )
        .select(
            *df.columns,
            F.coalesce("previous", F.lag(value_col).over(boundary_window)).alias(
                "previous"
            ),
            F.coalesce("next", F.lead(value_col).over(boundary_window)).alias("next"),
        )
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
    min_length: int = 1,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Find maximal runs of consecutive integer positions per key (gaps and islands).

    Returns the keys, ``run_start``, ``run_end`` and ``run_length``. Positions must be unique within a
    key. ``aggregations`` maps columns to ``F.sum``, ``F.min`` or ``F.max``, applied over each run.
    Runs are first found within blocks; only the partial runs that touch a block boundary (at most
    two per block) are then merged across the key's blocks.
    """
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in (aggregations or {}).items()
    ]
    offset_mask = (1 << block_bits) - 1
    start, end = F.col("run_start"), F.col("run_end")
    length = end - start + 1
    at_boundary = (start.bitwiseAND(offset_mask) == 0) | (
        end.bitwiseAND(offset_mask) == offset_mask
    )

    block_window = Window.partitionBy("block", *keys).orderBy(position_col)
    partial_runs = (
        df.withColumn("block", F.shiftright(position_col, block_bits))
        .withColumn(
            "piece",
            F.col(position_col).bitwiseAND(offset_mask)
            - F.row_number().over(block_window),
        )
        .groupBy("block", *keys, "piece")
        .agg(
            F.min(position_col).alias("run_start"),
            F.max(position_col).alias("run_end"),
            *agg_exprs,
        )
        .filter(at_boundary | (length >= min_length))
        .withColumn("inner_block", F.when(~at_boundary, F.col("block")))
    )
    # The end position minus the cumulative length is constant across contiguous partial runs.
    cumulative_length = F.sum(length).over(
        Window.partitionBy("inner_block", *keys).orderBy("run_start")
    )
    return (
        partial_runs.withColumn("run", end.cast("decimal(20)") - cumulative_length)
        .groupBy("inner_block", *keys, "run")
        .agg(
            F.min(start).alias("run_start"),
            F.max(end).alias("run_end"),
            F.sum(length).alias("run_length"),
            *agg_exprs,
        )
        .filter(F.col("run_length") >= min_length)
        .drop("inner_block", "run")
    )
