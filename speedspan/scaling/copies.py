"""Map-side deduplication before a shuffle, for inputs where a row may be heavily duplicated."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def thin_out_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle. Rows with equal keys must be identical.

    Unlike a batch ``distinct``, a streaming ``dropDuplicates`` does no partial aggregation before its
    shuffle, so it would send all duplicates of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def bundle_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group rows by key within each Arrow batch, without a shuffle.

    The distinct combinations of the non-key columns are collected into ``bundle``, an array of structs.
    Expressions that depend only on the keys can then be evaluated once per group.
    """
    keys = list(keys)
    value_cols = [name for name in rows.columns if name not in keys]

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indexed = pa.table(batch).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            distinct = indexed.group_by(keys + value_cols, use_threads=False).aggregate(
                [("row", "min")]
            )
            grouped = distinct.group_by(keys, use_threads=False).aggregate(
                [("row_min", "list")]
            )
            row_indices = grouped["row_min_list"].combine_chunks()
            value_structs = (
                batch.select(value_cols).take(row_indices.values).to_struct_array()
            )
            bundle = pa.ListArray.from_arrays(row_indices.offsets, value_structs)
            yield from grouped.select(keys).append_column("bundle", bundle).to_batches()

    return rows.mapInArrow(
        group_batches,
        rows.select(*keys, F.array(F.struct(*value_cols)).alias("bundle")).schema,
    )
