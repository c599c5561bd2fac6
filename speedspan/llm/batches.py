"""Helpers for running NumPy and Arrow code over a task's batches in size-bounded slices."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The intermediate arrays built from a slice of text take roughly 20 times its size in memory.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to two slices, unless a size is already configured.

    By default a batch of documents takes tens of megabytes and is held in several off-heap copies,
    which matters on small executors. Operators never call this; it is meant for the job that owns
    the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def split_into_slices(
    values: pa.Array | pa.ChunkedArray, max_size: int = SLICE_BYTES
) -> list[slice]:
    """Split a string or list array into balanced slices of up to roughly ``max_size`` bytes or elements.

    Individual values are never split.
    """
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    cumulative_sizes = np.cumsum(np.asarray(sizes.fill_null(0)) + 1)
    if not len(cumulative_sizes):
        return []
    split_points = np.linspace(
        0, cumulative_sizes[-1], math.ceil(cumulative_sizes[-1] / max_size) + 1
    )
    return [
        slice(*bounds)
        for bounds in itertools.pairwise(
            np.unique(np.searchsorted(cumulative_sizes, split_points, "right")).tolist()
        )
    ]


def map_slices(
    values: Column, result_type: str, kernel_factory: Callable[[], Kernel]
) -> Column:
    """Apply a kernel to a column slice by slice. The kernel is created once per task, so it can hold a model."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for row_slice in split_into_slices(batch):
                yield kernel(batch[row_slice])
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_kernel, result_type)(values)


def iter_grouped_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by ``key`` so that no group spans batches, and yield each batch with its group slices."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        group_starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        if group_starts[-1]:
            yield batch[: group_starts[-1]], [
                slice(*bounds) for bounds in itertools.pairwise(group_starts)
            ]
        pending = batch[group_starts[-1] :]
    if pending is not None and pending.num_rows:
        yield pending, [slice(0, pending.num_rows)]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from concatenated bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list, given the list ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
