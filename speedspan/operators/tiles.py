"""Task-local congestion tracing on bounded tiles of the grid.

An input table has one row per congested cell, with position ``x`` and time ``y``, and covers one tile or
several non-adjacent tiles. Each tile includes a one-cell halo of surrounding cells, with ``own`` set to false.
"""

import numpy as np
import pyarrow as pa

# Output schemas of label_components and trace_parents.
LABELLED_SCHEMA = "nama_ruas string, nomor bigint, slot bigint, own boolean, at_border boolean, root_nomor bigint, root_slot bigint"
TRACED_SCHEMA = f"{LABELLED_SCHEMA}, hops bigint, final boolean"

# (position, time) offsets. These four and their opposites cover all eight adjacent cells.
_NEIGHBOUR_OFFSETS = ((0, -1), (1, -1), (1, 0), (1, 1))
# Offsets to the candidate parents a cell's congestion may have spread from, in priority order.
_PARENT_OFFSETS = ((0, -1), (1, -1), (1, 0))


def label_components(tile: pa.Table) -> pa.Table:
    """Label every cell, including halo cells, with the root cell of its connected component in the tile."""
    tile = _sort_by_time(tile)
    src = np.tile(np.arange(tile.num_rows), len(_NEIGHBOUR_OFFSETS))
    dst = np.concatenate(_row_indices_at_offsets(tile, _NEIGHBOUR_OFFSETS))
    src, dst = src[dst >= 0], dst[dst >= 0]
    roots = np.arange(tile.num_rows)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        roots, _ = _find_roots(roots)
    return _with_roots(tile, roots)


def trace_parents(tile: pa.Table) -> pa.Table:
    """Trace each non-halo cell through its parents to a root; ``final`` is false if the path leaves the tile."""
    tile = _sort_by_time(tile)
    in_tile = tile["own"].to_numpy()
    parents = np.arange(tile.num_rows)
    for candidates in reversed(_row_indices_at_offsets(tile, _PARENT_OFFSETS)):
        parents = np.where(in_tile & (candidates >= 0), candidates, parents)
    roots, hops = _find_roots(parents)
    traced = _with_roots(tile, roots).append_column("hops", pa.array(hops))
    return traced.append_column("final", pa.array(in_tile[roots])).filter(tile["own"])


def _sort_by_time(tile: pa.Table) -> pa.Table:
    return tile.sort_by([("y", "ascending"), ("x", "ascending")])


def _row_indices_at_offsets(
    tile: pa.Table, offsets: tuple[tuple[int, int], ...]
) -> list[np.ndarray]:
    """For each offset, return the row index of every cell's neighbour at that offset, or -1 if there is none."""
    x, y = tile["x"].to_numpy(), tile["y"].to_numpy()
    width = x.max() - x.min() + 2
    cell_keys = y * width + x
    indices_per_offset = []
    for dx, dy in offsets:
        target_keys = cell_keys + dy * width + dx
        row_indices = np.searchsorted(cell_keys, target_keys).clip(
            max=len(cell_keys) - 1
        )
        indices_per_offset.append(
            np.where(cell_keys[row_indices] == target_keys, row_indices, -1)
        )
    return indices_per_offset


def _find_roots(parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's root and its distance from that root, using pointer doubling. A root is its own parent."""
    hops = (parents != np.arange(len(parents))).astype(np.int64)
    while (parents[parents] != parents).any():
        hops = hops + hops[parents]
        parents = parents[parents]
    return parents, hops


def _with_roots(tile: pa.Table, roots: np.ndarray) -> pa.Table:
    return (
        tile.select(["nama_ruas", "nomor", "slot", "own", "at_border"])
        .append_column("root_nomor", tile["nomor"].take(roots))
        .append_column("root_slot", tile["slot"].take(roots))
    )
