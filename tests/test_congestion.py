"""Compare congestion events, origins and co-exceedance pairs against brute-force implementations.

Tiles and per-task segment batches are kept small so that the data crosses their boundaries.
"""

import random
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest

from speedspan.operators import congestion
from speedspan.operators.congestion import TileShape
from speedspan.operators.pairs import find_co_exceedance_pairs
from tests.builders import at, make_df, make_reading, make_readings_df, make_relation_df
from tests.comparison import assert_rows_equal

CELL_SCHEMA = "nama_ruas string, nomor bigint, slot bigint"
TILE_SHAPES = [TileShape(1, 2), TileShape()]

SECTIONS = {
    "scattered": set(
        random.Random(5).sample(list(product(range(-6, 7), range(-10, 11))), 100)
    ),
    "long jam": {(3, slot) for slot in range(60)},
    "long queue": {(nomor, 7) for nomor in range(30)},
    "diagonals": {(step, step) for step in range(12)}
    | {(step, 11 - step) for step in range(12)},
}
CELLS = [(section, *cell) for section, cells in SECTIONS.items() for cell in cells]


def start(slot: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(minutes=5 * slot)


@pytest.mark.parametrize("shape", TILE_SHAPES)
def test_events_match_flood_fill(spark, shape):
    expected = []
    for section, cells in SECTIONS.items():
        unvisited = set(cells)
        while unvisited:
            event = [unvisited.pop()]
            for nomor, slot in event:
                neighbours = unvisited & set(
                    product(range(nomor - 1, nomor + 2), range(slot - 1, slot + 2))
                )
                unvisited -= neighbours
                event += neighbours
            segment_numbers, slots = zip(*event)
            first_slot, last_slot = min(slots), max(slots)
            head_segment = max(nomor for nomor, slot in event if slot == first_slot)
            expected.append(
                (
                    section,
                    start(first_slot),
                    head_segment,
                    start(last_slot),
                    min(segment_numbers),
                    max(segment_numbers),
                    len(event),
                )
            )
    assert_rows_equal(
        congestion.find_congestion_events(make_df(spark, CELLS, CELL_SCHEMA), shape),
        expected,
    )


@pytest.mark.parametrize("shape", TILE_SHAPES)
def test_origins_match_recursive_parent_traversal(spark, shape):
    def find_origin(cells: set, nomor: int, slot: int, hops: int = 0) -> tuple:
        for parent in ((nomor, slot - 1), (nomor + 1, slot - 1), (nomor + 1, slot)):
            if parent in cells:
                return find_origin(cells, *parent, hops + 1)
        return nomor, start(slot), hops

    expected = [
        (section, nomor, start(slot), *find_origin(SECTIONS[section], nomor, slot))
        for section, nomor, slot in CELLS
    ]
    assert_rows_equal(
        congestion.find_congestion_origins(make_df(spark, CELLS, CELL_SCHEMA), shape),
        expected,
    )


def test_queue_growth_of_one_segment_per_slot_is_twelve_per_hour(spark):
    cells = [("A", 9, 0), ("A", 8, 1), ("A", 7, 2), ("A", 7, 3), ("A", 1, 0)]
    growth_df = congestion.compute_queue_growth(
        congestion.find_congestion_origins(make_df(spark, cells, CELL_SCHEMA))
    )
    assert_rows_equal(growth_df, [("A", 9, start(0), 4, 2, 10.0, 12.0)])


@pytest.mark.parametrize("min_shared", [1, 3, 5])
def test_co_exceedance_pairs_match_brute_force(spark, min_shared):
    rng = random.Random(min_shared)
    slots_by_segment = {
        f"S{i:02}": {0, *rng.sample(range(1, 16), rng.randrange(9))} for i in range(24)
    }
    rows = [
        make_reading(name, at("06:00") + timedelta(minutes=5 * slot))
        for name in slots_by_segment
        for slot in slots_by_segment[name]
    ]
    expected = [
        ("Ruas A", name_a, name_b, len(a & b), len(a), len(b), len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in combinations(slots_by_segment.items(), 2)
        if len(a & b) >= min_shared
    ]
    inputs = make_readings_df(spark, rows), make_relation_df(spark, *slots_by_segment)
    assert expected
    assert_rows_equal(
        find_co_exceedance_pairs(*inputs, min_shared=min_shared, segments_per_task=4),
        expected,
    )
