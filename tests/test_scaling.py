"""Test that the skew-handling patterns match their naive equivalents and distribute work across tasks."""

import math
import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from speedspan.scaling.blocks import (
    find_consecutive_runs,
    assign_overlapping_blocks,
    with_adjacent_values,
)
from speedspan.scaling.copies import bundle_by, thin_out_copies
from speedspan.scaling.graphs import connected_components, resolve_pointers
from speedspan.scaling.joins import (
    fits_broadcast,
    find_hot_keys,
    join_lookup,
    join_salted,
)
from speedspan.scaling.ranks import exact_percentiles, with_row_number
from tests.builders import configured, make_df
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 500)
    return spark.range(6000, numPartitions=4).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    rows = [
        (0, "again"),
        (None, "nameless"),
        *((key, f"label {key}") for key in range(400)),
    ]
    return make_df(spark, rows, "key bigint, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    assert_rows_equal(
        join_salted(facts, lookup, ["key"], how),
        collect_rows(facts.join(lookup, "key", how)),
    )


def test_salted_join_distributes_only_hot_keys(spark, facts, lookup):
    with configured(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        assert len(find_hot_keys(facts, ["key"])) == 2
        partition_sizes = Counter(
            collect_rows(
                join_salted(facts, lookup, ["key"], "left").select(
                    F.spark_partition_id()
                )
            )
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 6


def test_lookup_join_respects_broadcast_threshold(spark, facts, lookup):
    assert "SortMergeJoin" not in get_physical_plan(join_lookup(facts, lookup, ["key"]))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "SortMergeJoin" in get_physical_plan(join_lookup(facts, lookup, ["key"]))


def test_highly_compressed_file_is_too_large_to_broadcast(spark, tmp_path):
    spark.range(20_000).select(F.lit("x" * 2000).alias("name")).write.parquet(
        str(tmp_path / "names")
    )
    assert sum(file.stat().st_size for file in (tmp_path / "names").iterdir()) < 100_000
    assert not fits_broadcast(spark.read.parquet(str(tmp_path / "names")))


def test_partial_deduplication_keeps_one_row_per_key_per_batch(facts):
    key_counts = Counter(collect_rows(thin_out_copies(facts.select("key"), ["key"])))
    assert key_counts.keys() == set(collect_rows(facts.select("key")))
    assert max(key_counts.values()) == 4


def test_bundle_by_deduplicates_rows_within_batch(spark):
    rows = [
        ("a", 1, 2.5),
        ("a", 1, None),
        ("a", None, 1.0),
        (None, 1, 2.5),
        ("", 1, 2.5),
    ]
    bundles_df = bundle_by(
        make_df(spark, rows * 50, "key string, id bigint, speed double").coalesce(1),
        ["key"],
    )
    assert bundles_df.count() == 3
    assert_rows_equal(bundles_df.select("key", F.inline("bundle")), rows)


def test_overlapping_blocks_include_lookback_and_lookahead_rows(spark):
    rows = collect_rows(
        assign_overlapping_blocks(
            spark.range(-25, 25), "id", size=10, behind=3, ahead=12
        )
    )
    assert sorted(position for position, _, is_primary in rows if is_primary) == list(
        range(-25, 25)
    )
    assignments = {(position, block) for position, block, _ in rows}
    for position, block, is_primary in rows:
        assert not is_primary or all(
            (neighbour, block) in assignments
            for neighbour in range(max(position - 3, -25), min(position + 13, 25))
        )


def test_adjacent_values_are_found_across_empty_blocks(spark):
    values = {key: sorted(random.Random(key).sample(range(200), 50)) for key in "ab"}
    df = make_df(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value bigint",
    )
    expected = [
        (key, *triple)
        for key, series in values.items()
        for triple in zip(series, [None, *series], [*series[1:], None])
    ]
    assert_rows_equal(
        with_adjacent_values(df, ["key"], "value", block=F.shiftright("value", 3)),
        expected,
    )


@pytest.mark.parametrize(
    ("block_bits", "min_length"), [(0, 1), (2, 1), (3, 6), (12, 2)]
)
def test_consecutive_runs_are_independent_of_block_size(spark, block_bits, min_length):
    positions = {
        "scattered": sorted(random.Random(1).sample(range(-100, 100), 160)),
        "unbroken": list(range(-40, 41)),
        "extreme": [-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1],
    }
    expected = []
    for key, series in positions.items():
        for _, group in groupby(enumerate(series), lambda pair: pair[1] - pair[0]):
            run = [position for _, position in group]
            expected.append(
                (key, run[0], run[-1], len(run), sum(position % 7 for position in run))
            )
    rows = [
        (key, position, position % 7)
        for key in positions
        for position in positions[key]
    ]
    rows = make_df(spark, rows, "key string, place bigint, weight int")
    runs_df = find_consecutive_runs(
        rows, ["key"], "place", {"weight": F.sum}, min_length, block_bits
    )
    assert_rows_equal(runs_df, [run for run in expected if run[3] >= min_length])


def test_row_numbers_continue_across_buckets(spark):
    values = random.Random(2).sample(range(-500, 500), 200)
    df = make_df(
        spark, [(value % 2, value) for value in values], "key int, value bigint"
    )
    series = {
        key: sorted(value for value in values if value % 2 == key) for key in (0, 1)
    }
    expected = [
        (key, value, row_number)
        for key in series
        for row_number, value in enumerate(series[key], 1)
    ]
    assert_rows_equal(
        with_row_number(df, ["key"], "value", F.shiftright("value", 5)), expected
    )


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(3)
    values = {
        size: sorted(rng.randrange(-60, 60) for _ in range(size))
        for size in (1, 2, 20, 100, 777)
    }
    percentiles = {"p05": 5, "p07": 7, "p50": 50, "p100": 100}
    counts = [
        (key, value, count)
        for key in values
        for value, count in Counter(values[key]).items()
    ]
    frequencies_df = make_df(spark, counts, "key int, value bigint, count bigint")
    expected = [
        (
            size,
            size,
            *(
                series[math.ceil(percentile * size / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for size, series in values.items()
    ]
    assert_rows_equal(
        exact_percentiles(
            frequencies_df, ["key"], "value", percentiles, F.shiftright("value", 3)
        ),
        expected,
    )


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [*pairwise(chain), *((120, leaf) for leaf in range(100, 120)), (200, 200)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 121)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a bigint, b bigint")), expected
    )


def test_pointers_resolve_to_root(spark):
    pointers = [(0, 0, 0, True), *((node, node - 1, 1, False) for node in range(1, 30))]
    resolved_df = resolve_pointers(
        make_df(
            spark, pointers, "node bigint, target bigint, hops bigint, final boolean"
        )
    )
    assert_rows_equal(resolved_df, [(node, 0, node, True) for node in range(30)])
