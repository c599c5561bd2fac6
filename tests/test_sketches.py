"""Test that sketch-based estimates stay within their error bounds of the exact results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from speedspan.operators import sketches
from speedspan.plans import estimates
from speedspan.plans.sql import with_shared_views
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_rows, run_sql


def run_exact_query(query: str, data_dir: str) -> list[tuple]:
    return collect_rows(run_sql(with_shared_views(query), data_dir))


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    query = """SELECT nama_ruas, hour(moment), list(speed) FROM parsed JOIN members USING (segment)
               WHERE segment <> '' AND moment IS NOT NULL AND speed IS NOT NULL GROUP BY ALL"""
    speeds_by_group = {
        (section, hour): speeds
        for section, hour, speeds in run_exact_query(query, data_dir)
    }
    actual = collect_rows(estimates.approx_speed_quantiles(spark, data_dir))

    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(speeds)) for key, speeds in speeds_by_group.items()
    )
    for section, hour, count, *values in actual:
        speeds = speeds_by_group[section, hour]
        assert values == sorted(values)
        for quantile, value in zip(sketches.QUANTILES.values(), values):
            assert value in speeds
            assert (
                sum(speed < value for speed in speeds) <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(speed <= value for speed in speeds) >= (quantile - 0.01) * count - 1
            )


def test_daily_and_weekly_distinct_segment_counts_are_within_tolerance(spark, data_dir):
    query = """SELECT moment::DATE, list(segment) FROM parsed
               WHERE exceeds AND segment <> '' AND moment IS NOT NULL GROUP BY ALL"""
    segments_by_day = dict(run_exact_query(query, data_dir))
    actual = collect_rows(estimates.approx_exceeding_segments(spark, data_dir))

    assert sorted(row[:2] for row in actual) == sorted(
        (day, len(segments)) for day, segments in segments_by_day.items()
    )
    for day, _, daily_estimate, weekly_estimate in actual:
        weekly_segments = {
            segment
            for other_day in segments_by_day
            if 0 <= (day - other_day).days < 7
            for segment in segments_by_day[other_day]
        }
        assert daily_estimate == pytest.approx(
            len(set(segments_by_day[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_segments), rel=0.05, abs=2)


@pytest.mark.parametrize("segments", [2000, 3500, 40_000])
def test_high_cardinality_estimates_are_independent_of_duplicates_and_row_order(
    spark, segments
):
    readings_df = spark.range(segments, numPartitions=1).select(
        F.concat(F.lit("Segmen "), "id").alias("nama_segment"),
        F.lit("3/4/2024 80000 AM").alias("waktu_saat_ini"),
        F.lit(60.0).alias("rata2_prosen_kec"),
    )
    baseline_counts_df, duplicated_counts_df = (
        sketches.estimate_exceeding_segment_counts(
            sketches.build_daily_segment_sketches(df)
        ).select("day_segments", "week_segments")
        for df in (readings_df, readings_df.union(readings_df).repartition(5))
    )
    assert baseline_counts_df.first().day_segments == pytest.approx(segments, rel=0.03)
    assert_rows_equal(duplicated_counts_df, collect_rows(baseline_counts_df))


@pytest.mark.parametrize("order", ["heavy first", "heavy last", "shuffled"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, order):
    counts = Counter({"flood": 33_000, "just enough": 1000, "too few": 799})
    names = [
        *counts.elements(),
        *(f"Segmen {i}" for i in range(100_000 - counts.total())),
        None,
        " ",
    ]
    if order == "heavy last":
        names.reverse()
    elif order == "shuffled":
        random.Random(6).shuffle(names)
    actual = collect_rows(
        sketches.find_heavy_hitter_segments(
            make_df(spark, [(name,) for name in names], "nama_segment string")
        )
    )

    assert sorted(name for name, _, _ in actual) == ["flood", "just enough"]
    assert all(
        abs(estimate - counts[name]) <= 200 and total == 100_000
        for name, estimate, total in actual
    )
