"""Test boundary conditions of the per-segment time series analyses."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from speedspan.operators import baselines, episodes, history, speeds
from tests.builders import (
    NAN,
    at,
    clock_text,
    configured,
    numbered,
    make_reading,
    make_readings_df,
    make_relation_df,
)
from tests.comparison import assert_rows_equal, get_physical_plan, get_shuffle_metrics


def make_slot_readings(start_time: str, metric: str, values: list) -> list[dict]:
    """Build readings for one segment at five-minute intervals; a value of ``...`` skips that slot."""
    times = (
        at(start_time) + timedelta(minutes=5 * slot) for slot in range(len(values))
    )
    return [
        make_reading("A", time, **{metric: value})
        for time, value in zip(times, values)
        if value is not ...
    ]


def test_episode_ends_below_threshold_or_at_missing_slot_but_spans_midnight(spark):
    rows = make_slot_readings("23:55", "percent", [60.0, 70.0, 10.0, NAN, ..., 50.0])
    expected = [
        ("A", at("23:55"), at("00:00", day=1), 10, 2, 70.0),
        ("A", at("00:10", day=1), at("00:10", day=1), 5, 1, None),
        ("A", at("00:20", day=1), at("00:20", day=1), 5, 1, 50.0),
    ]
    assert_rows_equal(
        episodes.exceedance_episodes(make_readings_df(spark, rows)), expected
    )


def test_censored_episode_is_not_counted_as_cleared(spark):
    rows = make_slot_readings(
        "23:55", "percent", [60.0, None, 60.0, ..., 60.0, 60.0, 10.0]
    )
    curve_df = episodes.compute_clearance_curve(
        make_readings_df(spark, rows), make_relation_df(spark, "A")
    )
    assert_rows_equal(
        curve_df, [("Ruas A", 5, 3, 1, 1, 2 / 3), ("Ruas A", 10, 1, 1, 0, 0.0)]
    )


def test_dwell_excludes_time_below_threshold_and_ends_at_next_day_reading(spark):
    rows = [
        make_reading("A", at("23:00")),
        make_reading("A", at("23:30"), percent=10.0),
        make_reading("A", at("23:59")),
        make_reading("A", at("00:01", day=1), percent=10.0),
    ]
    assert_rows_equal(
        episodes.compute_dwell_and_span(make_readings_df(spark, rows)),
        [("A", date(2024, 3, 4), 7.0, 59.0, 1)],
    )


def test_rolling_window_excludes_reading_exactly_thirty_minutes_earlier(spark):
    speed_by_time = {
        "07:30:00": 10.0,
        "07:30:01": 20.0,
        "07:59:59": 30.0,
        "08:00:00": 40.0,
        "08:29:59": 50.0,
    }
    rows = [
        make_reading("A", at(time), speed=speed)
        for time, speed in [*speed_by_time.items(), ("08:00:00", 90.0)]
    ]
    rolling_df = speeds.rolling_speed(make_readings_df(spark, rows)).drop(
        "nama_segment", "reading_time"
    )
    expected = [
        (1, 10.0, 10.0),
        (2, 15.0, 10.0),
        (3, 20.0, 10.0),
        (4, 45.0, 20.0),
        (3, 60.0, 40.0),
        (4, 45.0, 20.0),
    ]
    assert_rows_equal(
        rolling_df,
        [(reading_id, *metrics) for reading_id, metrics in enumerate(expected, 1)],
    )


def test_rolling_speed_uses_skew_join_for_hot_timestamp(spark):
    readings_df = spark.range(20_000, numPartitions=4).select(
        F.col("id").alias("reading_id"),
        F.lit("A").alias("nama_segment"),
        F.when(F.col("id") > 0, "1/1/2000 120000 AM").alias("waktu_saat_ini"),
        F.lit(50.0).alias("kec_saat_ini"),
    )
    skew_join_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, skew_join_config):
        rolling_df = speeds.rolling_speed(readings_df)
        assert {row.window_readings for row in rolling_df.collect()} == {19_999}
    assert "skew=true" in get_physical_plan(rolling_df)


def test_rolling_speed_shuffles_once_and_splits_large_segment_across_partitions(
    spark, monkeypatch
):
    rows = [
        make_reading("A", at("00:00") + timedelta(minutes=5 * slot))
        for slot in range(5000)
    ]
    rolling_df = speeds.rolling_speed(make_readings_df(spark, rows))
    assert len(rolling_df.collect()) == len(rows)
    assert (
        len(rows)
        <= sum(shuffle.rows for shuffle in get_shuffle_metrics(rolling_df))
        < 1.1 * len(rows)
    )

    monkeypatch.setattr(speeds, "_PARTITION_READINGS", 500)
    partitions = (
        speeds.rolling_speed(make_readings_df(spark, rows))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(partition["count"] for partition in partitions) < len(rows) / 4


@pytest.mark.parametrize(("flood", "minutes"), [(0, 30), (200, 30), (200, 7)])
def test_rolling_speed_handles_dirty_rows_around_hot_timestamp(spark, flood, minutes):
    rng = random.Random(flood)
    times = [
        at("00:00") + timedelta(minutes=rng.randrange(2000), seconds=rng.choice([0, 1]))
        for _ in range(300)
    ]
    invalid_speeds = [255.0, NAN, None]
    names = ["A", " A ", "B", "", None]
    values = [0.0, 10.5, 30.1, 80.0, 200.0, *invalid_speeds]
    rows = [
        (
            rng.choice([i, i, 7, None]),
            rng.choice(names),
            rng.choice(times),
            rng.choice(values),
        )
        for i in range(1000)
    ]
    rows += [(1000 + i, "A", at("11:59:59"), 50.0) for i in range(flood)]
    valid_rows = {
        (row_id, name.strip(), time, speed)
        for row_id, name, time, speed in rows
        if name and speed not in invalid_speeds
    }

    def compute_expected_row(
        reading_id: int | None, segment: str, end: datetime
    ) -> tuple:
        start = end - timedelta(minutes=minutes)
        window_speeds = [
            speed
            for _, name, time, speed in valid_rows
            if name == segment and start < time <= end
        ]
        return (
            reading_id,
            segment,
            end,
            len(window_speeds),
            sum(window_speeds) / len(window_speeds),
            min(window_speeds),
        )

    readings = [
        make_reading(name, time, speed=speed, reading_id=row_id)
        for row_id, name, time, speed in rows * 2
    ]
    readings += [
        make_reading("A", at("08:00"), waktu_saat_ini=text) for text in (None, "soon")
    ]
    assert_rows_equal(
        speeds.rolling_speed(make_readings_df(spark, readings), minutes),
        [compute_expected_row(*row[:3]) for row in valid_rows],
    )


def test_interpolation_fills_only_gaps_up_to_thirty_minutes(spark):
    rows = make_slot_readings(
        "23:45", "speed", [0.0, *[...] * 5, 60.0, *[...] * 6, 99.0]
    )
    grid_df = speeds.interpolate_speed_grid(make_readings_df(spark, rows)).select(
        "speed", "interpolated"
    )
    assert_rows_equal(
        grid_df,
        [
            (0.0, False),
            *((10.0 * step, True) for step in range(1, 6)),
            (60.0, False),
            (99.0, False),
        ],
    )


def test_sudden_drop_recovery_must_occur_within_two_hours(spark):
    rows = make_slot_readings(
        "23:00", "speed", [80.0, 40.0, 40.0, *[...] * 22, 80.0, 10.0, *[...] * 24, 80.0]
    )
    expected = [
        ("A", at("23:05"), 80.0, 40.0, at("01:05", day=1)),
        ("A", at("01:10", day=1), 80.0, 10.0, None),
    ]
    assert_rows_equal(
        speeds.detect_sudden_drops(make_readings_df(spark, rows)), expected
    )


def test_stuck_detector_check_ignores_duplicate_deliveries(spark):
    rows = numbered(
        make_slot_readings("08:00", "speed", [*[50.0] * 5, *[255.0] * 6, None, 255.0])
    )
    assert_rows_equal(
        speeds.find_stuck_detectors(make_readings_df(spark, rows * 2)),
        [("A", at("08:25"), at("08:50"), 6, 255.0)],
    )


def test_anomaly_requires_deviation_strictly_above_six_times_spread(spark):
    weekly_speeds = [80.0] * 7 + [5.0, None, NAN, -1.0, 255.0]
    rows = [
        make_reading("A", at("08:00"), speed=speed, weeks=weekly_speeds)
        for speed in (86.04, 86.05)
    ]
    rows.append(
        make_reading("A", at("08:00"), speed=5.0, weeks=[80.0] * 7 + [None] * 5)
    )
    assert_rows_equal(
        baselines.detect_anomalies(make_readings_df(spark, rows)),
        [(2, "A", 86.1, 80.0, 1.0, 6.1)],
    )


def test_long_history_prefers_latest_reading_then_nearest_week(spark):
    last_week = at("08:00", day=-7)
    rows = [
        make_reading("A", at("08:00"), weeks=[10.0, *[NAN] * 11]),
        make_reading(
            "A",
            at("08:00", day=7),
            weeks=[None, 20.0, 30.0, *[NAN] * 9],
            waktu_minggu_3=clock_text(last_week),
        ),
    ]
    duplicated_df = make_readings_df(spark, numbered(rows) * 5).repartition(4)
    assert_rows_equal(
        history.long_history(duplicated_df), [("A", last_week, 20.0, 3, True)]
    )


def test_sustained_slowdown_yields_level_shift_and_negative_trend(spark):
    readings_df = make_readings_df(
        spark, [make_reading("A", at("08:00"), weeks=[50.0] * 4 + [80.0] * 8)]
    )
    assert_rows_equal(
        history.lasting_shifts(readings_df), [("A", date(2024, 2, 5), 80.0, 50.0, 12)]
    )
    assert_rows_equal(
        baselines.compute_weekly_trend(readings_df), [("A", 1, 70.0, -480 / 143)]
    )
