"""Tests that the models recover known patterns from a small synthetic road network despite edge-case rows."""

import random
from datetime import timedelta

import numpy as np
import pytest

from speedspan.plans import forecasts
from tests.builders import NAN, at, numbered, make_reading, write_tables

SECTIONS, SEGMENTS, POLL_SLOTS = 4, 6, 20
# Mild and severe jams, as (percent value, slots until the head segment clears, upstream segments affected).
JAMS = [(60.0, 4, 1), (90.0, 12, 4)]
# The holdout period starts on day 7, Monday 11 March.
DAYS = range(10)

EDGE_CASE_ROWS = [
    make_reading(None, at("08:00", day=8)),
    make_reading("S0-0", at("08:00", day=8), waktu_saat_ini="noon"),
    *(
        make_reading(
            "Unlisted",
            at("12:00", day) + timedelta(minutes=5 * slot),
            percent,
            speed,
            weeks=[week_speed] * 12,
        )
        for day in (1, 8)
        for slot, (percent, speed, week_speed) in enumerate(
            [(NAN, 70.0, None), (None, NAN, NAN), (0.0, 255.0, -1.0)] * 2
        )
    ),
]


def make_jam_readings(rng: random.Random, section: int, day: int) -> list[dict]:
    """Generate one day of readings for a section with a single jam.

    The jam starts at the section's last segment, spreads one segment upstream per slot, and clears all at once.
    """
    severity, duration_slots, reach = JAMS[(section + day) % 2]
    start_slot = rng.randrange(2, 6)
    rows = []
    for upstream_offset in range(SEGMENTS):
        for slot in range(POLL_SLOTS):
            is_jammed = (
                upstream_offset <= reach
                and start_slot + upstream_offset <= slot < start_slot + duration_slots
            )
            percent = severity * is_jammed + rng.uniform(-4, 4)
            time = at("08:00", day) + timedelta(minutes=5 * slot)
            rows.append(
                make_reading(
                    f"S{section}-{upstream_offset}",
                    time,
                    percent,
                    speed=100 - percent,
                    weeks=[100.0] * 12,
                )
            )
    return rows


def with_edge_cases_and_duplicates(rows: list[dict]) -> list[dict]:
    rows = numbered([*rows, *EDGE_CASE_ROWS])
    return rows + rows[::9]


@pytest.fixture(scope="module")
def jams_dir(tmp_path_factory) -> str:
    rng = random.Random(8)
    rows = [
        row
        for section in range(SECTIONS)
        for day in DAYS
        for row in make_jam_readings(rng, section, day)
    ]
    relation_rows = [
        (-offset, f"S{section}-{offset}", f"Ruas {section}")
        for section in range(SECTIONS)
        for offset in range(SEGMENTS)
    ]
    data_dir = tmp_path_factory.mktemp("jams")
    return write_tables(
        data_dir,
        speed_readings=with_edge_cases_and_duplicates(rows),
        segment_sections=relation_rows,
    )


def test_forecasts_longer_duration_and_reach_for_severe_jams(spark, jams_dir):
    predictions = (
        forecasts.episode_duration_forecast(spark, jams_dir).toArrow().to_pandas()
    )
    head_episodes = predictions[predictions.nama_segment.str.endswith("-0")]
    assert np.isfinite(
        predictions[["forecast_minutes", "forecast_minutes_p90", "forecast_reach"]]
    ).all(axis=None)
    assert sorted(set(zip(head_episodes.episode_minutes, head_episodes.reach))) == [
        (20, 1),
        (60, 4),
    ]
    np.testing.assert_allclose(
        head_episodes.forecast_minutes, head_episodes.episode_minutes, rtol=0.25
    )
    np.testing.assert_allclose(
        head_episodes.forecast_reach, head_episodes.reach, atol=1
    )


def test_exceedance_forecast_beats_persistence_and_constant_baselines(spark, jams_dir):
    predictions = forecasts.exceedance_forecast(spark, jams_dir).toArrow().to_pandas()
    labels = predictions.exceeds_next.astype(float)
    assert predictions.probability.between(0, 1).all()
    assert (
        np.square(predictions.probability - labels).mean()
        < np.square(predictions.exceeds_now - labels).mean()
        < labels.var()
    )


def test_speed_forecast_beats_persistence_baseline(spark, jams_dir):
    predictions = forecasts.speed_forecast(spark, jams_dir).toArrow().to_pandas()
    assert predictions.forecast_speed.between(0, 200).all()
    errors = [
        np.square(estimate - predictions.speed_later).mean()
        for estimate in (predictions.forecast_speed, predictions.speed_now)
    ]
    assert errors[0] < 0.9 * errors[1]


def test_recovers_true_week_weights_regardless_of_holdout_readings(spark, tmp_path):
    rng = random.Random(9)
    histories = [[rng.uniform(40, 100) for _ in range(12)] for _ in range(40)]
    true_speeds = [5 + 0.6 * weeks[0] + 0.3 * weeks[3] for weeks in histories]
    holdout_rows = [
        make_reading("A", at("00:00", day=7), speed=1.0, weeks=weeks)
        for weeks in histories
    ]
    train_rows = [
        make_reading("A", at("23:59:59", day=6), 0.0, speed, weeks)
        for speed, weeks in zip(true_speeds, histories)
    ]
    data_dir = write_tables(
        tmp_path,
        speed_readings=with_edge_cases_and_duplicates(holdout_rows + train_rows),
    )

    predictions = (
        forecasts.baseline_weights_model(spark, data_dir)
        .orderBy("reading_id")
        .toArrow()
    )
    np.testing.assert_allclose(predictions["expected_speed"], true_speeds)


def test_recovers_true_clusters_numbered_from_slowest_to_fastest(spark, tmp_path):
    cluster_params = [(20, 2, 60.0), (50, 30, 60.0), (80, 30, 0.0), (120, 2, 0.0)]
    segments = {
        f"{cluster_no}-{index}": (cluster_no, index)
        for cluster_no in range(4)
        for index in range(15)
    }
    rows = [
        make_reading(
            name, at("08:00"), percent, speed=base_speed + index / 10 + sign * deviation
        )
        for name, (cluster_no, index) in segments.items()
        for base_speed, deviation, percent in [cluster_params[cluster_no]]
        for sign in (-1, 1)
    ]
    relation_rows = [(1, name, None) for name in segments]
    data_dir = write_tables(
        tmp_path,
        speed_readings=with_edge_cases_and_duplicates(rows),
        segment_sections=relation_rows,
    )

    assignments = (
        forecasts.segment_behaviour_clusters(spark, data_dir)
        .select("nama_segment", "cluster_no")
        .collect()
    )
    assert dict(assignments) == {
        name: cluster_no for name, (cluster_no, _) in segments.items()
    }
