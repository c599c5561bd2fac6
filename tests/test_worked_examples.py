"""Test plans on small inputs against hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from speedspan.plans import catalog
from tests.builders import (
    NAN,
    at,
    make_file_lines,
    numbered,
    make_reading,
    write_tables,
)
from tests.comparison import assert_rows_equal

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
NEXT_MONDAY = date(2024, 3, 11)
ONE_SECTION = [(position, name, "R") for position, name in enumerate("ABCD", 1)]


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a plan runner that duplicates the first reading, which should affect only plans documented to keep duplicates."""

    def run_plan(plan: str, readings=(), relation=ONE_SECTION, **tables):
        rows = numbered(readings)
        data_dir = write_tables(
            tmp_path,
            speed_readings=rows + rows[:1],
            segment_sections=relation,
            **tables,
        )
        return catalog()[plan](spark, data_dir)

    return run_plan


def make_speed_series(segment: str, speeds: list[float]) -> list[dict]:
    return [
        make_reading(segment, at("08:00") + timedelta(minutes=5 * slot), speed=speed)
        for slot, speed in enumerate(speeds)
    ]


def test_enrichment_fans_out_duplicates_and_keeps_null_sections_and_unparseable_times(
    result_of,
):
    rows = [
        make_reading(" A ", at("15:05"), 50.0),
        make_reading(
            "B", at("08:00"), NAN, None, weeks=[None] * 12, waktu_saat_ini="soon"
        ),
        *(
            make_reading(name, at("08:00"), percent)
            for name, percent in [("A", 49.9), ("A", None), ("a", 60), (None, 60)]
        ),
    ]
    relation = [
        (1, "A", "R"),
        (1, "A", "R"),
        (1, "A ", "S"),
        (2, "B", None),
        (3, None, "R"),
    ]
    expected_a = (
        1,
        "A",
        30.0,
        "3/4/2024 30500 PM",
        50.0,
        80.0,
        "R",
        at("15:05"),
        "15:05:00",
    )
    expected_b = (2, "B", None, "soon", NAN, None, None, None, None)
    assert_rows_equal(
        result_of("enriched_exceedances", rows, relation),
        [expected_a] * 4 + [expected_b],
    )


def test_wide_format_keeps_timestamps_as_strings(result_of):
    rows = [
        make_reading("A ", at("00:10"), waktu_minggu_2="junk", waktu_minggu_12=None),
        make_reading("B", at("08:00")),
    ]
    days = [
        "2/12/2024",
        "2/5/2024",
        "1/29/2024",
        "1/22/2024",
        "1/15/2024",
        "1/8/2024",
        "1/1/2024",
        "12/25/2023",
    ]
    week_times = [
        "2/26/2024 121000 AM",
        "junk",
        *(f"{day} 121000 AM" for day in [*days, "12/18/2023"]),
        None,
    ]
    expected = [
        (1, "A", 30.0, "3/4/2024 121000 AM", *week_times, 60.0, 80.0, section)
        for section in ("R", None)
    ]
    assert_rows_equal(
        result_of("enriched_exceedances_wide", rows, [(1, "A", "R"), (1, "A", None)]),
        expected * 2,
    )


def test_higher_thresholds_shorten_exceedance_span(result_of):
    rows = [
        make_reading("A", at("08:00"), 30.0),
        make_reading("A", at("08:10"), 60.0),
        make_reading("A", at("08:30"), 49.9),
    ]
    rows += [
        make_reading("A", at("08:00"), NAN, waktu_saat_ini=None),
        make_reading("unlisted", at("08:00")),
    ]
    assert_rows_equal(
        result_of("exceedance_threshold_sweep", rows),
        [
            (30, "A", "08:00", 30.0, 4),
            (40, "A", "08:10", 20.0, 3),
            (50, "A", "08:10", 0.0, 2),
            (60, "A", "08:10", 0.0, 2),
            (70, "A", None, None, 1),
            (80, "A", None, None, 1),
        ],
    )


def test_report_round_trips_through_csv_and_json(result_of):
    rows = [
        make_reading("A", at("23:59:30")),
        make_reading("A", at("00:01", 1)),
        make_reading("B", at("08:00"), waktu_saat_ini=""),
    ]
    assert_rows_equal(
        result_of("published_report_json", rows),
        [("A", "23:59", 1.5), ("B", None, None)],
    )


def test_segment_in_two_sections_counts_once_in_network_totals(result_of):
    rows = [
        make_reading("A", at("08:00")),
        make_reading("B", at("08:30")),
        make_reading("B", at("08:00", day=1), None),
    ]
    assert_rows_equal(
        result_of("section_exceedance_rollup", rows, [*ONE_SECTION, (9, "A", "S")]),
        [
            ("section_day", "R", MONDAY, 2, 2, 2, 30.0),
            ("section_day", "R", TUESDAY, 1, 0, 0, None),
            ("section_day", "S", MONDAY, 1, 1, 1, 0.0),
            ("section", "R", None, 3, 2, 2, 30.0),
            ("section", "S", None, 1, 1, 1, 0.0),
            ("day", None, MONDAY, 2, 2, 2, 30.0),
            ("day", None, TUESDAY, 1, 0, 0, None),
            ("network", None, None, 3, 2, 2, 30.0),
        ],
    )


def test_worst_three_segments_report_share_of_section_total(result_of):
    rows = [make_reading(name, at("08:00")) for name in "DCBA"]
    rows += [
        make_reading("D", at("08:05")),
        make_reading("C", at("08:04:59")),
        make_reading("C", at("08:00", day=7)),
    ]
    assert_rows_equal(
        result_of("worst_segments_per_section", rows),
        [
            ("R", MONDAY, 1, "D", 10, 0.4),
            ("R", MONDAY, 2, "A", 5, 0.2),
            ("R", MONDAY, 3, "B", 5, 0.2),
            ("R", NEXT_MONDAY, 1, "C", 5, 1.0),
        ],
    )


def test_detects_bottleneck_recurring_on_two_of_four_mondays(result_of):
    rows = [
        make_reading("X", at("08:10", 7 * week), percent)
        for week, percent in enumerate([60.0, NAN, None, 10.0])
    ]
    rows += [
        make_reading("X", at("08:59")),
        make_reading("X", at("09:00")),
        make_reading("X", at("08:10", day=1)),
    ]
    assert_rows_equal(
        result_of("recurring_bottlenecks", rows), [("X", 1, 8, 4, 2, 0.5, NEXT_MONDAY)]
    )


def test_uncongested_segment_separates_queues(result_of):
    rows = [
        make_reading(name, at("08:03"), percent)
        for name, percent in zip("ABCD", [60.0, NAN, 49.0, 50.0])
    ]
    assert_rows_equal(
        result_of("queue_extents", rows),
        [("R", at("08:00"), 1, 2, 2), ("R", at("08:00"), 4, 4, 1)],
    )


def test_segment_correlates_with_downstream_neighbour_at_five_minute_lag(result_of):
    alternating_speeds = [20.0, 60.0] * 7
    rows = (
        make_speed_series("A", alternating_speeds[:13])
        + make_speed_series("B", alternating_speeds[1:])
        + make_speed_series("C", [50.0] * 12)
    )
    assert_rows_equal(
        result_of("neighbour_lag_correlation", rows),
        [
            ("A", "B", 0, 13, -1.0),
            ("A", "B", 5, 12, 1.0),
            ("B", "C", 0, 12, None),
            ("B", "C", 5, 12, None),
        ],
    )


def test_travel_speed_is_harmonic_mean_of_latest_valid_speeds(result_of):
    rows = (
        make_speed_series("B", [99.0])
        + make_speed_series("B", [30.0, 0.0])
        + make_speed_series("A", [60.0, 0.0])
        + make_speed_series("A", [255.0])
    )
    assert_rows_equal(
        result_of("section_slot_speed", rows),
        [
            ("R", at("08:00"), 2, 0.5, 40.0, "B", 30.0),
            ("R", at("08:05"), 2, 0.5, 0.0, "A", 0.0),
        ],
    )


def test_weekday_hour_profile_weights_segments_equally(result_of):
    rows = [
        *make_speed_series("A", [10.0, 20.0, 30.0, -1.0]),
        make_reading("B", at("08:59", day=7), None, 80.0),
    ]
    assert_rows_equal(
        result_of("weekday_hour_profile", rows), [("R", 1, 8, 2, 4, 50.0, 0.5)]
    )


def test_history_audit_compares_week_columns_with_latest_reading_per_timestamp(
    result_of,
):
    def make_reading_with_history(time, speed, *weekly_speeds):
        return make_reading(
            "A",
            time,
            speed=speed,
            weeks=[*weekly_speeds, *[None] * (12 - len(weekly_speeds))],
        )

    audited_rows = [
        make_reading_with_history(at("08:00", 7), 9.0, 43.0, 70.0),
        make_reading_with_history(at("08:05", 7), 9.0, 50.0, 255.0),
    ]
    audited_rows.append(make_reading_with_history(at("08:10", 7), 9.0, 50.0))
    reference_speeds = [
        ("08:00", 43.0),
        ("08:00", 40.0),
        ("08:05", 50.0),
        ("08:10", 50.0),
        ("08:10", -1.0),
    ]
    rows = audited_rows + [
        make_reading_with_history(at(time), speed) for time, speed in reference_speeds
    ]
    assert_rows_equal(
        result_of("weekly_history_audit", rows),
        [("A", 1, 3, 2, 1, 3.0), ("A", 2, 1, 0, 0, None)],
    )


def test_next_week_baseline_includes_current_speed_and_drops_oldest_week(result_of):
    rows = [
        make_reading("A", at("08:04", day=7), speed=1.0),
        make_reading("A", at("08:01", day=7), speed=120.0, weeks=[60.0] * 11 + [None]),
        make_reading("A", at("08:00"), speed=2.0),
        make_reading("B", at("08:00"), speed=255.0, weeks=[15.0] * 12),
        make_reading("C", at("08:00"), speed=None, weeks=[NAN] * 12),
    ]
    assert_rows_equal(
        result_of("next_week_baseline", rows),
        [
            ("A", at("08:00", day=14), 65.0, 12, 65.0),
            ("B", at("08:00", day=7), 35.0, 11, 15.0),
            ("C", at("08:00", day=7), None, 0, None),
        ],
    )


def test_backtest_reports_mae_and_rmse_per_baseline(result_of):
    weekly_speeds = [20.0] + [80.0] * 11
    rows = [
        make_reading(
            "A", at("08:00"), speed=speed, weeks=weekly_speeds, waktu_saat_ini=""
        )
        for speed in (70.0, 80.0, -1.0)
    ]
    assert_rows_equal(
        result_of("baseline_backtest", rows),
        [
            ("R", "mean_12", 2, 5.0, 5.0),
            ("R", "median_12", 2, 5.0, math.sqrt(50)),
            ("R", "mean_4", 2, 10.0, math.sqrt(125)),
            ("R", "last_week", 2, 55.0, math.sqrt(3050)),
        ],
    )


def test_speed_percentiles_are_observed_values(result_of):
    rows = make_speed_series(
        "A", [float(speed) for speed in range(1, 22)]
    ) + make_speed_series("X", [0.0, 50.0, 50.0, 255.0, NAN])
    expected = [("A", 21, 2.0, 11.0, 18.0, 9.0), ("X", 3, 0.0, 50.0, 50.0, None)]
    assert_rows_equal(result_of("speed_percentiles", rows), expected)


def test_arrival_delays_are_bucketed_by_whole_seconds(result_of):
    arrival_times = [
        "07:59:59.9",
        "08:00",
        "08:05:00.9",
        "08:05:01",
        "10:00",
        "10:00:01",
    ]
    rows = [
        make_reading(None, at("08:00"), received_at=at(arrival_time))
        for arrival_time in arrival_times
    ]
    rows.append(make_reading("A", at("08:00", day=1), waktu_saat_ini="soon"))
    assert_rows_equal(
        result_of("arrival_delay_profile", rows),
        [
            (MONDAY, 6, 0, 1, 2, 2, 1, 7201, 7201),
            (TUESDAY, 1, 1, 0, 0, 0, 0, None, None),
        ],
    )


def test_relation_conflicts_are_flagged_by_type(result_of):
    relation = [
        *ONE_SECTION,
        (1, "A", "R"),
        (5, "B", "S"),
        (3, "c ", "R"),
        (4, "D", None),
    ]
    assert_rows_equal(
        result_of("relation_conflicts", relation=relation),
        [
            (1, "A", "R", 2, False, False, False, False),
            (2, "B", "R", 1, False, False, True, False),
            (5, "B", "S", 1, False, False, True, False),
            (3, "C", "R", 1, False, False, False, True),
            (3, "c ", "R", 1, False, True, False, True),
            (4, "D", None, 1, True, False, False, False),
        ],
    )


def test_volume_upsert_updates_only_when_new_count_is_higher(result_of):
    existing_counts = [
        ("A", at("08:00"), "car", 10),
        ("A", at("08:10"), "bus", 5),
        ("A", at("08:00"), "truck", -1),
    ]
    lines = [
        "header",
        *(
            f"A;2024-03-04 08:30:00;{fields}"
            for fields in ("car;12", "bus;4", "truck;0", "car;99;extra")
        ),
    ]
    assert_rows_equal(
        result_of(
            "volume_upsert",
            volume_counts=existing_counts,
            volume_lines=make_file_lines(lines, file_name="a.csv"),
        ),
        [
            ("A", at("08:00"), "car", 12, 10, "raised"),
            ("A", at("08:00"), "bus", 5, 5, "kept"),
            ("A", at("08:00"), "truck", 0, None, "inserted"),
        ],
    )


def test_peak_hours_deduplicate_recounts_and_break_ties_by_earliest_hour(result_of):
    raw_counts = [
        ("08:00", "car", 60),
        ("08:20", "car", 70),
        ("08:00", "bus", 30),
        ("09:00", "car", 100),
    ]
    counts = [
        ("A", at(hour), *fields)
        for hour, *fields in [*raw_counts, ("10:00", "car", -1)]
    ]
    assert_rows_equal(
        result_of(
            "volume_peak_hours",
            volume_counts=[*counts, ("A ", at("07:00"), "truck", 0)],
        ),
        [
            ("A", MONDAY, 2, 200, at("08:00"), 100, 0.15),
            ("A ", MONDAY, 1, 0, at("07:00"), 0, None),
        ],
    )


def test_mean_speed_is_weighted_by_segment_volume(result_of):
    rows = (
        make_speed_series("A", [10.0, 30.0])
        + make_speed_series("B", [100.0])
        + make_speed_series("C", [50.0])
    )
    counts = [
        ("A", at("08:00"), "car", 300),
        ("B", at("08:00"), "car", 100),
        ("D", at("08:00"), "car", 9),
    ]
    assert_rows_equal(
        result_of("volume_weighted_speed", rows, volume_counts=counts),
        [("R", MONDAY, 2, 400, 40.0, 60.0)],
    )


def test_vehicles_affected_prorates_hourly_flow_per_slot(result_of):
    rows = [
        make_reading("A", time)
        for time in (at("23:50"), at("23:55"), at("00:00", day=1), at("00:10", day=1))
    ]
    counts = [("A", at("23:00"), "car", 100), ("A", at("23:00"), "bus", 20)]
    assert_rows_equal(
        result_of("vehicles_affected", rows, volume_counts=counts),
        [("A", at("23:50"), 3, 2, 20.0), ("A", at("00:10", day=1), 1, 0, None)],
    )


def test_speed_flow_fit_recovers_known_curve_and_requires_eight_hours(result_of):
    segment_hours = [("A", hour) for hour in range(8)] + [
        ("B", hour) for hour in range(7)
    ]
    rows = [
        make_reading(name, at(f"0{hour}:30"), speed=100.0 - 2 * hour**2)
        for name, hour in segment_hours
    ]
    counts = [
        (name, at(f"0{hour}:00"), "car", 1000 * hour) for name, hour in segment_hours
    ]
    assert_rows_equal(
        result_of("speed_flow_curves", rows, volume_counts=counts),
        [("A", 8, 100.0, 2.0, 7000)],
    )


def test_upload_twelve_week_history_is_built_from_latest_readings(result_of):
    rows = [
        make_reading(
            "A", at("12:05"), speed=20.0, waktu_minggu_12="3/4/2024 120500 PM"
        ),
        make_reading("A", at("12:09", day=-7), speed=44.0, weeks=[255.0] * 12),
    ]
    segment_times = [
        (" A", "03/11/2024 120730 pm"),
        ("B", "3/11/2024 120000 AM"),
        ("A", "soon"),
        ("", "3/11/2024 10000 PM"),
    ]
    uploads = [
        (staged_id, name, "n/a", time)
        for staged_id, (name, time) in enumerate(segment_times)
    ]
    wide_df = result_of("twelve_week_table_build", rows, staged_readings=uploads)
    assert_rows_equal(
        wide_df.select(
            "nama_segment",
            "waktu_saat_ini",
            "waktu_minggu_12",
            "kec_1",
            "kec_2",
            "weeks_found",
            "avg_kec",
        ),
        [
            ("A", "03/11/2024 120730 pm", "12/18/2023 120500 PM", 20.0, 44.0, 12, 72.0),
            ("B", "3/11/2024 120000 AM", "12/18/2023 120000 AM", None, None, 0, None),
        ],
    )
