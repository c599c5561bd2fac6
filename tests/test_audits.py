"""Example-based tests for the data quality checks and audits on readings, relation, volumes and archive."""

from datetime import date, datetime

from speedspan.operators import archive, baselines, quality, relation, report, volumes
from speedspan.sources.schemas import RELATION_LINES, REPORT_LINES, VOLUME_COUNTS
from tests.builders import (
    NAN,
    at,
    make_file_lines,
    make_df,
    numbered,
    make_reading,
    make_readings_df,
    make_relation_df,
)
from tests.comparison import assert_rows_equal

MONDAY = date(2024, 3, 4)


def make_report_file(timestamp: str, *rows: str) -> list[dict]:
    return make_file_lines(
        ["header", *rows], folder="north", file_name=f"50_percent_speed_{timestamp}.csv"
    )


def test_row_can_fail_multiple_quality_checks(spark):
    valid_row, invalid_row, null_segment_row = numbered(
        [
            make_reading("A", at("08:00")),
            make_reading(
                " B",
                at("08:00"),
                NAN,
                255.0,
                weeks=[NAN] * 12,
                received_at=at("07:59:59.5"),
            ),
            make_reading(None, at("08:00"), waktu_saat_ini=""),
        ]
    )
    checks_df = quality.quality_checks(
        make_readings_df(
            spark, [valid_row, invalid_row, invalid_row, null_segment_row]
        ),
        make_relation_df(spark, "A", "A"),
    )
    failed_once = {"segment_missing", "time_unreadable", "row_repeated"}
    failed_twice = {*quality.build_row_checks(), "segment_unlisted"} - failed_once
    assert_rows_equal(
        checks_df,
        [(name, 1, 4) for name in failed_once]
        + [(name, 2, 4) for name in failed_twice],
    )


def test_suggests_match_for_misspelled_segment_name(spark):
    rows = [
        make_reading("SEGMEN\t1", at("08:00")),
        make_reading("SEGMEN\t1", at("08:05"), percent=0.0),
    ]
    findings_df = quality.reconcile_names(
        make_readings_df(spark, rows), make_relation_df(spark, "Segmen 1")
    )
    assert_rows_equal(
        findings_df,
        [
            ("SEGMEN\t1", "unlisted", 2, 1, "Segmen 1"),
            ("Segmen 1", "silent", 0, 0, None),
        ],
    )


def test_delay_cost_clamps_zero_speed_to_crawl_speed(spark):
    rows = [
        make_reading("A", at("08:00"), speed=0.0),
        make_reading("A", at("09:00"), speed=50.0),
    ]
    inputs = make_readings_df(spark, rows), make_df(
        spark, [("A", at("08:00"), "car", 100)], VOLUME_COUNTS
    )
    for options, expected_hours in (({}, 18.0), ({"crawl_speed": 1}, 98.0)):
        cost_df = volumes.compute_delay_cost(
            *inputs, make_relation_df(spark, "A"), **options
        )
        assert_rows_equal(cost_df.select("lost_vehicle_hours"), [(expected_hours,)])


def test_correction_can_shorten_or_remove_span(spark):
    rows = [
        make_reading(name, at(time))
        for name, time in [
            ("A", "08:00"),
            ("A", "08:20"),
            ("A", "08:30"),
            ("B", "09:00"),
        ]
    ]
    rows += [
        make_reading("A", at("08:00"), percent=10.0),
        make_reading("B", at("09:00"), percent=None),
    ]
    impact_df = report.compute_correction_impact(
        make_readings_df(spark, rows), make_relation_df(spark, "A", "B")
    )
    assert_rows_equal(
        impact_df,
        [("A", "08:00", 30.0, "08:20", 10.0, 1), ("B", "09:00", 0.0, None, None, 1)],
    )


def test_flags_percentage_inconsistent_with_speeds(spark):
    rows = [
        make_reading("A", at("08:00"), *metrics)
        for metrics in [(75.0, 20.0), (55.0, 60.0), (NAN, 20.0)]
    ]
    assert_rows_equal(
        baselines.audit_percent_figure(make_readings_df(spark, rows)),
        [("A", 2, 15.0, 30.0, 1)],
    )


def test_delay_at_half_speed_is_one_minute_per_vehicle_km(spark):
    rows = [
        make_reading("A", at("08:00"), speed=30.0),
        make_reading("A", at("09:00"), speed=60.0),
    ]
    counts_df = make_df(
        spark,
        [("A", at("08:00"), "car", 600), ("A", at("09:00"), "car", 600)],
        VOLUME_COUNTS,
    )
    cost_df = volumes.compute_delay_cost(
        make_readings_df(spark, rows), counts_df, make_relation_df(spark, "A")
    )
    assert_rows_equal(cost_df, [("Ruas A", MONDAY, 1200, 10.0, 30.0)])


def test_as_of_join_uses_section_valid_on_reading_date(spark):
    snapshots = {
        5: ["1;A;X", "1;A;North"],
        6: ["1;A;North"],
        7: ["1;A;South"],
        8: ["1;A;North"],
    }
    files = [
        make_file_lines(
            ["header", *rows], file_name=f"{day}.csv", issued_on=date(2024, 3, day)
        )
        for day, rows in snapshots.items()
    ]
    lines_df = make_df(spark, [line for file in files for line in file], RELATION_LINES)

    history_df = relation.build_section_history(lines_df).select(
        "nama_ruas", "valid_to", "version_no"
    )
    assert_rows_equal(
        history_df,
        [
            ("North", date(2024, 3, 7), 1),
            ("South", date(2024, 3, 8), 2),
            ("North", None, 3),
        ],
    )
    readings_df = make_readings_df(
        spark, [make_reading("A", at("00:00", day)) for day in (0, 2, 3)]
    )
    sections_df = report.join_sections_as_of(readings_df, lines_df).select(
        "reading_id", "nama_ruas"
    )
    assert_rows_equal(sections_df, [(1, None), (2, "North"), (3, "South")])


def test_parses_all_report_file_name_timestamp_formats(spark):
    expected_run_times = {
        "2024-03-10_02-30-05": datetime(2024, 3, 10, 2, 30, 5),
        "2024-03-10_02:30:05": datetime(2024, 3, 10, 2, 30, 5),
        "10-Sep-2024_02-30-05": datetime(2024, 9, 10, 2, 30, 5),
        "10-03-2024": datetime(2024, 3, 10),
        **dict.fromkeys(
            [
                "2024-03-10_24-00-00",
                "2024-03-10_02-30:05",
                "30-02-2024",
                "10-03-2024.csv",
                "",
            ]
        ),
    }
    rows = [
        (timestamp, f"50_percent_speed_{timestamp}.csv")
        for timestamp in expected_run_times
    ]
    file_names_df = make_df(spark, rows, "stamp string, file_name string")
    assert_rows_equal(
        file_names_df.select("stamp", archive.run_time()), expected_run_times.items()
    )


def test_empty_run_marks_segments_removed_and_ends_streaks(spark):
    runs = [
        ["A,08:00,5.0"],
        ["A,08:00,5E0", "A,09:00,9.0"],
        ["A,08:05,5.0"],
        [],
        ["A,08:05,5.0"],
    ]
    files = [
        make_report_file(f"2024-01-0{day}_06-00-00", *rows)
        for day, rows in enumerate(runs, 1)
    ]
    lines_df = make_df(spark, [line for file in files for line in file], REPORT_LINES)

    changes_df = archive.diff_consecutive_runs(lines_df).select(
        "change_kind", "old_waktu", "new_waktu"
    )
    assert_rows_equal(
        changes_df,
        [
            ("changed", "08:00", "08:05"),
            ("removed", "08:05", None),
            ("added", None, "08:05"),
        ],
    )
    assert_rows_equal(
        archive.find_streaks(lines_df),
        [("north", "A", date(2024, 1, 1), date(2024, 1, 3), 3)],
    )
