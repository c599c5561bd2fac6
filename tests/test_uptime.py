"""Test detector uptime with and without a polling schedule."""

from datetime import timedelta

from speedspan.operators.uptime import compute_detector_uptime
from speedspan.plans import ingestion
from speedspan.sources.schemas import POLLING_SCHEDULE
from tests.builders import (
    at,
    make_df,
    numbered,
    make_reading,
    make_readings_df,
    make_relation_df,
    write_tables,
)
from tests.comparison import assert_rows_equal


def make_poll_responses(
    segment: str, num_polls: int, start_time: str = "08:00", **overrides
) -> list[dict]:
    return [
        make_reading(segment, at(start_time) + timedelta(minutes=5 * i), **overrides)
        for i in range(num_polls)
    ]


def compute_uptimes(spark, rows: list[dict], segments: str):
    uptime_df = compute_detector_uptime(
        make_readings_df(spark, rows), make_relation_df(spark, *segments)
    )
    return uptime_df.select("nama_segment", "uptime")


def test_offline_detectors_have_low_uptime_without_schedule_file(spark, tmp_path):
    rows = numbered(
        make_poll_responses("A", 20)
        + make_poll_responses("B", 20)
        + make_poll_responses("C", 2)
        + make_poll_responses("D", 2)
    )
    data_dir = write_tables(
        tmp_path,
        speed_readings=rows,
        segment_sections=[(1, name, "Ruas A") for name in "ABCD"],
    )
    (tmp_path / "polling_schedule.parquet").unlink()
    uptime_df = ingestion.detector_uptime(spark, data_dir)
    assert_rows_equal(
        uptime_df.select("nama_segment", "uptime"), zip("ABCD", [1.0, 1.0, 0.1, 0.1])
    )


def test_section_is_reported_when_last_active_detector_sends_only_fault_codes(spark):
    assert_rows_equal(
        compute_uptimes(
            spark,
            make_poll_responses("A", 4, speed=-1.0) + make_poll_responses("B", 1),
            "ABC",
        ),
        zip("ABC", [0.0, 0.25, 0.0]),
    )


def test_unpolled_readings_and_clock_resets_do_not_lower_neighbour_uptime(spark):
    always_on_rows = make_poll_responses("A", 288, "00:00")
    unaligned_rows = make_poll_responses("B", 30, "13:00:17")
    clock_reset_row = make_reading(
        "C", at("09:00"), waktu_saat_ini="1/1/2000 120000 AM"
    )
    polled_rows = [*make_poll_responses("C", 10), clock_reset_row]
    assert_rows_equal(
        compute_uptimes(spark, always_on_rows + polled_rows, "AC"),
        [("A", 1.0), ("C", 1.0)],
    )
    assert_rows_equal(
        compute_uptimes(spark, unaligned_rows + polled_rows, "BC"),
        [("B", 0.0), ("C", 1.0)],
    )


def test_schedule_counts_unanswered_polls_and_excludes_paused_and_future_slots(spark):
    periods = [
        ("Ruas A", at("07:00"), at("07:10"), "poll"),
        ("Ruas A", at("07:59"), at("08:30"), "poll"),
        ("Ruas A", at("08:20"), at("09:00"), "poll"),
        ("Ruas A", at("08:10"), at("08:20"), "pause"),
    ]
    readings_df = make_readings_df(
        spark, make_poll_responses("A", 8) + make_poll_responses("B", 4)
    )
    uptime_df = compute_detector_uptime(
        readings_df,
        make_relation_df(spark, "A", "B"),
        make_df(spark, periods, POLLING_SCHEDULE),
    )
    assert_rows_equal(
        uptime_df.select("nama_segment", "polled_slots", "answered_slots"),
        [("A", 8, 6), ("B", 8, 2)],
    )
