"""Tests for the column functions that handle clock text, numbers, names and speeds."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from speedspan.functions import clock, text, traffic
from tests.builders import (
    NAN,
    make_arrow_table,
    at,
    clock_text,
    configured,
    make_df,
    make_reading,
    make_readings_df,
)
from tests.comparison import assert_rows_equal

CLOCK_TEXTS = {
    "3/5/2024 40500 PM": datetime(2024, 3, 5, 16, 5),
    "03/05/2024 040500 pm": datetime(2024, 3, 5, 16, 5),
    "3/5/2024 121000 AM": datetime(2024, 3, 5, 0, 10),
    "3/5/2024 121000 Pm": datetime(2024, 3, 5, 12, 10),
    "3/5/2024 10500 AM": datetime(2024, 3, 5, 1, 5),
    "2/29/2024 115959 PM": datetime(2024, 2, 29, 23, 59, 59),
    "3/10/2024 23000 AM": datetime(2024, 3, 10, 2, 30),
    "12/31/1969 115959 PM": datetime(1969, 12, 31, 23, 59, 59),
    "10/10/1582 10000 AM": datetime(1582, 10, 10, 1),
}
# Synthetic examples of malformed input.
INVALID_CLOCK_TEXTS = [
    None,
    "",
    "3/5/2024 4:05:00 PM",
    "3/5/2024 160500 PM",
    "3/5/2024 00500 AM",
    "3/5/2024 46000 PM",
    "3/5/2024 40500",
    "2/30/2024 40500 PM",
    "2/29/2023 40500 PM",
    "13/5/2024 40500 PM",
    "003/5/2024 40500 PM",
    "3/5/24 40500 PM",
    " 3/5/2024 40500 PM",
    "3/5/2024 40500 PM\n",
    "2024-03-05 16:05:00",
]


def assert_column_mapping(spark, column_fn, input_type: str, expected: dict) -> None:
    input_df = make_df(spark, [(value,) for value in expected], f"value {input_type}")
    assert_rows_equal(input_df.select("value", column_fn("value")), expected.items())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("ansi", [True, False])
def test_clock_parsing_is_independent_of_time_zone_and_ansi_mode(spark, zone, ansi):
    with configured(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        expected = CLOCK_TEXTS | dict.fromkeys(INVALID_CLOCK_TEXTS)
        assert_column_mapping(
            spark,
            lambda name: clock.seconds_to_timestamp(clock.parse_clock_seconds(name)),
            "string",
            expected,
        )


def test_time_of_day_round_trips(spark):
    times = [
        at("00:00", day=6) + timedelta(seconds=second)
        for second in range(0, 86_400, 53)
    ]
    expected = {clock_text(time): f"{time:%H:%M:%S}" for time in times}
    assert_column_mapping(
        spark,
        lambda name: clock.format_time_of_day(clock.parse_clock_seconds(name)),
        "string",
        expected,
    )


def test_strict_parsing_reports_invalid_text_and_allows_null(spark):
    def parse_strict(value: str | None):
        return (
            make_df(spark, [(value,)], "value string")
            .select(clock.parse_clock_seconds("value", strict=True))
            .first()[0]
        )

    assert parse_strict(None) is None
    assert parse_strict("1/1/1970 120100 AM") == 60
    with pytest.raises(SparkRuntimeException, match="4:05 PM"):
        parse_strict("4:05 PM")


def test_date_and_time_parts_round_down_before_and_after_epoch(spark):
    def floor_to_slot(name: str):
        return clock.slot_start(clock.seconds_to_slot(name))

    assert_column_mapping(
        spark,
        floor_to_slot,
        "bigint",
        {-1: datetime(1969, 12, 31, 23, 55), 299: datetime(1970, 1, 1)},
    )
    assert_column_mapping(
        spark, clock.date_of, "bigint", {-1: date(1969, 12, 31), 0: date(1970, 1, 1)}
    )
    assert_column_mapping(
        spark, clock.hh_mm, "bigint", {-1: "23:59", 59: "00:00", None: None}
    )


def test_weeks_run_from_monday_to_sunday(spark):
    monday = date(2024, 3, 4)
    sunday = date(2024, 3, 10)
    assert_column_mapping(spark, clock.day_of_week, "date", {monday: 1, sunday: 7})
    assert_column_mapping(
        spark, clock.monday_of, "date", {monday: monday, sunday: monday}
    )


@pytest.mark.parametrize(
    ("rule", "accepted", "refused"),
    [
        (
            text.plain_number,
            {" 50.7 ": 50.7, "-3": -3.0},
            ["61,5", "+1", "1.", ".5", "1e2", "NaN", "\t1", "", None],
        ),
        (
            text.decimal_number,
            {" +1. ": 1.0, ".5": 0.5, "1.5E1": 15.0},
            ["5d", "Infinity", "0x1p3", ".", "1e"],
        ),
        (
            text.count_number,
            {"007": 7, "999999999": 999_999_999},
            ["-1", " 1", "1.0", "1000000000"],
        ),
        (text.serial_number, {"9" * 18: 10**18 - 1}, ["9" * 19, "\u0667"]),
        (
            clock.iso_timestamp,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-02-30 00:00:00",
                "2024-03-10 24:00:00",
                "2024-03-10",
                "2024-03-10T02:30:00",
            ],
        ),
    ],
)
def test_parsers_return_null_unless_format_matches_exactly(
    spark, rule, accepted, refused
):
    assert_column_mapping(spark, rule, "string", accepted | dict.fromkeys(refused))


def test_name_normalization_and_whitespace_checks(spark):
    assert_column_mapping(
        spark, text.loose_name, "string", {" SEG\tmen\u00a01": "segmen1", "É": "É"}
    )
    assert_column_mapping(
        spark,
        text.is_padded,
        "string",
        {"a ": True, " ": True, "\ta": False, "": False, None: False},
    )
    assert_column_mapping(
        spark, text.is_blank, "string", {"  ": True, None: True, "\t": False}
    )


def test_threshold_is_inclusive_and_nan_exceeds_it(spark):
    expected = {50.0: True, 49.999: False, NAN: True, None: False}
    assert_column_mapping(
        spark, lambda name: traffic.exceeds(percent=name), "double", expected
    )


def test_filter_matches_nan_omitted_from_row_group_statistics(spark, tmp_path):
    pq.write_table(
        make_arrow_table([(1.0,), (NAN,), (2.0,)], {"rata2_prosen_kec": "double"}),
        tmp_path / "low.parquet",
    )
    assert spark.read.parquet(str(tmp_path)).filter(traffic.exceeds()).count() == 1


def test_valid_speeds_range_from_0_to_200(spark):
    expected = {
        0.0: 0.0,
        200.0: 200.0,
        -1.0: None,
        255.0: None,
        NAN: None,
        math.inf: None,
        None: None,
    }
    assert_column_mapping(spark, traffic.usable_or_null, "double", expected)


@pytest.mark.parametrize(
    ("weeks", "fixed_mean", "usable_mean", "median"),
    [
        ([float(week) for week in range(12)], 5.5, 5.5, 5.5),
        ([None] + [24.0] * 11, None, 24.0, 24.0),
        ([NAN] + [24.0] * 11, NAN, 24.0, 24.0),
        ([255.0] + [3.0] * 11, 24.0, 3.0, 3.0),
        ([-1.0] * 12, -1.0, None, None),
    ],
)
def test_means_and_median_of_weekly_speeds(
    spark, weeks, fixed_mean, usable_mean, median
):
    readings_df = make_readings_df(spark, [make_reading("A", at("08:00"), weeks=weeks)])
    median_col = traffic.median_of_sorted(F.sort_array(traffic.filter_valid_speeds()))
    assert_rows_equal(
        readings_df.select(traffic.fixed_mean(), traffic.usable_mean(), median_col),
        [(fixed_mean, usable_mean, median)],
    )


def test_tenths_match_decimal_half_up_rounding(spark):
    ties = [twentieths / 20 for twentieths in range(1, 4000)]
    speeds = [*ties, *(math.nextafter(tie, 0) for tie in ties)]
    expected = {
        speed: int((Decimal(repr(speed)) * 10).quantize(1, ROUND_HALF_UP))
        for speed in speeds
    }
    assert_column_mapping(spark, traffic.tenths, "double", expected)
