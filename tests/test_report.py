"""Tests for the exceedance report's results and physical plan."""

import random
import re
from datetime import timedelta

import pytest

from speedspan.operators import report
from speedspan.operators.readings import register_baseline_view, cast_numeric_columns
from speedspan.plans.reports import exceedance_span, shortest_spans
from tests.builders import (
    NAN,
    at,
    clock_text,
    make_df,
    numbered,
    make_reading,
    make_readings_df,
    make_relation_df,
)
from tests.comparison import assert_rows_equal, get_physical_plan

# A published report for one afternoon, as (segment, start time, duration in minutes).
AFTERNOON_REPORT = [
    ("Segmen 12", "15:20", 0.0),
    ("Segmen 349", "15:20", 0.0),
    ("Segmen 177", "15:15", 5.0),
    ("Segmen 121", "15:15", 5.0),
    ("Segmen 139", "15:25", 5.0),
    ("Segmen 3", "15:15", 5.0),
    ("Segmen 277", "15:25", 5.0),
    ("Segmen 155", "15:15", 5.0),
    ("Segmen 379", "15:20", 10.0),
    ("Segmen 135", "15:15", 15.0),
    ("Segmen 239", "15:15", 15.0),
    ("Segmen 197", "15:15", 15.0),
    ("Segmen 154", "15:15", 15.0),
]


@pytest.mark.parametrize("partitions", [1, 5])
def test_reproduces_published_report_regardless_of_row_order(spark, partitions):
    exceeding_rows = [
        make_reading(
            f"  {segment} ",
            at(start) + timedelta(minutes=minute),
            percent=60.0 if minute else 50.0,
        )
        for segment, start, minutes in AFTERNOON_REPORT
        for minute in range(0, int(minutes) + 1, 5)
    ]
    excluded_rows = [
        make_reading("Segmen 12", at("15:00"), percent=49.999),
        make_reading("Segmen 12", at("16:00"), percent=None),
        make_reading("Segmen 154", at("15:20"), percent=10.0),
        make_reading("Segmen 999", at("15:15")),
        make_reading(None, at("15:15")),
    ]
    rows = numbered(exceeding_rows + excluded_rows) * 2
    random.Random(partitions).shuffle(rows)
    relation_df = make_relation_df(
        spark, *(f"Segmen {segment_id}" for segment_id in [*range(1, 479), 12])
    )
    assert_rows_equal(
        report.build_exceedance_report(
            make_readings_df(spark, rows).repartition(partitions), relation_df
        ),
        AFTERNOON_REPORT,
    )


def test_spans_cross_midnight_and_ignore_unparseable_times(spark):
    rows = [
        make_reading("overnight", at("23:55")),
        make_reading("overnight", at("00:05:30", day=1), percent=NAN),
        make_reading("clock change", at("01:30", day=6)),
        make_reading("clock change", at("03:30", day=6)),
        make_reading("partly readable", at("15:15:59")),
        make_reading("partly readable", at("18:00"), waktu_saat_ini="18:00"),
        make_reading("unreadable", at("18:00"), waktu_saat_ini=None),
    ]
    relation_df = make_relation_df(spark, *{row["nama_segment"] for row in rows})
    expected = [
        ("overnight", "23:55", 10.5),
        ("clock change", "01:30", 120.0),
        ("partly readable", "15:15", 0.0),
        ("unreadable", None, None),
    ]
    assert_rows_equal(
        report.build_exceedance_report(make_readings_df(spark, rows), relation_df),
        expected,
    )


def test_join_key_trims_only_spaces_and_only_on_readings_side(spark):
    rows = [make_reading(name, at("08:00")) for name in (" A ", "\tB", "c", "D")]
    result_df = report.build_exceedance_report(
        make_readings_df(spark, rows), make_relation_df(spark, "A", "B", "C", "D ")
    )
    assert_rows_equal(result_df, [("A", "08:00", 0.0)])


def test_string_percentages_are_compared_numerically(spark):
    percent_by_segment = {
        "A": "50.7",
        "B": "100",
        "C": "6",
        "D": "61,5",
        "E": None,
        "F": "49." + "9" * 20,
    }
    rows = [
        (name, clock_text(at("08:00")), percent)
        for name, percent in percent_by_segment.items()
    ]
    source_df = make_df(
        spark,
        rows,
        "nama_segment string, waktu_saat_ini string, rata2_prosen_kec string",
    )
    result_df = report.build_exceedance_report(
        cast_numeric_columns(source_df, for_comparing=True),
        make_relation_df(spark, *percent_by_segment),
    )
    assert_rows_equal(result_df.select("nama_segment"), [("A",), ("B",)])


def test_shortest_spans_sort_nulls_first_and_break_ties_by_name(spark):
    rows = [
        ("Segmen 99", "08:00", 0.0),
        ("A", "07:00", 5.0),
        ("Segmen 100", "09:00", 0.0),
        ("Z", None, None),
    ]
    spans_df = make_df(
        spark, rows, "nama_segment string, waktu string, durasi_diatas_50 double"
    )
    shortest_df = report.get_shortest_spans(spans_df, count=3)
    assert_rows_equal(
        shortest_df.select("place", "nama_segment"),
        [(1, "Z"), (2, "Segmen 100"), (3, "Segmen 99")],
    )


def test_first_exceedance_takes_all_values_from_one_reading(spark):
    rows = [
        make_reading("A", at("06:00"), waktu_saat_ini=None),
        make_reading("A", at("08:00"), percent=70.0, speed=None),
        make_reading("A", at("08:00"), percent=55.0, speed=20.0),
    ]
    result_df = report.get_first_exceedances(
        make_readings_df(spark, rows), make_relation_df(spark, "A")
    )
    assert_rows_equal(result_df, [("A", 2, at("08:00"), None, 70.0, 80.0, "Ruas A")])


def test_baseline_view_is_queryable_with_sql(spark):
    register_baseline_view(
        make_readings_df(spark, [make_reading(" A", at("08:00"))]), "morning"
    )
    assert_rows_equal(
        spark.sql("SELECT nama_segment, avg_kec FROM morning"), [("A", 80.0)]
    )


def test_scan_prunes_to_three_columns_and_parses_timestamps_once(spark, sample_dir):
    plan = get_physical_plan(exceedance_span(spark, sample_dir))
    assert (
        "ReadSchema: struct<nama_segment:string,waktu_saat_ini:string,rata2_prosen_kec:double>"
        in plan
    )
    assert re.search(r"PushedFilters: .*rata2_prosen_kec", plan)
    assert plan.count("gettimestamp") == 1
    assert "partial_min" in plan and "SortAggregate" not in plan


def test_shortest_spans_avoid_a_global_sort(spark, sample_dir):
    plan = get_physical_plan(shortest_spans(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
