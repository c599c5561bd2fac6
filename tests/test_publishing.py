"""Tests for the output files written by the report jobs."""

import csv
import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from speedspan.jobs import publishing
from speedspan.plans.reports import exceedance_report_json
from speedspan.sinks.filesystem import FileSystem
from speedspan.sinks.folders import write_table
from speedspan.sinks.report_files import publish_folder
from tests.builders import (
    at,
    configured,
    numbered,
    make_reading,
    make_readings_df,
    make_relation_df,
    write_tables,
)

HEADER = "Nama Segment,waktu,Durasi diatas 50%\n"
RUN_TIME = datetime(2024, 3, 5, 13, 4, 5)
MANY_PARTS_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.files.maxRecordsPerFile": 7,
}


def make_span_readings(durations: dict[str, int]) -> list[dict]:
    return [
        make_reading(name, at("06:00") + timedelta(minutes=offset))
        for name in durations
        for offset in (0, durations[name])
    ]


def read_visible_files(directory: Path) -> dict[str, str]:
    return {
        file.name: file.read_text("utf-8")
        for file in sorted(directory.iterdir())
        if not file.name.startswith(".")
    }


def read_json_objects(directory: Path) -> list[list[tuple]]:
    lines = [
        line
        for part_file in directory.glob("*.json")
        for line in part_file.read_text("utf-8").splitlines()
    ]
    return sorted(list(json.loads(line).items()) for line in lines)


def test_publishing_without_a_report_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        publish_folder(spark, f"{tmp_path}/missing", f"{tmp_path}/archive", RUN_TIME)


def test_resumed_backfill_publishes_only_missing_reports(spark, tmp_path, monkeypatch):
    rows = [
        make_reading("A", at("08:00"), percent=10.0),
        make_reading("A", at("08:00", day=1)),
        make_reading("B", at("23:59:59", day=1)),
        make_reading("A", at("07:30", day=1), received_at=at("00:00", day=3)),
    ]
    backfill_args = (
        make_readings_df(spark, rows),
        make_relation_df(spark, "A", "B"),
        str(tmp_path),
    )
    expected = {
        "50_percent_speed_2024-03-05_00-00-00.csv": HEADER,
        "50_percent_speed_2024-03-06_00-00-00.csv": HEADER
        + "A,08:00,0.0\nB,23:59,0.0\n",
        "50_percent_speed_2024-03-08_00-00-00.csv": HEADER
        + "B,23:59,0.0\nA,07:30,30.0\n",
    }
    *earlier_files, last_file = expected
    original_rename = FileSystem.rename

    def fail_on_last_file(fs: FileSystem, source: str, target: str) -> None:
        if target.endswith(last_file):
            raise InterruptedError
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "rename", fail_on_last_file)
        publishing.backfill_reports(*backfill_args)
    assert list(read_visible_files(tmp_path)) == earlier_files

    assert publishing.backfill_reports(*backfill_args, last_run=date(2024, 3, 7)) == []
    assert publishing.backfill_reports(*backfill_args) == [f"{tmp_path}/{last_file}"]
    assert read_visible_files(tmp_path) == expected


def test_backfill_preserves_sort_order_across_part_files(spark, tmp_path):
    durations = {
        f"Segmen {segment_id}": segment_id * 7 % 11 for segment_id in range(40)
    }
    readings_df = make_readings_df(
        spark,
        [*make_span_readings(durations), make_reading("unlisted", at("08:00", day=1))],
    )
    with configured(spark, MANY_PARTS_CONFIG):
        publishing.backfill_reports(
            readings_df, make_relation_df(spark, *durations), str(tmp_path)
        )
    sorted_names = sorted(durations, key=lambda name: (durations[name], name))
    expected_content = HEADER + "".join(
        f"{name},06:00,{durations[name]}.0\n" for name in sorted_names
    )
    assert list(read_visible_files(tmp_path).values()) == [
        expected_content,
        expected_content,
    ]


def test_json_lines_conversion_keeps_null_fields(spark, tmp_path):
    source = tmp_path / "report.csv"
    target = tmp_path / "json"
    for content in (
        "Earlier,01:00,1.0\n",
        'Segmen 12,15:20,0.0\r\n"B, C",15:15,1.5E1,extra\n\nD,,soon\n',
    ):
        source.write_text(HEADER + content, newline="")
        publishing.convert_reports(spark, str(source), str(target))
    expected_rows = [
        ("B, C", "15:15", 15.0),
        ("D", None, None),
        ("Segmen 12", "15:20", 0.0),
    ]
    assert read_json_objects(target) == [
        list(zip(HEADER.strip().split(","), row)) for row in expected_rows
    ]


def test_json_report_has_all_four_keys_in_order(spark, tmp_path):
    readings = numbered([make_reading("A", at("08:00"), waktu_saat_ini="")])
    data_dir = write_tables(
        tmp_path / "tables",
        speed_readings=readings,
        segment_sections=[(1, "A", "Ruas A")],
    )
    exceedance_report_json(spark, data_dir, str(tmp_path))
    expected = [
        ("Nama Segment", "A"),
        ("waktu", None),
        ("max_time", None),
        ("Durasi diatas 50%", None),
    ]
    assert read_json_objects(tmp_path / "report_json") == [expected]
