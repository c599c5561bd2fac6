"""Tests that rerunning a plan in the same work directory after new readings arrive matches a full recompute."""

import os
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from speedspan.plans import catalog
from speedspan.plans.sql import statement
from speedspan.sources.schemas import SPEED_READINGS
from tests.builders import make_arrow_table, at, numbered, make_reading, write_tables
from tests.comparison import assert_matches_sql

OTHER_TABLES = {
    "segment_sections": [(index, name, "Ruas A") for index, name in enumerate("ABC")],
    "volume_counts": [(name, at("08:00"), "car", 5) for name in "ABC"],
}


class IncrementalDataDir:
    """A data directory to which readings are appended one Parquet file at a time."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.rows = []
        self.data_dir = write_tables(folder / "data", **OTHER_TABLES)
        self.readings = folder / "data/speed_readings.parquet"
        self.readings.unlink()
        self.readings.mkdir()

    def add(self, *rows: dict) -> Path:
        rows = numbered(rows, first_id=len(self.rows))
        path = self.readings / f"{len(self.rows)}.parquet"
        pq.write_table(make_arrow_table(rows, SPEED_READINGS), path)
        self.rows += rows
        return path

    def run(self, plan: str, **options):
        return catalog()[plan](
            self.spark, self.data_dir, str(self.folder / "work"), **options
        )

    def assert_as_if_fresh(self, plan: str) -> None:
        full_data_dir = write_tables(
            self.folder / "fresh", speed_readings=self.rows, **OTHER_TABLES
        )
        assert_matches_sql(self.run(plan), statement(plan), full_data_dir)


@pytest.fixture
def growing(spark, tmp_path) -> IncrementalDataDir:
    return IncrementalDataDir(spark, tmp_path)


def tamper_with_file(path: Path) -> None:
    """Reassign a processed file's readings to another segment, so that reprocessing them changes the result."""
    rows = [row | {"nama_segment": "C"} for row in pq.read_table(path).to_pylist()]
    pq.write_table(make_arrow_table(rows, SPEED_READINGS), path)


@pytest.mark.parametrize(
    "plan",
    [
        "stream_alerts",
        "stream_section_windows",
        "stream_exceedance_sessions",
        "stream_silent_segments",
    ],
)
def test_readings_received_in_same_second_as_last_batch_are_counted_once(growing, plan):
    for name, arrival_time in (("A", "08:00:10.2"), ("B", "08:00:10.7")):
        growing.add(make_reading(name, at("08:00"), received_at=at(arrival_time)))
        growing.run(plan)
    growing.add(
        make_reading("C", at("08:00"), received_at=at("08:00:10.5")),
        make_reading("A", at("09:00"), percent=0.0),
    )
    growing.assert_as_if_fresh(plan)


def test_partial_week_is_completed_without_reprocessing_loaded_readings(growing):
    plan = "exceedance_report_incremental"
    processed_file = growing.add(
        make_reading("A", at("08:00", day=-3)), make_reading("A", at("07:00"))
    )
    growing.add(make_reading("A", at("08:00")))
    growing.run(plan)
    tamper_with_file(processed_file)
    growing.add(make_reading("B", at("07:30"), received_at=at("08:00")))
    growing.assert_as_if_fresh(plan)
    growing.add(
        make_reading("B", at("09:00", day=2)), make_reading("A", at("09:00", day=7))
    )
    growing.assert_as_if_fresh(plan)


def test_nightly_report_built_from_partial_day_is_republished(growing, tmp_path):
    growing.add(make_reading("B", at("08:00", day=-1)), make_reading("A", at("08:00")))
    growing.run("report_backfill")
    complete_report, partial_report = sorted(tmp_path.glob("work/archive/*.csv"))
    published_at = complete_report.stat().st_mtime_ns
    partial_content = partial_report.read_text()

    growing.add(make_reading("A", at("17:00")), make_reading("B", at("08:00", day=1)))
    assert growing.run("report_backfill", last_run=date(2024, 3, 5)).count() == 3
    assert partial_report.read_text().endswith("A,08:00,540.0\n")
    growing.assert_as_if_fresh("report_backfill")
    assert complete_report.stat().st_mtime_ns == published_at
    assert [
        file.read_text() for file in tmp_path.glob("work/archive/_superseded/*/*.csv")
    ] == [partial_content]


def test_daily_refresh_processes_only_new_readings_and_rewrites_only_their_partitions(
    growing, tmp_path
):
    def list_output_files() -> set[Path]:
        return set(tmp_path.glob("work/daily_report/*/*.parquet"))

    plan = "exceedance_daily_refresh"
    processed_file = growing.add(
        make_reading("A", at("08:00")), make_reading("A", at("08:00", day=1))
    )
    growing.add(make_reading("A", at("08:00", day=2)))
    growing.run(plan)
    files_before = list_output_files()
    tamper_with_file(processed_file)
    growing.run(plan)
    assert list_output_files() == files_before

    growing.add(
        make_reading("B", at("09:00"), received_at=at("20:00", day=2)),
        make_reading("B", at("09:00", day=3)),
    )
    growing.assert_as_if_fresh(plan)
    assert {file.parent.name[-10:] for file in files_before ^ list_output_files()} == {
        "2024-03-04",
        "2024-03-07",
    }
