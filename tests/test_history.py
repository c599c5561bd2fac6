"""Tests that the weekly history operators shuffle readings, not the twelve unpivoted rows per reading."""

import random
import uuid
from collections.abc import Callable
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.functions.traffic import WEEK_TIME_COLUMNS
from speedspan.operators import history
from speedspan.plans import catalog
from speedspan.plans.sql import statement
from speedspan.sources.schemas import STAGED_READINGS
from tests.builders import (
    at,
    clock_text,
    configured,
    make_df,
    numbered,
    make_reading,
    make_readings_df,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, get_shuffle_metrics

READINGS = [
    make_reading(segment, at("00:00") + timedelta(minutes=5 * slot))
    for segment in "AB"
    for slot in range(500)
]


def count_shuffled_rows(
    spark: SparkSession, transform: Callable[[DataFrame], DataFrame]
) -> int:
    """Return the total shuffle records written by ``transform`` on :data:`READINGS`, with auto-broadcast disabled."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            transform(make_readings_df(spark, READINGS)).collect()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = jvm_sc.statusStore()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for info in map(tracker.getJobInfo, job_ids)
        for stage_id in info.stageIds
    }
    # In a long session, the status store evicts skipped stages first, even recent ones. They write no shuffle
    # records, so ignore them, but check that every completed task is accounted for.
    executed_stages = [
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    completed_task_count = sum(
        store.job(job_id).numCompletedTasks() for job_id in job_ids
    )
    assert (
        sum(info.numCompletedTasks for info in executed_stages) == completed_task_count
    )
    return sum(
        store.lastStageAttempt(info.stageId).shuffleWriteRecords()
        for info in executed_stages
    )


def test_long_history_shuffles_each_reading_once(spark):
    assert (
        len(READINGS)
        <= count_shuffled_rows(spark, history.long_history)
        < 1.1 * len(READINGS)
    )


def test_partition_count_scales_with_input_and_splits_skewed_segments(
    spark, monkeypatch
):
    monkeypatch.setattr(history, "_PARTITION_READINGS", 100)
    partition_counts = (
        history.unpivot_weeks(make_readings_df(spark, READINGS))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 12 * len(READINGS)
    assert max(row["count"] for row in partition_counts) < 12 * len(READINGS) / 4


@pytest.mark.parametrize(
    "plan",
    [
        "weekly_history_long",
        "weekly_history_audit",
        "twelve_week_table_build",
        "lasting_speed_shifts",
    ],
)
def test_plans_handle_irregularly_spaced_week_timestamps(spark, tmp_path, plan):
    rng = random.Random(3)

    def make_irregular_reading() -> dict:
        weeks = rng.choices(range(1, 13), k=12)
        times = (
            at("08:00", day=-7 * week) + timedelta(minutes=rng.choice([0, 1, 5, -600]))
            for week in weeks
        )
        speeds = [rng.choice([None, 255.0, 30.0, 10.0 * week]) for week in weeks]
        time_columns = dict(zip(WEEK_TIME_COLUMNS, map(clock_text, times)))
        return make_reading(
            rng.choice("AAAB"),
            at("08:00", day=rng.choice([0, -7])),
            weeks=speeds,
            **time_columns,
        )

    staged_rows = [
        (row_id, name, "1", clock_text(at("08:00", day=7)))
        for row_id, name in enumerate("AABC")
    ]
    rows = numbered(make_irregular_reading() for _ in range(60)) * 2
    data_dir = write_tables(tmp_path, speed_readings=rows, staged_readings=staged_rows)
    assert_matches_sql(catalog()[plan](spark, data_dir), statement(plan), data_dir)


def test_joining_history_to_staged_rows_shuffles_readings_once(spark):
    staged_df = make_df(
        spark, [(1, "A", "30", clock_text(at("08:00", day=7)))], STAGED_READINGS
    )
    shuffled_row_count = count_shuffled_rows(
        spark, lambda readings_df: history.with_earlier_weeks(staged_df, readings_df)
    )
    assert len(READINGS) <= shuffled_row_count < 1.1 * len(READINGS)


def test_lasting_shifts_shuffle_only_readings_and_weekly_means(spark):
    assert (
        len(READINGS)
        <= count_shuffled_rows(spark, history.lasting_shifts)
        < 1.2 * len(READINGS)
    )


def test_audit_shuffles_readings_instead_of_unpivoted_history(spark):
    rows = [
        make_reading(f"S{segment}", at("08:00", day=day))
        for segment in range(15)
        for day in range(100)
    ]
    audit_df = history.audit_history(make_readings_df(spark, rows))
    assert sum(row.checked for row in audit_df.collect()) > 6 * len(rows)
    assert sum(shuffle.rows for shuffle in get_shuffle_metrics(audit_df)) < 2.2 * len(
        rows
    )


def test_audit_does_not_shuffle_history_speeds_for_dates_without_readings(spark):
    rng = random.Random(5)
    rows = [
        row | {f"kec_{week}": rng.uniform(0, 200) for week in range(1, 13)}
        for row in READINGS
    ]
    audit_df = history.audit_history(make_readings_df(spark, rows))
    assert {(row.claims, row.checked) for row in audit_df.collect()} == {(500, 0)}
    assert (
        max(shuffle.size for shuffle in get_shuffle_metrics(audit_df))
        < 12 * 8 * len(rows) / 2
    )


def test_audit_aggregates_readings_with_same_timestamp_before_shuffle(spark):
    rows = [
        row | {"waktu_saat_ini": clock_text(at("08:00", day=-7))} for row in READINGS
    ]
    audit_df = history.audit_history(make_readings_df(spark, rows))
    assert sum(row.checked for row in audit_df.collect()) == 2
    assert sum(shuffle.rows for shuffle in get_shuffle_metrics(audit_df)) < 1.2 * len(
        rows
    )


@pytest.mark.parametrize(
    ("others", "broadcast_limit"), [(0, -1), (0, "10m"), (200, "10m")]
)
def test_audit_of_edge_cases_is_independent_of_segment_skew(
    spark, others, broadcast_limit
):
    def make_reading_with_history(speed: float, **columns) -> dict:
        return make_reading("A", at("08:00"), weeks=[speed, speed], **columns)

    rows = [
        make_reading("A", at("08:00", day=-7), speed=10.0, weeks=[]),
        make_reading(" A ", at("08:00", day=-7), speed=0.0, weeks=[]),
        make_reading("A", at("09:00", day=-7), weeks=[], reading_id=None),
        *[make_reading_with_history(0.0, reading_id=900)] * 2,
        make_reading_with_history(
            0.0, reading_id=900, waktu_saat_ini=clock_text(at("08:00", day=1))
        ),
        make_reading_with_history(5.0, reading_id=900),
        make_reading_with_history(5.0, reading_id=900, kec_2=6.0),
        make_reading_with_history(
            7.0, waktu_minggu_1=clock_text(at("09:00", day=-7)), waktu_minggu_2=None
        ),
        make_reading_with_history(7.0, waktu_minggu_1="soon"),
        make_reading_with_history(255.0),
        make_reading_with_history(99.0, waktu_saat_ini=None),
        make_reading_with_history(99.0, nama_segment=None),
        *(make_reading("B", at("08:00"), weeks=[]) for _ in range(others)),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_rows_equal(
            history.audit_history(make_readings_df(spark, rows)),
            [("A", 1, 4, 3, 2, 5.0), ("A", 2, 4, 0, 0, None)],
        )
