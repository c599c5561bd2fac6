"""Test the output, idempotency and failure recovery of loads, merges and refreshes."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from speedspan.jobs import incremental, loads
from speedspan.jobs.incremental import (
    DailyReport,
    IncrementalReport,
    filter_by_arrival_time,
)
from speedspan.jobs.merges import ReadingsTable, RelationTable
from speedspan.plans import catalog
from speedspan.plans.sql import statement
from speedspan.sinks.filesystem import FileSystem
from speedspan.sinks.folders import write_partitioned
from speedspan.sinks.versioned import UpsertTable, LedgerTable
from speedspan.sources.schemas import RELATION_LINES, SchemaError
from speedspan.sources.tables import Tables
from tests.builders import (
    at,
    configured,
    make_file_lines,
    make_df,
    numbered,
    make_reading,
    make_readings_df,
    make_relation_df,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)

KEY_VALUE_SCHEMA = "key string, value bigint"
SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_upsert_reads_are_consistent_across_compaction(spark, tmp_path):
    expected = {}
    for step, changes in enumerate(
        [{"a": 0, "b": 0}, {"a": 1}, {"a": None, "c": 2}, {"b": 3}, {}]
    ):
        table = UpsertTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2
        )
        table.upsert(make_df(spark, changes.items(), KEY_VALUE_SCHEMA), step)
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert [Path(directory).name[:6] for directory in table.unused_folders()] == [
        "step-0",
        "step-1",
        "step-2",
    ]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert table.read().isEmpty()
    table.upsert(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    failing_col = F.when(F.col("id") < 2, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped"))
    )
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(3).select(F.lit("a").alias("key"), failing_col.alias("value")),
            1,
        )

    reopened_table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert_rows_equal(reopened_table.read(), [("a", 1)])
    reopened_table.upsert(make_df(spark, [("a", 2)], KEY_VALUE_SCHEMA), 1)
    assert_rows_equal(reopened_table.read(), [("a", 2)])
    with pytest.raises(ValueError, match="does not follow"):
        reopened_table.upsert(make_df(spark, [("a", 3)], KEY_VALUE_SCHEMA), 1)
    with pytest.raises(FileExistsError):
        table.upsert(make_df(spark, [("a", 4)], KEY_VALUE_SCHEMA), 1)


def test_ledger_appends_settled_rows_and_overwrites_unsettled_rows(spark, tmp_path):
    for step, rows in enumerate([[("a", 1, True), ("b", 1, False)], [("b", 2, False)]]):
        LedgerTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).advance(
            make_df(spark, rows, f"{KEY_VALUE_SCHEMA}, settled boolean"),
            step,
            f"{step}",
        )
    ledger = LedgerTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert ledger.note == "1"
    assert_rows_equal(ledger.carried(), [("b", 2)])
    assert_rows_equal(ledger.read(), [("a", 1), ("b", 2)])


def test_compacted_ledger_reads_one_commit_file_and_few_data_files(
    spark, tmp_path, monkeypatch
):
    ledger = LedgerTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, fan_in=4)
    for step in range(100):
        ledger.advance(
            spark.sql(f"SELECT 'a' AS key, {step}L AS value, true AS settled"),
            step,
            None,
        )
    opened_paths = []
    original_read_text = FileSystem.read_text
    monkeypatch.setattr(
        FileSystem,
        "read_text",
        lambda fs, path: opened_paths.append(path) or original_read_text(fs, path),
    )
    monkeypatch.delattr(FileSystem, "names")

    ledger_df = LedgerTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read()
    assert_rows_equal(ledger_df, [("a", step) for step in range(100)])
    assert (len(opened_paths), len(ledger_df.inputFiles())) == (1, 4)


def test_compaction_does_not_rewrite_unchanged_day_partitions(spark, tmp_path):
    days = [date(2024, 3, day) for day in (4, 5, 6)]
    schema = "key date, value bigint"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], max_changes=1, day=F.col("key")
    )
    files_by_step = []
    for step, changed_days in enumerate([days[:1], days[:2], days[1:], days[2:]]):
        table.upsert(
            make_df(spark, [(day, step) for day in changed_days], schema), step
        )
        files_by_step.append(set(table.read().inputFiles()))
    assert_rows_equal(table.read(), zip(days, [1, 2, 3]))
    assert [Path(file).parent.name for file in files_by_step[1] & files_by_step[3]] == [
        "day=2024-03-04"
    ]


def test_relation_merge_uses_skew_join_for_hot_key(spark, tmp_path):
    segment_col = (
        F.when(F.col("id") % 1000 > 0, "hot").otherwise("A").alias("nama_segmen")
    )
    table = RelationTable(spark, str(tmp_path))
    lines = make_file_lines(
        ["header", "7;A;Ruas B"], file_name="a.csv", issued_on=date(2024, 3, 4)
    )
    with configured(spark, SKEW_JOIN_CONFIG):
        table.store(
            spark.range(20_000).select(
                F.col("id").alias("nomor"),
                segment_col,
                F.lit("Ruas A").alias("nama_ruas"),
            )
        )
        table.merge(make_df(spark, lines, RELATION_LINES))
        merged_df = table.read()
        assert Counter(row[1:] for row in merged_df.collect()) == {
            ("hot", "Ruas A", "kept"): 19_980,
            ("A", "Ruas B", "replaced"): 1,
        }
    assert "skew=true" in get_physical_plan(merged_df)


@pytest.mark.parametrize(
    "plan",
    [
        "exceedance_daily_refresh",
        "readings_clean_store",
        "readings_upsert",
        "relation_upsert",
        "staged_readings_load",
        "volume_upsert",
    ],
)
def test_plan_is_idempotent(spark, awkward_dir, tmp_path, plan):
    catalog()[plan](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        catalog()[plan](spark, awkward_dir, str(tmp_path)), statement(plan), awkward_dir
    )


def test_incremental_report_resumes_without_earlier_readings(spark, tables, tmp_path):
    cutoff = date(2024, 3, 4)
    initial_weeks = IncrementalReport(spark, str(tmp_path)).catch_up(
        tables.readings, tables.relation, before=cutoff
    )
    assert initial_weeks == [date(2024, 2, 19), date(2024, 2, 26)]

    resumed_report = IncrementalReport(spark, str(tmp_path))
    assert resumed_report.loaded_weeks() == initial_weeks
    assert resumed_report.catch_up(
        filter_by_arrival_time(tables.readings, cutoff, None), tables.relation
    ) == [cutoff, date(2024, 3, 11)]
    assert resumed_report.catch_up(tables.readings, tables.relation) == []
    assert_matches_sql(
        resumed_report.read(),
        statement("exceedance_report_incremental"),
        tables.data_dir,
    )


def test_refresh_overwrites_only_partitions_with_late_readings(spark, tmp_path):
    relation_df = make_relation_df(spark, "A", "B")
    report = DailyReport(spark, str(tmp_path / "daily"))
    initial_rows = [
        make_reading("A", at("08:00")),
        make_reading("B", at("09:00")),
        make_reading("A", at("08:00", day=1)),
    ]
    report.refresh(make_readings_df(spark, initial_rows), relation_df)
    initial_files = list_data_files(tmp_path / "daily")

    late_rows = numbered(
        [make_reading("A", at("07:30"), received_at=at("12:00", day=2))], first_id=10
    )
    report.refresh(make_readings_df(spark, late_rows * 2), relation_df)
    report.refresh(make_readings_df(spark, []), relation_df)

    assert {
        file.parent.name for file in initial_files ^ list_data_files(tmp_path / "daily")
    } == {"reading_date=2024-03-04"}
    expected = [
        ("A", date(2024, 3, 4), "07:30", 30.0, 2, 1),
        ("B", date(2024, 3, 4), "09:00", 0.0, 1, 0),
        ("A", date(2024, 3, 5), "08:00", 0.0, 1, 0),
    ]
    assert_rows_equal(report.read(), expected)


def test_refresh_recovers_from_partial_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    def write_partially_then_fail(df, *args, **kwargs):
        write_partitioned(df.filter(F.col("nama_segment") == "B"), *args, **kwargs)
        raise InterruptedError

    relation_df = make_relation_df(spark, "A", "B")
    report = DailyReport(spark, str(tmp_path / "daily"))
    report.refresh(
        make_readings_df(spark, [make_reading("A", at("08:00"))]), relation_df
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "write_partitioned", write_partially_then_fail)
        report.refresh(
            make_readings_df(
                spark, [make_reading("B", at("09:00"), received_at=at("09:00", day=1))]
            ),
            relation_df,
        )
    assert report.read().count() == 1

    report.refresh(make_readings_df(spark, []), relation_df)
    assert_rows_equal(
        report.read().select("nama_segment", "waktu"), [("A", "08:00"), ("B", "09:00")]
    )


def test_older_uploads_do_not_overwrite_newer_ones(spark, tables, tmp_path):
    table = ReadingsTable(spark, str(tmp_path))
    table.store(tables.readings)
    is_newer = F.col("staged_id") > 75**3
    table.merge(tables.staged_readings.filter(is_newer))
    table.merge(tables.staged_readings.filter(~is_newer))
    assert_matches_sql(table.read(), statement("readings_upsert"), tables.data_dir)


def test_older_revisions_do_not_overwrite_newer_ones(spark, tables, tmp_path):
    table = RelationTable(spark, str(tmp_path))
    table.store(tables.relation)
    for file_names in (["b.csv"], ["a.csv", "c.csv"], ["e.csv"]):
        table.merge(tables.relation_lines.filter(F.col("file_name").isin(file_names)))
    assert_matches_sql(table.read(), statement("relation_upsert"), tables.data_dir)


def test_invalid_readings_are_quarantined_unmodified_with_reason(spark, tmp_path):
    rows = [
        make_reading("A", at("08:00"), speed=30.0),
        make_reading(
            " A", at("08:00"), speed=None, waktu_saat_ini="03/04/2024 080000 am"
        ),
        make_reading("  ", at("08:00"), waktu_saat_ini="soon"),
        make_reading(" B ", at("08:00"), waktu_saat_ini="soon"),
    ]
    result = loads.load_readings(make_readings_df(spark, rows), str(tmp_path))
    assert_rows_equal(
        result.loaded.select("reading_id", "kec_saat_ini", "versions"), [(2, None, 2)]
    )
    assert_rows_equal(
        result.quarantined.select("nama_segment", "reason"),
        [("  ", "no_segment"), (" B ", "bad_time")],
    )
    assert (tmp_path / "status=loaded" / "reading_date=2024-03-04").is_dir()


def test_schema_drift_fails_load_before_writing(tables, tmp_path):
    drifted_df = tables.readings.drop("kec_7").withColumn("kec_saat_ini", F.lit("fast"))
    with pytest.raises(
        SchemaError, match="kec_saat_ini is string, expected double; kec_7 is missing"
    ):
        loads.load_readings(drifted_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_every_upload_is_loaded_or_quarantined_with_raw_values(tables, tmp_path):
    uploads_by_id = {row[0]: row for row in collect_rows(tables.staged_readings)}
    result = loads.load_uploads(tables.staged_readings, str(tmp_path))
    loaded_ids = {
        staged_id for (staged_id,) in collect_rows(result.loaded.select("staged_id"))
    }

    assert 0 < len(loaded_ids) < len(uploads_by_id)
    assert dict(result.loaded.dtypes)["kec_12"] == "double"
    assert_rows_equal(
        result.quarantined.select("staged_id", "raw.*"),
        [uploads_by_id[staged_id] for staged_id in uploads_by_id.keys() - loaded_ids],
    )
