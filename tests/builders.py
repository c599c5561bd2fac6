"""Builders for small test inputs: rows, DataFrames and folders of Parquet tables."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from speedspan.functions.traffic import WEEK_SPEED_COLUMNS, WEEK_TIME_COLUMNS
from speedspan.sources import schemas

NAN = float("nan")
MONDAY = datetime(2024, 3, 4)

TABLE_SCHEMAS = {
    "speed_readings": schemas.SPEED_READINGS,
    "staged_readings": schemas.STAGED_READINGS,
    "segment_sections": schemas.SEGMENT_SECTIONS,
    "volume_counts": schemas.VOLUME_COUNTS,
    "polling_schedule": schemas.POLLING_SCHEDULE,
    "relation_lines": schemas.RELATION_LINES,
    "volume_lines": schemas.VOLUME_LINES,
    "report_lines": schemas.REPORT_LINES,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time_of_day: str, day: int = 0) -> datetime:
    """Return the datetime for a 24-hour ``time_of_day``, ``day`` days after :data:`MONDAY`."""
    return datetime.fromisoformat(f"{MONDAY.date()} {time_of_day}") + timedelta(
        days=day
    )


def clock_text(time: datetime) -> str:
    am_pm = "PM" if time.hour >= 12 else "AM"
    return (
        f"{time.month}/{time.day}/{time.year} {time.hour % 12 or 12}{time:%M%S} {am_pm}"
    )


def make_reading(
    segment: str | None,
    time: datetime,
    percent: float | None = 60.0,
    speed: float | None = 30.0,
    weeks: Sequence[float | None] = (80.0,) * 12,
    **overrides: object,
) -> dict:
    """Build a reading that, by default, exceeds the threshold and arrives on time."""
    return {
        "nama_segment": segment,
        "kec_saat_ini": speed,
        "waktu_saat_ini": clock_text(time),
        **{
            name: clock_text(time - timedelta(weeks=week))
            for week, name in enumerate(WEEK_TIME_COLUMNS, 1)
        },
        **dict(zip(WEEK_SPEED_COLUMNS, weeks)),
        "rata2_prosen_kec": percent,
        "received_at": time,
        **overrides,
    }


def numbered(readings: Iterable[dict], first_id: int = 1) -> list[dict]:
    """Assign a position-based ``reading_id`` to each reading that does not have one."""
    return [
        {"reading_id": reading_id, **row}
        for reading_id, row in enumerate(readings, first_id)
    ]


def make_file_lines(texts: Iterable[str], **file_metadata: object) -> list[dict]:
    return [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: schemas.Schema
) -> pa.Table:
    named_rows = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        named_rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping | Sequence],
    schema: schemas.Schema | str,
) -> DataFrame:
    if isinstance(schema, str):
        schema = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def make_readings_df(spark: SparkSession, readings: Iterable[dict]) -> DataFrame:
    return make_df(spark, numbered(readings), schemas.SPEED_READINGS)


def make_relation_df(spark: SparkSession, *segments: str) -> DataFrame:
    """Build a relation with a single section containing ``segments`` in order."""
    return make_df(
        spark,
        [(nomor, name, "Ruas A") for nomor, name in enumerate(segments, 1)],
        schemas.SEGMENT_SECTIONS,
    )


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping | Sequence]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
