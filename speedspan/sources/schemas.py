"""Input table schemas, declared as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from speedspan.functions.traffic import WEEK_SPEED_COLUMNS, WEEK_TIME_COLUMNS

Schema = Mapping[str, str]

# Columns provided by the upstream detector system.
MEASUREMENT: Schema = {
    "nama_segment": "string",
    "kec_saat_ini": "double",
    "waktu_saat_ini": "string",
    **dict.fromkeys(WEEK_TIME_COLUMNS, "string"),
    **dict.fromkeys(WEEK_SPEED_COLUMNS, "double"),
    "rata2_prosen_kec": "double",
}
NUMERIC_COLUMNS = tuple(
    name for name, data_type in MEASUREMENT.items() if data_type == "double"
)

SPEED_READINGS: Schema = {
    "reading_id": "bigint",
    **MEASUREMENT,
    "received_at": "timestamp_ntz",
}
STAGED_READINGS: Schema = {
    "staged_id": "bigint",
    **dict.fromkeys(MEASUREMENT, "string"),
}
SEGMENT_SECTIONS: Schema = {
    "nomor": "bigint",
    "nama_segmen": "string",
    "nama_ruas": "string",
}
VOLUME_COUNTS: Schema = {
    "nama_segmen": "string",
    "hour_start": "timestamp_ntz",
    "vehicle_class": "string",
    "vehicles": "int",
}
POLLING_SCHEDULE: Schema = {
    "nama_ruas": "string",
    "starts_at": "timestamp_ntz",
    "ends_at": "timestamp_ntz",
    "entry_kind": "string",
}

_LINE_SCHEMA: Schema = {"line_no": "bigint", "line_text": "string"}
RELATION_LINES: Schema = {"file_name": "string", "issued_on": "date", **_LINE_SCHEMA}
VOLUME_LINES: Schema = {"file_name": "string", **_LINE_SCHEMA}
REPORT_LINES: Schema = {"folder": "string", "file_name": "string", **_LINE_SCHEMA}


class SchemaError(ValueError):
    """Raised when a source column is missing or has an unexpected type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Return ``df`` if it has every declared column and type, or raise ``SchemaError`` listing all mismatches."""
    actual_types = dict(df.dtypes)
    mismatches = [
        (
            f"{name} is {actual_types[name]}, expected {expected}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected in schema.items()
        if actual_types.get(name) != expected
    ]
    if mismatches:
        raise SchemaError("unexpected source schema: " + "; ".join(mismatches))
    return df
