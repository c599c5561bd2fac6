"""Load raw input into typed tables. Invalid records are quarantined, never dropped.

Each load writes two tables to its output directory, ``status=loaded`` and ``status=quarantined``.
A rerun overwrites both.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speedspan.operators import cleaning
from speedspan.operators.volumes import parse_volume_lines
from speedspan.sinks.folders import write_partitioned, write_table
from speedspan.sources import schemas
from speedspan.sources.delimited import read_lines


class LoadResult(NamedTuple):
    """The loaded and quarantined tables written by a load."""

    loaded: DataFrame
    quarantined: DataFrame

    def all_rows(self) -> DataFrame:
        return self.loaded.unionByName(self.quarantined, allowMissingColumns=True)


def load_readings(readings: DataFrame, output_dir: str) -> LoadResult:
    """Write one cleaned reading per segment and timestamp, partitioned by ``reading_date``."""
    schemas.require_schema(readings, schemas.SPEED_READINGS)
    clean_df = cleaning.clean_readings(readings).withColumn(
        "reading_date", F.to_date("reading_time")
    )
    return LoadResult(
        write_partitioned(clean_df, f"{output_dir}/status=loaded", "reading_date"),
        write_table(
            cleaning.find_invalid_readings(readings), f"{output_dir}/status=quarantined"
        ),
    )


def load_uploads(staged_df: DataFrame, output_dir: str) -> LoadResult:
    """Validate uploads and write them with typed columns. Quarantined rows also keep their raw text."""
    validated_df = cleaning.validate_uploads(
        schemas.require_schema(staged_df, schemas.STAGED_READINGS)
    )
    return _write_valid_and_rejected(
        validated_df, output_dir, failed=F.col("verdict") != "ok", evidence="raw"
    )


def load_volume_files(
    spark: SparkSession, source_path: str, output_dir: str
) -> LoadResult:
    """Load semicolon-delimited vehicle count files directly from the source path."""
    return load_volume_lines(read_lines(spark, source_path), output_dir)


def load_volume_lines(lines_df: DataFrame, output_dir: str) -> LoadResult:
    """Write valid volume file lines as counts. Quarantined lines keep their raw text and rejection reason."""
    return _write_valid_and_rejected(
        parse_volume_lines(lines_df),
        output_dir,
        failed=F.isnotnull("problem"),
        evidence="line_text",
    )


def _write_valid_and_rejected(
    df: DataFrame, output_dir: str, failed: Column, evidence: str
) -> LoadResult:
    """Write both tables in a single pass, so that every input row ends up in exactly one of them."""
    status = F.when(failed, "quarantined").otherwise("loaded")
    tagged_df = df.withColumns(
        {"status": status, evidence: F.when(failed, F.col(evidence))}
    )
    written_df = write_table(tagged_df, output_dir, split_by="status")
    return LoadResult(
        written_df.filter(F.col("status") == "loaded").drop("status", evidence),
        written_df.filter(F.col("status") == "quarantined").drop("status"),
    )
