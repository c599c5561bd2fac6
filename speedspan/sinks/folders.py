"""Writers for folders of part files. Each overwrites previous output and returns a DataFrame that reads it back."""

import re

from pyspark.sql import DataFrame, SparkSession

from speedspan.sinks.filesystem import FileSystem

PREVIEW_ROWS = 20
JSON_OPTIONS = {"ignoreNullFields": "false"}

# Entries that Spark creates in an output folder: part files, partitions, markers, checksums and temporary files.
_OUTPUT_ENTRY_PATTERN = re.compile(r"part-.*|\w+=.*|[_.].*")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but previous Spark output, to avoid overwriting a mistyped path."""
    for name in FileSystem(spark, path).names(path):
        if not _OUTPUT_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"will not replace {path}: {name} is not earlier output"
            )


def write_table(
    df: DataFrame,
    path: str,
    split_by: str | None = None,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write a Parquet table using the DataFrame's existing partitioning, without a shuffle."""
    require_replaceable(df.sparkSession, path)
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, split_by: str, keep_other_partitions: bool = False
) -> DataFrame:
    """Write a table with many partitions, such as one per date.

    The rebalance hint coalesces a small partition into one file and splits a large one across tasks.
    """
    return write_table(
        df.hint("rebalance", split_by), path, split_by, keep_other_partitions
    )


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row, preserving column order and null fields."""
    require_replaceable(df.sparkSession, path)
    df.write.options(**JSON_OPTIONS).json(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).json(path)


def preview(title: str, df: DataFrame) -> None:
    """Print the first rows under a title."""
    print(title)
    df.show(PREVIEW_ROWS, truncate=120)
