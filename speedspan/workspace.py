"""Storage for intermediate results that tolerates executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from speedspan.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_dir().name


def new_folder_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/speedspan-{uuid.uuid4().hex}"


def resolve_job_folder(spark: SparkSession, work_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``work_dir`` if given, otherwise under a new folder."""
    return f"{work_dir or new_folder_path(spark)}/{name}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder, so downstream reads benefit from column pruning."""
    spark = rows.sparkSession
    path = new_folder_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created on first use and removed at process exit."""
    return tempfile.TemporaryDirectory(prefix="speedspan-", ignore_cleanup_errors=True)
