"""SparkSession setup for running the jobs standalone. The library also works with any existing session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoint files once their DataFrame is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimise skewed joins even if that adds a shuffle for a downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_DEFAULT_CONFIG_LOCK = threading.Lock()


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured with :data:`DEFAULT_CONFIG`, overridden by ``options``."""
    return (
        SparkSession.builder.appName("speedspan")
        .config(map={**DEFAULT_CONFIG, **(options or {})})
        .getOrCreate()
    )


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    with _DEFAULT_CONFIG_LOCK:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
