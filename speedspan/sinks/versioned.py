"""Versioned Parquet tables updated in steps numbered from 0, such as batch loads or micro-batches.

Each step writes its rows to a new directory, then a small commit file listing all active directories.
Readers only see committed steps, so a job that fails midway leaves the table unchanged, and a step
replayed after a restart is detected by its number. Files are never overwritten or deleted.
Concurrent writers are not supported.
"""

import bisect
import json
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speedspan.sinks.filesystem import FileSystem
from speedspan.workspace import persisted


class VersionedTable:
    """A table pinned to the latest commit at open time, or to the last commit made by this instance."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileSystem(spark, path)
        self.next_step = self._count_steps()
        self._latest = (
            json.loads(self._files.read_text(self._commit_file(self.next_step - 1)))
            if self.started
            else {}
        )

    @property
    def started(self) -> bool:
        return self.next_step > 0

    @property
    def note(self) -> Any:
        """Metadata stored with the latest commit for use by the next step."""
        return self._latest.get("note")

    def is_done(self, step: int) -> bool:
        return step < self.next_step

    def _count_steps(self) -> int:
        """Count commits by exponential search. Step numbers are contiguous, so no directory listing is needed."""

        def is_missing(step: int) -> bool:
            return not self._files.exists(self._commit_file(step))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _write(self, df: DataFrame, step: int, partition_by: str | None = None) -> str:
        if step != self.next_step:
            raise ValueError(
                f"step {step} does not follow the {self.next_step} steps of {self.path}"
            )
        folder = f"step-{step}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        return folder

    def _write_parts(
        self, df: DataFrame, step: int, partition_by: str
    ) -> dict[str, str]:
        """Write partitioned data and return a mapping from partition value (as a string) to directory."""
        folder = self._write(df, step, partition_by)
        prefix = f"{partition_by}="
        partition_dirs = (
            name
            for name in self._files.names(f"{self.path}/{folder}")
            if name.startswith(prefix)
        )
        return {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_dirs
        }

    def _commit(self, step: int, **manifest: Any) -> None:
        self._files.write_text(self._commit_file(step), json.dumps(manifest))
        self.next_step = step + 1
        self._latest = manifest

    def _commit_file(self, step: int) -> str:
        return f"{self.path}/_commits/{step}"

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _folders_outside(self, active_folders: Iterable[str]) -> list[str]:
        referenced = {folder.partition("/")[0] for folder in active_folders}
        step_folders = (
            name for name in self._files.names(self.path) if name.startswith("step-")
        )
        return [
            f"{self.path}/{folder}"
            for folder in step_folders
            if folder not in referenced
        ]


class UpsertTable(VersionedTable):
    """A merge-on-read table whose upserts write only the changed rows.

    The table consists of a snapshot and the deltas written since. After ``max_changes`` deltas, the
    next upsert compacts them into the snapshot to keep reads cheap. If ``day`` is given (a non-null date
    derived from the keys), the snapshot is partitioned by it and only affected partitions are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
        day: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_changes = max_changes
        self.day = day

    def read(self) -> DataFrame:
        return self._overlay(list(self._snapshot.values()), self._stored_changes())

    def replace(self, df: DataFrame, step: int, note: Any = None) -> None:
        self._commit(
            step, snapshot=self._write_snapshot(df, step), changes=[], note=note
        )

    def upsert(self, df: DataFrame, step: int, note: Any = None) -> None:
        """Upsert ``df``, replacing all stored rows with a matching key. ``df`` must have one row per key."""
        if not self.started and self.day is None:
            self.replace(df, step, note)
        elif len(self._changes) < self.max_changes:
            self._commit(
                step,
                snapshot=self._snapshot,
                changes=[*self._changes, self._write(df, step)],
                note=note,
            )
        else:
            # Persist because compaction reads the input several times and a micro-batch must be computed only once.
            with persisted(df):
                deltas = [*self._stored_changes(), df]
                compacted = self._write_snapshot(
                    self._overlay(self._touched_by(deltas), deltas), step
                )
            self._commit(
                step, snapshot=self._snapshot | compacted, changes=[], note=note
            )

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted step directories, which are safe to delete while no job is writing."""
        return self._folders_outside([*self._snapshot.values(), *self._changes])

    @property
    def _snapshot(self) -> dict[str, str]:
        """Snapshot directories by day, or a single entry if the table is unpartitioned."""
        return self._latest.get("snapshot", {})

    @property
    def _changes(self) -> list[str]:
        """Delta directories, oldest first."""
        return self._latest.get("changes", [])

    def _write_snapshot(self, df: DataFrame, step: int) -> dict[str, str]:
        if self.day is None:
            return {"all": self._write(df, step)}
        return self._write_parts(
            df.withColumn("day", self.day).hint("rebalance", "day"), step, "day"
        )

    def _stored_changes(self) -> list[DataFrame]:
        return [self._read([folder]) for folder in self._changes]

    def _touched_by(self, deltas: Sequence[DataFrame]) -> list[str]:
        if self.day is None:
            return list(self._snapshot.values())
        affected_days = (
            reduce(DataFrame.unionByName, deltas)
            .select(self.day.cast("string"))
            .distinct()
            .collect()
        )
        return [
            self._snapshot[day] for (day,) in affected_days if day in self._snapshot
        ]

    def _overlay(
        self, snapshot_folders: Sequence[str], deltas: Sequence[DataFrame]
    ) -> DataFrame:
        snapshot_df = self._read(snapshot_folders)
        if not deltas:
            return snapshot_df
        latest_df = self._newest(deltas)
        if not snapshot_folders:
            return latest_df.select(*snapshot_df.columns)
        return (
            snapshot_df.join(latest_df, self.keys, "left_anti")
            .unionByName(latest_df)
            .select(*snapshot_df.columns)
        )

    def _newest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        numbered_deltas = (
            df.withColumn("change_no", F.lit(index)) for index, df in enumerate(deltas)
        )
        return (
            reduce(DataFrame.unionByName, numbered_deltas)
            .withColumn(
                "newest_no", F.max("change_no").over(Window.partitionBy(*self.keys))
            )
            .filter(F.col("change_no") == F.col("newest_no"))
            .drop("change_no", "newest_no")
        )


class LedgerTable(VersionedTable):
    """A table that appends finalized (``settled``) rows and carries pending rows over to the next step.

    Finalized data uses tiered compaction: every ``fan_in`` directories in a tier are merged into one in
    the next tier. Directory count and write amplification grow only logarithmically with the step count.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fan_in: int = 16):
        super().__init__(spark, path, schema)
        self.fan_in = fan_in

    def carried(self) -> DataFrame:
        return self._read(self._latest.get("carried", []))

    def read(self) -> DataFrame:
        return self._read(self._folders)

    def advance(self, df: DataFrame, step: int, note: Any) -> None:
        """Commit ``df``, which needs a boolean ``settled`` column, with ``note`` as metadata for the next step."""
        partitions = self._write_parts(df, step, "settled")
        incoming, pending = (
            [partitions[settled]] if settled in partitions else []
            for settled in ("true", "false")
        )
        tiers = []
        for tier in [*self._latest.get("tiers", []), []]:
            tier, incoming = tier + incoming, []
            if len(tier) >= self.fan_in:
                tier, incoming = [], [
                    self._write(self._read(tier).hint("rebalance"), step)
                ]
            tiers.append(tier)
        self._commit(
            step, tiers=tiers if tiers[-1] else tiers[:-1], carried=pending, note=note
        )

    def unused_folders(self) -> list[str]:
        """List compacted and uncommitted step directories, which are safe to delete while no job is writing."""
        return self._folders_outside(self._folders)

    @property
    def _folders(self) -> list[str]:
        return [
            folder for tier in self._latest.get("tiers", []) for folder in tier
        ] + self._latest.get("carried", [])
