"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place is not atomic, can't read the data it replaces, and leaves stale rows in partitions
that should have become empty. Instead, each write creates new data folders, followed by a small commit file that
lists the table's active folders::

    <table>/data/write=<id>/year=2020/month=3/*.parquet
    <table>/commits/0000000007.json

Readers use the latest commit, so an interrupted job leaves the table at its last committed version. This module
never deletes files. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skymart.sources.files import Folder
from skymart.workspace import checkpoint_and_measure

Partition = tuple[int, ...]

_Commit = dict[str, Any]
_EMPTY_COMMIT: _Commit = {"version": 0, "folders": [], "notes": {}}


class VersionedTable:
    """A Parquet table that supports replacing multiple partitions atomically.

    ``partition_by`` lists column names, or maps derived partition column names to expressions. Partition values
    must be non-null, low-cardinality integers, such as years or months. Readers can omit it.
    If each task already holds a single partition, disable ``rebalance`` to avoid a shuffle.

    Every write accepts ``notes`` as keyword arguments: small JSON metadata values that are committed with the
    data and let a job track its progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] | Mapping[str, Column] = (),
        rebalance: bool = True,
    ):
        self._spark = spark
        self._data = Folder(spark, f"{path}/data")
        self._commits = Folder(spark, f"{path}/commits")
        self._partition_columns = list(partition_by)
        self._derived = dict(partition_by) if isinstance(partition_by, Mapping) else {}
        self._rebalance = rebalance
        self._known_commit = _EMPTY_COMMIT

    def exists(self) -> bool:
        return self._last_commit() is not _EMPTY_COMMIT

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata, with the latest value for each key."""
        return dict(self._last_commit()["notes"])

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition(folder) for folder in self._last_commit()["folders"]}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that ``df`` would be written to."""
        return {
            tuple(row)
            for row in df.select(*self._partition_values()).distinct().collect()
        }

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes. They can be deleted while no job is using the table."""
        active_folders = set(self._last_commit()["folders"])
        depth = max((folder.count("/") for folder in active_folders), default=0)
        return [
            f"{self._data.path}/{name}"
            for name in self._folders_of("write=*", depth)
            if name not in active_folders
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits don't affect the result."""
        commit = self._last_commit()
        if commit is _EMPTY_COMMIT:
            raise FileNotFoundError(f"{self._commits.path} holds no finished write.")
        schema = StructType.fromJson(commit["schema"])
        paths = [
            f"{self._data.path}/{folder}"
            for folder in commit["folders"]
            if partitions is None or _parse_partition(folder) in partitions
        ]
        if not paths:
            return (
                self._spark.range(0)
                .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._data.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(_EMPTY_COMMIT, schema, [], {})

    def append(self, df: DataFrame, **notes: Any) -> None:
        self.replace(df, (), **notes)

    def overwrite(self, df: DataFrame, **notes: Any) -> None:
        self.replace(df, self.partitions(), **notes)

    def replace(
        self, df: DataFrame, partitions: Collection[Partition], **notes: Any
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``. Existing files in other partitions are unchanged."""
        previous_commit = self._last_commit()
        retained_folders = [
            folder
            for folder in previous_commit["folders"]
            if _parse_partition(folder) not in partitions
        ]
        self._commit(
            previous_commit, df.schema, retained_folders + self.stage(df), notes
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> set[Partition]:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)`` and return those partitions.

        If none of them exist yet, ``updates_df`` is written as is, so it must already be deduplicated.
        """
        updates_df, partition_rows = checkpoint_and_measure(
            updates_df, F.collect_set(F.struct(*self._partition_values()))
        )
        affected_partitions = {tuple(row) for row in partition_rows}
        merged_df = (
            merge_fn(self.read(affected_partitions), updates_df)
            if affected_partitions & self.partitions()
            else updates_df
        )
        self.replace(
            merged_df.select(*updates_df.columns), affected_partitions, **notes
        )
        return affected_partitions

    def stage(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new folders and return their names. They are not visible to readers until committed."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        df = df.withColumns(self._derived)
        if self._partition_columns and self._rebalance:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            df = df.hint("rebalance", *self._partition_columns)
        df.write.partitionBy(self._partition_columns).parquet(
            f"{self._data.path}/{write_dir}"
        )
        return self._folders_of(write_dir, len(self._partition_columns))

    def _commit(
        self,
        previous_commit: _Commit,
        schema: StructType,
        folders: list[str],
        notes: dict[str, Any],
    ) -> None:
        version = previous_commit["version"] + 1
        notes = previous_commit["notes"] | notes
        commit = {
            "version": version,
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": notes,
        }
        self._commits.create_text(_commit_file_name(version), json.dumps(commit))

    def _partition_values(self) -> list[Column]:
        return [
            self._derived.get(name, F.col(name)).alias(name)
            for name in self._partition_columns
        ]

    def _folders_of(self, write_pattern: str, depth: int) -> list[str]:
        return self._data.glob(write_pattern + "/*=*" * depth)

    def _last_commit(self) -> _Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids listing every commit."""
        version, step = self._known_commit["version"], 1
        while step:
            if self._commits.holds(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known_commit["version"]:
            self._known_commit = json.loads(
                self._commits.read_text(_commit_file_name(version))
            )
        return self._known_commit


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition(folder: str) -> Partition:
    return tuple(int(segment.partition("=")[2]) for segment in folder.split("/")[1:])
