"""A versioned Parquet table with incremental loads and atomic commits.

Overwriting partitions in place loses data if the job fails between deleting the old files and moving in the
new ones. Instead, each load writes its affected partitions to a new version, then commits a small manifest
mapping each partition to its versions. Until that commit, readers see the previous snapshot.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from embergrid.runtime import BROADCAST_ROWS
from embergrid.sources import storage
from embergrid.sources.tables import empty

# Compact a partition once appends have fragmented it across this many versions.
MOST_VERSIONS = 32


class StoredTable:
    """A single-writer table at `path`, partitioned by a date or integer column.

    Loads may have sequential IDs starting at 0. A load with an ID is applied exactly once, even if replayed, and
    is rejected if it skips an ID. With `rebalance`, a shuffle before each write produces one file per small
    partition and splits large partitions across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split_by: str,
        rebalance: bool = True,
    ):
        self.path = path.rstrip("/")
        self._spark = spark
        self._empty = empty(spark, schema)
        self.columns = self._empty.columns
        self._split_by = split_by
        self._rebalance = rebalance
        self._journal = storage.Journal(spark, f"{self.path}/_versions")

    @property
    def loads(self) -> int:
        """The number of loads committed with an ID, which is also the next load ID."""
        return self._journal.state.get("loads", 0)

    def partitions(self, min_versions: int = 1) -> list[str]:
        """Return the partitions that span at least `min_versions` versions."""
        return sorted(
            value
            for value, versions in self._versions.items()
            if len(versions) >= min_versions
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = self.folders(partitions)
        if not folders:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).selectExpr(self.columns)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the partition folders in the current snapshot, optionally limited to `partitions`."""
        selected = (
            self._versions.keys()
            if partitions is None
            else self._versions.keys() & set(partitions)
        )
        return [
            f"{self.path}/version={version}/{self._split_by}={value}"
            for value in sorted(selected)
            for version in self._versions[value]
        ]

    def superseded(self) -> list[str]:
        """Return superseded and orphaned folders, which can be expired once readers of older snapshots finish."""

        def is_at_or_before_current_version(folder: str) -> bool:
            return (
                int(folder.rpartition("/version=")[2].partition("-")[0])
                <= self._journal.number
            )

        in_use = {
            storage.qualify_path(self._spark, folder) for folder in self.folders()
        }
        all_folders = storage.glob_paths(
            self._spark, f"{self.path}/version=*/{self._split_by}=*"
        )
        return [
            folder
            for folder in all_folders
            if folder not in in_use and is_at_or_before_current_version(folder)
        ]

    def last_written(self) -> list[str]:
        """Return the partitions written by the latest load."""
        return [
            value
            for value, versions in self._versions.items()
            if self._journal.state["latest"] in versions
        ]

    def is_applied(self, load_id: int | None) -> bool:
        """Return whether `load_id` is already committed. Raise `ValueError` if it skips an ID."""
        if load_id is not None and load_id > self.loads:
            raise ValueError(
                f"{self.path} expects load {self.loads} next, not load {load_id}"
            )
        return load_id is not None and load_id < self.loads

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load_id: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying `combine` to the union of their stored rows and `changes`."""
        if not self.is_applied(load_id):
            with self._touched_by(changes) as (incoming, partitions):
                self.replace(
                    partitions,
                    combine(self.read(partitions).unionByName(incoming, True)),
                    load_id,
                )

    def add_new(
        self, rows: DataFrame, key: list[str], load_id: int | None = None
    ) -> None:
        """Append the rows whose `key` does not already exist in their partition."""

        def filter_new_rows(incoming: DataFrame, partitions: list[str]) -> DataFrame:
            existing_keys = self.read(partitions).select(key)
            if incoming.count() <= BROADCAST_ROWS:
                # Stored keys are unique, so matches cannot outnumber incoming rows. Broadcast both to avoid a shuffle.
                existing_keys = F.broadcast(
                    existing_keys.join(
                        F.broadcast(incoming.select(key)), key, "left_semi"
                    )
                )
            return incoming.join(existing_keys, key, "left_anti")

        self.append(rows, filter_new_rows, load_id)

    def append(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, list[str]], DataFrame],
        load_id: int | None = None,
    ) -> None:
        """Append the result of calling `transform` on `rows` and their partitions, compacting fragmented partitions."""
        if not self.is_applied(load_id):
            with self._touched_by(rows) as (incoming, partitions):
                fragmented = self.partitions(MOST_VERSIONS)
                self.replace(
                    fragmented,
                    self.read(fragmented).unionByName(
                        transform(incoming, partitions), True
                    ),
                    load_id,
                )

    def gather(
        self, combine: Callable[[DataFrame], DataFrame], min_versions: int | None = None
    ) -> None:
        """Compact partitions with at least `min_versions` versions (default `MOST_VERSIONS`) using `combine`."""
        if fragmented := self.partitions(min_versions or MOST_VERSIONS):
            self.replace(fragmented, combine(self.read(fragmented)))

    def replace(
        self, partitions: Iterable[str], rows: DataFrame, load_id: int | None = None
    ) -> None:
        """Drop the given partitions and add `rows` in one atomic commit."""
        if self.is_applied(load_id):
            return
        # Each attempt writes to its own folder, so a failed or stale writer cannot modify files in use.
        version = f"{self._journal.number + 1}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        typed = self._empty.unionByName(rows.selectExpr(self.columns))
        balanced = typed.hint("rebalance", self._split_by) if self._rebalance else typed
        writer = balanced.observe(
            observation, self._partition_values()
        ).write.partitionBy(self._split_by)
        writer.parquet(f"{self.path}/version={version}")
        versions = {
            value: self._versions[value]
            for value in self._versions.keys() - set(partitions)
        }
        for value in observation.get["partitions"]:
            versions[value] = [*versions.get(value, []), version]
        self._journal.record(
            versions=versions, latest=version, loads=self.loads + (load_id is not None)
        )

    @property
    def _versions(self) -> dict[str, list[str]]:
        return self._journal.state.get("versions", {})

    @contextmanager
    def _touched_by(self, rows: DataFrame) -> Iterator[tuple[DataFrame, list[str]]]:
        """Yield `rows`, cached for the duration of the block, and their distinct partition values."""
        rows.persist()
        try:
            yield rows, rows.agg(self._partition_values()).collect()[0][0]
        finally:
            rows.unpersist()

    def _partition_values(self) -> Column:
        return F.collect_set(self._split_by).cast("array<string>").alias("partitions")
