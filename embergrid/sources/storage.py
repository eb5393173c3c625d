"""Helpers for file listings and small metadata files, using the session's Hadoop FileSystem."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with the scheme and authority that Spark would resolve it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def completed_at(spark: SparkSession, folder: str) -> int | None:
    """Return the modification time of the folder's `_SUCCESS` marker in epoch milliseconds, or None if missing."""
    fs, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    outer, inner = sorted(f"{qualify_path(spark, path)}/" for path in (path_a, path_b))
    return inner.startswith(outer)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raise `FileExistsError` if the destination exists."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise FileExistsError(f"{new_path} was written by another run")


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under `parent`. It is deleted recursively on success and left in place on error."""
    path = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a JSON file. Raise `FileExistsError` if it already exists."""
    fs, target = _resolve_hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)


class Journal:
    """Stores a small amount of job state as numbered JSON files. The latest file holds the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        latest_path = last_glob_match(spark, f"{folder}/*.json")
        entry = (
            read_json(spark, latest_path) if latest_path else {"number": 0, "state": {}}
        )
        self.number: int = entry["number"]
        self.state: dict[str, Any] = entry["state"]

    def record(self, **state: Any) -> None:
        """Commit `state` as the current state. Fails if another run has committed since this journal was read."""
        next_number = self.number + 1
        create_json(
            self._spark,
            f"{self._folder}/{next_number:010d}.json",
            {"number": next_number, "state": state},
        )
        self.number, self.state = next_number, state
