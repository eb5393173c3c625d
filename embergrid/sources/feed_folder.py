"""List, read and stream downloaded hotspot files, and restore them from their archive.

Spark's file sources skip names that start with `_` or `.` and fail on some that contain a colon. Downloads can
have any name, so files are listed and opened through Arrow's file systems instead. The listing carries only file
metadata. Executors read the contents, using multiple splits for large files, and the text is parsed in the JVM.
"""

import io
import json
import logging
import math
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from embergrid.operators.feed_files import EXTENSIONS, get_header_fields, parse_files
from embergrid.runtime import broadcast_if_small, register_module_by_value
from embergrid.sources import storage

register_module_by_value(__name__)

log = logging.getLogger(__name__)

SPLIT_BYTES = 4 * 2**20

# Target input size per batch task, and the estimated cost of opening a file, both in bytes.
_TASK_BYTES = 64 * 2**20
_OPEN_COST_BYTES = 64 * 2**10

_LISTING_SCHEMA = "stored_name string, size bigint"
# Match Unicode whitespace, excluding the four ASCII separators that Python also treats as whitespace.
_BLANK_PATTERN = re.compile(r"[^\S\x1c-\x1f]*")
_SUFFIXES = tuple(f".{extension}" for extension in EXTENSIONS)


class FeedFolder:
    """Reader for .txt and .csv files directly under `path`. Files from an `archive` report their original names."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive: DataFrame | None = None,
        split_bytes: int = SPLIT_BYTES,
    ):
        self.path = path
        self._spark = spark
        self._archive = archive
        self._split_bytes = split_bytes
        self._uri = _arrow_uri(spark, path)

    @classmethod
    def restore(cls, archive: DataFrame, path: str) -> "FeedFolder":
        """Write each `hotspot_files` row to a file under `path` from the executors.

        Archived names may be duplicated or invalid, so each file is named by its ID and feed extension.
        """
        folder = cls(archive.sparkSession, path, archive)
        suffix = F.regexp_extract("file_name", rf"\.(?:{'|'.join(EXTENSIONS)})\z", 0)
        files = archive.select(
            F.concat("file_id", suffix).alias("name"),
            F.expr("binary(coalesce(content, ''))"),
        )
        files.mapInArrow(partial(_write_files, folder._uri), "files bigint").agg(
            F.sum("files")
        ).collect()
        return folder

    def names(self) -> list[str]:
        """Return the on-disk names of the feed files."""
        return list(_list_feed_files(self._uri))

    def read(self) -> DataFrame:
        """Return `file_name` and the raw feed fields for each data line. Raise if there are no feed files."""
        return parse_files(self._contents())

    def fields(self) -> list[str]:
        """Return the feed fields that appear in at least one file header."""
        return get_header_fields(self._contents())

    def watch(self, log_path: str, files_per_batch: int) -> DataFrame:
        """Stream the same rows as `read`, processing each file once, as first seen, and recording it in `log_path`.

        Files that are missing or lack read permission are skipped with a warning in the executor log.
        """
        self._spark.dataSource.register(_FileArrivalDataSource)
        options = {
            "folder": self._uri,
            "log": _arrow_uri(self._spark, log_path),
            "limit": files_per_batch,
        }
        listing = self._spark.readStream.load(
            format=_FileArrivalDataSource.name(), schema=_LISTING_SCHEMA, **options
        )
        return parse_files(
            self._open(
                listing, self._spark.sparkContext.defaultParallelism, lenient=True
            )
        )

    def _contents(self) -> DataFrame:
        sizes = _list_feed_files(self._uri)
        if not sizes:
            raise FileNotFoundError(f"No .txt or .csv file in {self.path}")
        listing = self._spark.createDataFrame(
            pa.table([list(sizes), list(sizes.values())], ["stored_name", "size"])
        )
        num_tasks = math.ceil(
            (sum(sizes.values()) + len(sizes) * _OPEN_COST_BYTES) / _TASK_BYTES
        )
        return self._open(
            listing,
            max(num_tasks, self._spark.sparkContext.defaultParallelism),
            lenient=False,
        )

    def _open(self, listing: DataFrame, num_tasks: int, lenient: bool) -> DataFrame:
        """Return the `file_name` and `content` of each split, with the file's header prepended to the content."""
        if self._archive is None:
            df = listing.withColumn("file_name", F.col("stored_name"))
        else:
            file_names = broadcast_if_small(
                self._archive.select("file_id", "file_name"), self._archive.count()
            )
            file_id = F.substring_index("stored_name", ".", 1).cast("bigint")
            df = listing.withColumn("file_id", file_id).join(file_names, "file_id")
        start = f"explode(sequence(0L, greatest(size - 1, 0), {self._split_bytes}L)) AS start"
        splits = df.selectExpr("file_name", "stored_name", "size", start).repartition(
            num_tasks, "stored_name", "start"
        )
        read_partition = partial(_read_splits, self._uri, self._split_bytes, lenient)
        contents = splits.mapInArrow(read_partition, "file_name string, content binary")
        return contents.selectExpr("file_name", "string(content) AS content")


class _FileArrivalDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "arriving_feed_files"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _FileArrivalStreamReader(
            self.options["folder"], self.options["log"], int(self.options["limit"])
        )


class _FileArrivalStreamReader(SimpleDataSourceStreamReader):
    """Stream reader that records new files in numbered, immutable log entries. Offsets are entry counts."""

    def __init__(self, folder_uri: str, log_uri: str, files_per_entry: int):
        self._folder_uri = folder_uri
        self._files_per_entry = files_per_entry
        self._system, self._log = FileSystem.from_uri(log_uri)
        self._seen: set[str] = set()
        self._entries_seen = 0

    def initialOffset(self) -> dict:
        return {"entries": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        offset = start["entries"]
        if not self._system.get_file_info(self._path(offset)).is_file:
            self._seen.update(
                name
                for name, _ in self.readBetweenOffsets(
                    {"entries": self._entries_seen}, start
                )
            )
            self._entries_seen = offset
            new_files = [
                file
                for file in _list_feed_files(self._folder_uri).items()
                if file[0] not in self._seen
            ]
            if not new_files:
                return iter([]), start
            self._system.create_dir(self._log)
            _write_atomically(
                self._system,
                self._path(offset),
                json.dumps(new_files[: self._files_per_entry]).encode(),
            )
        end = {"entries": offset + 1}
        return iter(list(self.readBetweenOffsets(start, end))), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        for offset in range(start["entries"], end["entries"]):
            with self._system.open_input_file(self._path(offset)) as entry:
                yield from map(tuple, json.loads(entry.read()))

    def _path(self, offset: int) -> str:
        return f"{self._log}/{offset:010d}.json"


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return quote(storage.qualify_path(spark, path), safe="/:@").replace(
        "s3a://", "s3://", 1
    )


def _list_feed_files(folder_uri: str) -> dict[str, int]:
    """Return a mapping of feed file name to size, ordered by modification time, oldest first."""
    fs, folder = FileSystem.from_uri(folder_uri)
    sizes = {}
    for file in sorted(
        fs.get_file_info(FileSelector(folder, True)),
        key=lambda file: file.mtime_ns or 0,
    ):
        try:
            if file.is_file and file.base_name.endswith(_SUFFIXES):
                sizes[file.base_name] = file.size
        except UnicodeDecodeError as error:
            log.warning(
                "The file %r in %s is passed over: its name is not text",
                error.object,
                folder,
            )
    return sizes


def _read_splits(
    folder_uri: str, split_bytes: int, lenient: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    buffer, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        try:
            with io.BufferedReader(
                fs.open_input_file(f"{folder}/{split['stored_name']}")
            ) as file:
                content = _read_split_with_header(
                    file,
                    split["start"],
                    min(split["start"] + split_bytes, split["size"]),
                )
        except (FileNotFoundError, PermissionError) as error:
            if not lenient:
                raise
            log.warning("The file %s is passed over: %s", split["file_name"], error)
            continue
        buffer.append({"file_name": split["file_name"], "content": content})
        if (buffered_bytes := buffered_bytes + len(content)) >= SPLIT_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _read_split_with_header(file: io.BufferedReader, start: int, end: int) -> bytes:
    """Read the header (the first non-blank line) and all later lines starting in the byte range [`start`, `end`)."""
    header = file.readline()
    while header and _BLANK_PATTERN.fullmatch(header.decode("utf-8-sig", "replace")):
        header = file.readline()
    if start > file.tell():
        file.seek(start - 1)
        file.readline()
    lines = file.read(max(end - file.tell(), 0))
    return (
        header
        + lines
        + (file.readline() if lines and not lines.endswith(b"\n") else b"")
    )


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    for batch in batches:
        for name, content in zip(*batch.columns):
            _write_atomically(fs, f"{folder}/{name}", content.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})


def _write_atomically(fs: FileSystem, path: str, content: bytes | pa.Buffer) -> None:
    """Write to a temporary file and rename it, so failed or duplicate attempts never leave `path` incomplete."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        file.write(content)
    fs.move(temp_path, path)
