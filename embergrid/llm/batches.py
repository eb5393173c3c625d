"""Utilities for processing text in size-bounded Arrow batches within Spark tasks."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are several times larger than the input text, so batches are sliced to roughly this size.
SLICE_BYTES = 2**21

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Number of distinct keys a task pre-aggregates before flushing its partial counts.
_TALLY_KEYS = 2**20


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def slice_bounds(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of roughly `SLICE_BYTES`. An oversized value is never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(prefix_sums(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_slices(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, slicing each batch by the byte size of its `text` column."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(
            batch[row_slice]
            for batch in batches
            for row_slice in slice_bounds(batch["text"])
        )
        _release_memory()

    _limit_arrow_batch_size(rows)
    return rows.mapInArrow(transform_batches, schema)


def with_arrow_columns(
    rows: DataFrame,
    source: Column,
    result_ddl: str,
    compute: Callable[[Iterator[pa.Array]], Iterable[Iterable]],
) -> DataFrame:
    """Add or replace the columns in `result_ddl` with the values `compute` yields for each slice of `source`.

    Only `source` is serialized to Python. `compute` is called once per task, so it may keep state between slices.
    """
    schema = StructType.fromDDL(result_ddl)
    fields = list(to_arrow_schema(schema))

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(
            batch[row_slice] for batch in batches for row_slice in slice_bounds(batch)
        ):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        _release_memory()

    _limit_arrow_batch_size(rows)
    # Mark the UDF nondeterministic so the optimizer does not inline and re-evaluate it in every filter on its output.
    compute_udf = F.arrow_udf(compute_structs, schema).asNondeterministic()
    temp_col = f"results_{uuid.uuid4().hex}"
    result_df = rows.withColumn(temp_col, compute_udf(source)).drop(*schema.names)
    return result_df.select("*", f"{temp_col}.*").drop(temp_col)


def count_keys_per_partition(
    rows: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return partial counts `n` for each 64-bit `key` from `extract_keys`. The caller must sum them by key."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(keys, kind="stable")
        unique_keys, starts = np.unique(keys[order], return_index=True)
        return unique_keys, segment_sums(counts[order], np.append(starts, len(keys)))

    def count_keys(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slices:
            buffer.append(np.unique(extract_keys(batch), return_counts=True))
            if sum(len(keys) for keys, _ in buffer) > 2 * _TALLY_KEYS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0][0]) > _TALLY_KEYS:
                    yield pa.record_batch(list(buffer.pop()), ["key", "n"])
        if buffer:
            yield pa.record_batch(list(merge_counts(buffer)), ["key", "n"])

    return map_slices(rows, count_keys, "key bigint, n bigint")


def _limit_arrow_batch_size(rows: DataFrame) -> None:
    """Lower the Arrow batch size unless already configured. The 64 MB default is buffered several times per task."""
    if rows.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def _release_memory() -> None:
    """Release unused Arrow memory, which Python workers would otherwise retain when reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of integer `values` with a leading zero."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=totals[1:])
    return totals


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer `values` within each segment defined by consecutive `bounds`."""
    return np.diff(prefix_sums(values)[bounds])


def places(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `sorted_values`, or `len(sorted_values)` if it is not found."""
    indices = np.searchsorted(sorted_values, targets)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != targets] = len(
            sorted_values
        )
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_python_list(values: pa.Array) -> list:
    """Convert an Arrow array to a Python list. Several times faster than `to_pylist` for strings."""
    return values.to_numpy(zero_copy_only=False).tolist()


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    The words of text `i` are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`, so word-level features are computed
    once per distinct word rather than once per occurrence.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            prefix_sums(is_word)[parts.offsets.to_numpy()],
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def only(self, mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by a boolean mask."""
        return self._replace(
            ids=self.ids[np.repeat(mask, self.counts())],
            bounds=prefix_sums(self.counts()[mask]),
        )

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum a word-level feature over each text, given one value per vocabulary entry."""
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.ids], self.bounds
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each vocabulary entry, deterministic across tasks."""
        encoded = to_python_list(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def last_bytes(self) -> np.ndarray:
        """Return the last byte of each vocabulary entry."""
        _, offsets, data = self.vocabulary.cast(pa.large_binary()).buffers()
        ends = np.frombuffer(offsets, np.int64)[1 : len(self.vocabulary) + 1]
        return np.insert(np.frombuffer(data, np.uint8), 0, 0)[ends]

    def windows(
        self, size: int, vocab_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start position of every n-gram of `size` words, given the vocabulary hashes.

        A shorter text produces a single n-gram of all its words, and a text with no words produces none.
        """
        positions = np.arange(len(self.ids))
        counts = self.counts()
        padded_positions = positions + self.owners() * (size - 1)
        padded_hashes = np.zeros(
            len(self.ids) + len(self.bounds) * (size - 1), np.uint64
        )
        padded_hashes[padded_positions] = vocab_hashes[self.ids]
        ngram_hashes = np.zeros(len(padded_hashes) - (size - 1), np.uint64)
        for offset in range(size):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes += padded_hashes[offset : offset + len(ngram_hashes)]
        starts = np.flatnonzero(
            positions
            <= np.repeat(self.bounds[:-1] + np.maximum(counts - size, 0), counts)
        )
        return mix64(ngram_hashes[padded_positions[starts]]), starts
