"""Helpers for running on a cluster: shared scratch space, checkpointing and size-checked broadcasts."""

import json
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from embergrid.sources.storage import passing_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_ROWS = 1_000_000

_scratch_scopes: list[str] = []


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unconfigured only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="embergrid-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    root = _scratch_scopes[-1] if _scratch_scopes else shared_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On successful exit, delete the scratch folders that this process created within the block."""
    with passing_folder(spark, shared_root(spark)) as folder:
        _scratch_scopes.append(folder)
        try:
            yield
        finally:
            _scratch_scopes.remove(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = materialize(rows.observe(observation, *alias_columns(metrics)))
    return checkpointed, observation.get


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. Use for large datasets, for column pruning, or to refresh size estimates."""
    path = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(
    rows: DataFrame, size: int, limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Broadcast `rows` if its known `size` is at most `limit`; otherwise hint a sort-merge join."""
    return F.broadcast(rows) if size <= limit else rows.hint("merge")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, Any]) -> Iterator[None]:
    """Temporarily override the session configuration. Entries set to None are ignored."""
    original_conf = {
        name: spark.conf.get(name)
        for name, value in settings.items()
        if value is not None
    }
    try:
        for name in original_conf:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive `columns` and block predicate pushdown so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expression into each of its comparisons.
    It does not push one below a generator, so the values are routed through a single-row generator. This also
    splits the generated code, which helps because the JVM only JIT-compiles methods of up to 8000 bytes.
    """
    computed = rows.select(
        "*", *[column.alias(f"_parsed{name}") for name, column in columns.items()]
    )
    fields = ", ".join(f"_parsed{name} AS {name}" for name in columns)
    return computed.selectExpr("*", f"inline(array(struct({fields})))").drop(
        *[f"_parsed{name}" for name in columns]
    )


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def built_once(build: Callable[..., Any]) -> Callable[..., Any]:
    """Cache the columns returned by `build` per SparkContext, since each expression node requires JVM calls."""
    cached_build = lru_cache(maxsize=8)(lambda sc, *args: build(*args))
    return wraps(build)(
        lambda *args: cached_build(SparkSession.active().sparkContext, *args)
    )


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def literal_rows(rows: Sequence[Row], schema: StructType) -> Column:
    """Convert a small collection of rows to a literal array of structs."""
    return F.from_json(
        F.lit(json.dumps([row.asDict() for row in rows])), ArrayType(schema)
    )


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a `ValueError` listing the missing columns if any required column is absent."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(
            f"Required columns absent from {source_name}: {', '.join(missing)}"
        )
