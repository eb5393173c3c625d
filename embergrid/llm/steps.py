"""Helpers for materializing intermediate results in multi-pass jobs."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from embergrid.runtime import alias_columns, scratch_folder, session_settings

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A single text or bucket can skew a join, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def materialize(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` to shared storage and return the stored DataFrame with its row count (key `rows`) and `metrics`.

    The table survives executor loss, so upstream shuffle files are released immediately. A job then only needs
    enough local disk for its largest step, rather than for all steps combined. Aggregates are also materialized
    before being joined back to their source rows, because Spark cannot otherwise split a skewed key in that join.
    """
    observation = Observation()
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        stored = _store(
            rows.observe(observation, *alias_columns({"rows": F.count("*"), **metrics}))
        )
    return stored, observation.get


def write_result(rows: DataFrame, path: str) -> None:
    """Write a job's output as Parquet to the new directory `path`, with the same skew handling as `materialize`."""
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        rows.write.parquet(path)


def get_fixed_partition_count(rows: DataFrame) -> int:
    """Return a partition count for steps that are compute-heavy for their size and so must not be coalesced."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def filter_top_by_weight(rows: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Keep rows whose positive `weight` meets the lowest power-of-two threshold that yields at most `limit` rows."""
    magnitude = F.floor(F.log2(weight))
    cumulative_count, min_exponent = 0, None
    for exponent, count in sorted(
        rows.filter(weight > 0).groupBy(magnitude).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + count) <= limit:
            min_exponent = exponent
    return rows.filter(magnitude >= min_exponent)


def _store(rows: DataFrame) -> DataFrame:
    path = scratch_folder(rows.sparkSession, "table")
    # These tables are mostly hashes, which do not benefit from dictionary encoding.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
