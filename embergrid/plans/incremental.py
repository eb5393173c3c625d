"""Persistent tables updated incrementally from batch or streaming loads.

Each load writes only to the date partitions it affects. The stored table is the only state, so rows can
arrive arbitrarily late and no state accumulates in memory.
"""

import math
from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators import forecasts
from embergrid.operators.cleaning import DETECTION_KEY, clean_hotspots
from embergrid.operators.features import combine_daily_features, daily_features
from embergrid.operators.grid import NATIONAL_GRID
from embergrid.runtime import materialize_with_metrics
from embergrid.sources.arrivals import (
    NUM_LOADS,
    filter_arrival_range,
    compute_load_boundaries,
)
from embergrid.sources.ledger import Ledger
from embergrid.sources.stored_table import StoredTable


class IncrementalTable(ABC):
    """Base class for a stored table that is updated by incremental loads of raw rows."""

    SCHEMA: str
    SPLIT_BY = "date"

    # SQL expressions for a raw row's source batch ID and its arrival order.
    SERIAL = "pull_id"
    ARRIVAL = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', landed_at)"
    # True if applying a row is not idempotent, so a replayed row would be double-counted.
    COUNTS_REPEATS = True
    LOAD_ROWS = 2_000_000_000

    def __init__(self, spark: SparkSession, path: str):
        self.stored = StoredTable(spark, path, self.SCHEMA, self.SPLIT_BY)
        self._ledger = Ledger(
            spark,
            f"{self.stored.path}/_ledger",
            self.SERIAL,
            self.ARRIVAL,
            self.COUNTS_REPEATS,
        )

    @abstractmethod
    def apply(self, raw: DataFrame, load_id: int | None = None) -> None:
        """Apply one load. Replays are idempotent if loads are numbered sequentially from 0."""

    def catch_up(self, raw: DataFrame, loads: int = NUM_LOADS) -> DataFrame:
        """Apply all unprocessed rows of `raw` in arrival order and return the updated table.

        Rows are split into `loads` batches, or more if needed to limit each to about `LOAD_ROWS`. Rows may arrive
        at any time with any timestamp and source batch ID. An interrupted run resumes on the next call.
        """
        pending = self._ledger.pending(raw, self.stored.loads)
        pending, metrics = materialize_with_metrics(pending, rows=F.sum("row_count"))
        loads = max(loads, math.ceil((metrics["rows"] or 0) / self.LOAD_ROWS))
        for lower, upper in pairwise(
            [None, *compute_load_boundaries(pending, "arrival", loads)]
        ):
            load_id = self.stored.loads
            self.apply(
                self._ledger.take(
                    raw, filter_arrival_range(pending, "arrival", lower, upper), load_id
                ),
                load_id,
            )
        return self.read()

    def read(self) -> DataFrame:
        return self.stored.read()


class HotspotArchive(IncrementalTable):
    """Deduplicated detections with their latest values by arrival time. Merges are idempotent and order-independent.

    Uses merge-on-read: each load appends only its own detections as a new version of the affected date partitions,
    and reads deduplicate across versions. Partitions that accumulate many versions are compacted.
    """

    SCHEMA = (
        "source_api string, latitude double, longitude double, timestamp timestamp_ntz, frp double, "
        "bright_ti4 double, confidence string, first_landed_at timestamp_ntz, last_landed_at timestamp_ntz, "
        "date string"
    )
    COUNTS_REPEATS = False

    def apply(self, raw: DataFrame, load_id: int | None = None) -> None:
        landed_at = F.col("landed_at")
        detections = clean_hotspots(raw).withColumns(
            {"first_landed_at": landed_at, "last_landed_at": landed_at}
        )
        self.stored.replace([], self._newest(detections), load_id)
        self.stored.gather(self._newest)

    def compact(self) -> None:
        """Compact every date partition with multiple versions so that reads need no shuffle."""
        self.stored.gather(self._newest, 2)

    def read(self) -> DataFrame:
        uncompacted_dates = self.stored.partitions(2)
        compacted = self.stored.read(
            set(self.stored.partitions()).difference(uncompacted_dates)
        )
        return compacted.unionByName(
            self._newest(self.stored.read(uncompacted_dates))
        ).drop("date")

    @staticmethod
    def _newest(detections: DataFrame) -> DataFrame:
        deduplicated = detections.groupBy(*DETECTION_KEY, "date").agg(
            F.expr(
                "max(struct(last_landed_at, frp, bright_ti4, confidence)) AS newest"
            ),
            F.expr("min(first_landed_at) AS first_landed_at"),
        )
        return deduplicated.select("*", "newest.*").drop("newest")


class DailyFeatureTable(IncrementalTable):
    """Daily cell features on the national grid. Rows are not deduplicated, so use load IDs to make replays safe."""

    SCHEMA = (
        "date string, cell_id bigint, region_id bigint, hotspot_count bigint, avg_frp double, max_frp double, "
        "avg_brightness double, max_brightness double, high_conf_count bigint, nominal_or_high_count bigint"
    )

    def apply(self, raw: DataFrame, load_id: int | None = None) -> None:
        self.stored.merge(
            daily_features(NATIONAL_GRID.place(clean_hotspots(raw))),
            self._combine,
            load_id,
        )

    @staticmethod
    def _combine(partial_aggregates: DataFrame) -> DataFrame:
        return combine_daily_features(partial_aggregates)


class ForecastTable(IncrementalTable):
    """The latest forecast per URL and hour. Merges are idempotent and order-independent.

    Partitioned by the forecast hour's UTC day, because its local `date` can change between fetches.
    """

    SCHEMA = (
        "url string, start_utc timestamp_ntz, date string, fetch_id bigint, fetched_at timestamp_ntz, "
        "temperature double, humidity double, wind_speed_mph double, wind_dir_deg double, "
        "period_index int, utc_day date"
    )
    SPLIT_BY = "utc_day"
    SERIAL = ARRIVAL = "fetch_id"
    COUNTS_REPEATS = False
    LOAD_ROWS = 10_000_000

    def apply(self, raw: DataFrame, load_id: int | None = None) -> None:
        hourly = forecasts.with_local_date(forecasts.forecast_hours(raw)).withColumn(
            "utc_day", F.to_date("start_utc")
        )
        self.stored.merge(hourly, forecasts.newest_per_hour, load_id)

    def read(self) -> DataFrame:
        return super().read().drop("period_index", "utc_day")
