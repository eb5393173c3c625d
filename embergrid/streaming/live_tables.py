"""Tables updated incrementally from a stream. Each serves as its own state store; see `plans.incremental`."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embergrid.functions.clock import add_days
from embergrid.operators import forecasts, scoring
from embergrid.operators.cleaning import DETECTION_KEY, clean_hotspots
from embergrid.operators.features import CELL_DAY_KEY, combine_daily_features
from embergrid.operators.grid import NATIONAL_GRID
from embergrid.operators.neighborhood import with_burning_neighbors
from embergrid.plans.incremental import (
    DailyFeatureTable,
    ForecastTable,
    IncrementalTable,
)
from embergrid.plans.season import SiteForecasts
from embergrid.runtime import (
    broadcast_if_small,
    materialize_with_metrics,
    scratch_folder,
)

# Minimum hotspot count that reaches the ignition threshold without any other feature.
FLARE_HOTSPOT_THRESHOLD = math.ceil(
    scoring.IGNITION_THRESHOLD / scoring.WEIGHTS["hotspot_count"]
)

_SESSION_GAP = "INTERVAL 24 HOURS"


class DeduplicatedDetections(IncrementalTable):
    """Unique detections, appended on first arrival. Each batch is deduplicated against its own date partitions only."""

    SCHEMA = (
        "source_api string, latitude double, longitude double, timestamp timestamp_ntz, date string, "
        "pull_id bigint, frp double, confidence string"
    )

    def apply(self, batch_df: DataFrame, load_id: int | None = None) -> None:
        by_detection = clean_hotspots(batch_df).groupBy(*DETECTION_KEY, "date")
        earliest = by_detection.agg(
            F.expr("min(struct(pull_id, frp, confidence)) AS first")
        )
        self.stored.add_new(
            earliest.select(*DETECTION_KEY, "date", "first.*"),
            list(DETECTION_KEY),
            load_id,
        )


class LivePredictions(DailyFeatureTable):
    """Each active cell's risk score for the next calendar day, computed without weather features.

    Each batch rescores its affected dates in full, which covers the neighbours of every changed cell.
    """

    SCHEMA = f"{DailyFeatureTable.SCHEMA}, burning_neighbors bigint, score double, predicted_fire_next_day int"

    def read(self) -> DataFrame:
        return self.stored.read().select(
            "date",
            "cell_id",
            add_days("date", 1).alias("target_date"),
            "region_id",
            F.col("hotspot_count").alias("current_hotspot_count"),
            "burning_neighbors",
            "score",
            "predicted_fire_next_day",
        )

    @staticmethod
    def _combine(partial_aggregates: DataFrame) -> DataFrame:
        cells = with_burning_neighbors(
            combine_daily_features(partial_aggregates), NATIONAL_GRID
        )
        return scoring.with_score(scoring.with_weather(cells, None))


class CellSessions(IncrementalTable):
    """Fire activity sessions per cell. A session ends after more than 24 hours without a hotspot.

    Hotspots on the same date are always within the session gap, so each batch is pre-aggregated to one interval
    per cell and date before sorting. Sessions are partitioned by their end `date`, and a batch rewrites only
    the partitions for its own dates and for the sessions it extends.
    """

    SCHEMA = (
        "cell_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, hotspot_count bigint, "
        "max_frp double, date string"
    )

    def apply(self, batch_df: DataFrame, load_id: int | None = None) -> None:
        if self.stored.is_applied(load_id):
            return
        by_cell_day = NATIONAL_GRID.place(clean_hotspots(batch_df)).groupBy(
            "date", "cell_id"
        )
        intervals = by_cell_day.agg(
            F.expr("min(timestamp) AS first_seen"),
            F.expr("max(timestamp) AS last_seen"),
            F.expr("count(*) AS hotspot_count"),
            F.expr("max(frp) AS max_frp"),
        )
        intervals, metrics = materialize_with_metrics(
            intervals, dates=F.collect_set("date"), rows=F.count("*")
        )
        partitions = {
            *metrics["dates"],
            *self._dates_extended(intervals, list(metrics["dates"]), metrics["rows"]),
        }
        self.stored.replace(
            partitions,
            self._join_stretches(self.stored.read(partitions).unionByName(intervals)),
            load_id,
        )

    def read(self) -> DataFrame:
        return super().read().drop("date")

    def _dates_extended(
        self, intervals: DataFrame, dates: list[str], row_count: int
    ) -> list[str]:
        """Return the end dates of stored sessions within 24 hours of a new interval. Older partitions are pruned."""
        min_date = min(_with_adjacent_days(dates), default=None)
        recent = self.stored.read(
            [date for date in self.stored.partitions() if min_date and date >= min_date]
        )
        within_gap = F.expr(
            f"old.cell_id = new.cell_id AND old.first_seen <= new.last_seen + {_SESSION_GAP} "
            f"AND new.first_seen <= old.last_seen + {_SESSION_GAP}"
        )
        matched = recent.alias("old").join(
            broadcast_if_small(intervals, row_count).alias("new"),
            within_gap,
            "left_semi",
        )
        return matched.agg(F.collect_set("date")).collect()[0][0]

    @staticmethod
    def _join_stretches(intervals: DataFrame) -> DataFrame:
        cell_window = Window.partitionBy("cell_id").orderBy("first_seen")
        previous_end = F.max("last_seen").over(
            cell_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_pause", F.col("first_seen") > previous_end + F.expr(_SESSION_GAP)
            )
            .withColumn("session", F.count_if("after_pause").over(cell_window))
            .groupBy("cell_id", "session")
            .agg(
                F.expr("min(first_seen) AS first_seen"),
                F.expr("max(last_seen) AS last_seen"),
                F.expr("sum(hotspot_count) AS hotspot_count"),
                F.expr("max(max_frp) AS max_frp"),
                F.expr("max(date) AS date"),
            )
        )


class SiteWeather(IncrementalTable):
    """Daily weather per site. A newer fetch can lower a maximum, so days are recomputed from stored hourly rows."""

    SCHEMA = (
        "url string, date string, hours bigint, temp_mean double, temp_max double, wind_speed_mean double, "
        "wind_speed_max double, wind_dir_mean double, humidity_mean double"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.hours = ForecastTable(spark, f"{path}/hours")

    def apply(self, batch_df: DataFrame, load_id: int | None = None) -> None:
        if self.stored.is_applied(load_id):
            return
        self.hours.apply(batch_df, load_id)
        # A forecast hour's local date is within one day of its UTC date.
        dates = _with_adjacent_days(self.hours.stored.last_written())
        hourly_df = self.hours.stored.read(_with_adjacent_days(dates)).filter(
            F.col("date").isin(dates)
        )
        self.stored.replace(
            dates, forecasts.aggregate_daily_weather(hourly_df), load_id
        )


class EnrichedHotspots(IncrementalTable):
    """Cleaned hotspots enriched with the hourly forecast from the site nearest to their cell.

    Writing requires the `data_dir` of the landed forecasts. They are parsed once and partitioned by day, so each
    batch reads only its own days and joins only the forecast hours that match its hotspots.
    """

    SCHEMA = (
        "latitude double, longitude double, timestamp timestamp_ntz, frp double, cell_id bigint, lookup_id bigint, "
        "temperature double, wind_speed_mph double, wind_dir_deg double, date string"
    )

    def __init__(self, spark: SparkSession, path: str, data_dir: str | None = None):
        super().__init__(spark, path)
        if data_dir is not None:
            site_forecasts = SiteForecasts.for_cells(
                NATIONAL_GRID.cells(spark), NATIONAL_GRID, data_dir
            )
            self._sites = broadcast_if_small(
                site_forecasts.sites, NATIONAL_GRID.n_cells
            )
            self._hours = ForecastTable(
                spark, scratch_folder(spark, "forecasts")
            ).stored
            self._hours.replace(
                [], site_forecasts.latest.withColumn("utc_day", F.to_date("start_utc"))
            )

    def apply(self, batch_df: DataFrame, load_id: int | None = None) -> None:
        hotspots = clean_hotspots(batch_df).select(
            "latitude", "longitude", "timestamp", "frp", "date"
        )
        self.stored.append(hotspots, self._tag, load_id)

    def read(self) -> DataFrame:
        return super().read().drop("date")

    def _tag(self, hotspots: DataFrame, days: list[str]) -> DataFrame:
        join_keys = ["url", "start_utc"]
        with_sites = NATIONAL_GRID.place(hotspots).join(self._sites, "cell_id", "left")
        with_sites = with_sites.withColumn(
            "start_utc", F.expr("timestampadd(MINUTE, -minute(timestamp), timestamp)")
        )
        site_hours, metrics = materialize_with_metrics(
            with_sites.select(join_keys).distinct(), hours=F.count("*")
        )
        hourly_df = self._hours.read(days).select(
            *join_keys, "temperature", "wind_speed_mph", "wind_dir_deg"
        )
        matched = hourly_df.join(
            broadcast_if_small(site_hours, metrics["hours"]), join_keys, "left_semi"
        )
        return with_sites.join(
            broadcast_if_small(matched, metrics["hours"]), join_keys, "left"
        )


class FlareAlerts(IncrementalTable):
    """One alert per date and cell, appended in the batch where its count reaches `FLARE_HOTSPOT_THRESHOLD`.

    The input is the update stream from `flaring_cells`, which emits a row again whenever its count increases.
    """

    SCHEMA = "date string, cell_id bigint, region_id bigint, count_at_alert bigint"

    def apply(self, batch_df: DataFrame, load_id: int | None = None) -> None:
        if self.stored.is_applied(load_id):
            # Spark commits aggregation state only when a batch is evaluated, so force evaluation on replay too.
            batch_df.count()
        else:
            self.stored.add_new(batch_df, ["cell_id", "date"], load_id)

    @staticmethod
    def flaring_cells(raw_df: DataFrame) -> DataFrame:
        """Return running counts at or above the threshold. Streaming state is one count per date and active cell."""
        counts = (
            NATIONAL_GRID.place(clean_hotspots(raw_df))
            .groupBy(*CELL_DAY_KEY)
            .agg(F.count("*").alias("count_at_alert"))
        )
        return counts.filter(f"count_at_alert >= {FLARE_HOTSPOT_THRESHOLD}")


def _with_adjacent_days(days: list[str]) -> list[str]:
    return sorted(
        {str(np.datetime64(day) + offset) for day in days for offset in (-1, 0, 1)}
    )
