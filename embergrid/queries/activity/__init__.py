"""Queries for daily, neighborhood and historical fire activity per cell and pixel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators import features, history, neighborhood, pixels, regions
from embergrid.operators.cleaning import clean_hotspots
from embergrid.plans.incremental import DailyFeatureTable
from embergrid.plans.season import FireSeason
from embergrid.runtime import materialize, scratch_folder
from embergrid.sources.tables import read_csv, read_table, write_csv


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each active cell's daily hotspot count, FRP, brightness and confidence to CSV and read them back."""
    path = scratch_folder(spark, "daily_features")
    write_csv(features.daily_features(FireSeason.load(spark, data_dir).placed), path)
    return read_csv(spark, path, DailyFeatureTable.SCHEMA)


def daily_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pulls incrementally into a daily feature table on the national grid and return it."""
    table = DailyFeatureTable(spark, scratch_folder(spark, "daily_features"))
    return table.catch_up(read_table(spark, data_dir, "hotspots"))


def target_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each date that has hotspots with its prediction target, the next date that has hotspots."""
    return features.get_target_dates(
        _load_clean_hotspots(spark, data_dir).select("date").distinct()
    )


def halo_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's active cells per date, including active halo cells from adjacent regions."""
    season = FireSeason.load(spark, data_dir)
    topology = regions.Topology.of(spark, season.grid)
    return regions.regional_view(
        _active_cells(season), topology.boundary_cells, topology.halo_cells
    )


def burning_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count burning neighbors per date for every cell adjacent to a burning cell."""
    season = FireSeason.load(spark, data_dir)
    return neighborhood.burning_neighbors(_active_cells(season), season.grid)


def burning_neighbors_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `burning_neighbors` per region using only the owner, edge, boundary and halo tables."""
    season = FireSeason.load(spark, data_dir)
    return regions.burning_neighbors_by_region(
        _active_cells(season), regions.Topology.of(spark, season.grid)
    )


def two_hop_burning_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the burning cells one hop and exactly two hops from each active cell."""
    season = FireSeason.load(spark, data_dir)
    return neighborhood.with_burning_neighbors(
        _active_cells(season), season.grid, reach=2
    )


def cell_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each burning cell's seven-day rolling activity and the change since it last burned."""
    daily = features.daily_features(FireSeason.load(spark, data_dir).placed)
    return history.with_rolling_features(
        daily.select("date", "cell_id", "hotspot_count", "max_frp")
    ).drop("max_frp")


def cell_burn_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each cell's consecutive burning days into episodes, with their duration and peak."""
    daily = features.daily_features(FireSeason.load(spark, data_dir).placed)
    return history.burn_episodes(
        materialize(daily.select("date", "cell_id", "hotspot_count"))
    )


def new_ignitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ignitions with no nearby fire in the preceding week. The score cannot predict these."""
    season = FireSeason.load(spark, data_dir)
    daily = features.daily_features(
        season.placed, F.min("timestamp").alias("first_seen")
    )
    candidates = materialize(
        daily.select(*features.CELL_DAY_KEY, "hotspot_count", "max_frp", "first_seen")
    )
    return history.new_ignitions(candidates, season.grid)


def persistent_heat_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pixels with low-intensity detections on many days, which could be mistaken for fires."""
    return pixels.persistent_heat_sources(_load_clean_hotspots(spark, data_dir))


def frp_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of fire radiative power (FRP) per region, by day and for the season."""
    return pixels.frp_quantiles(FireSeason.load(spark, data_dir).placed)


def burned_pixels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly and season-to-date burned area per region, in sensor-sized pixels."""
    return pixels.burned_pixels(FireSeason.load(spark, data_dir).placed)


def heavy_pixels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pixels that each account for at least 0.1% of all detections."""
    return pixels.heavy_pixels(_load_clean_hotspots(spark, data_dir))


def _load_clean_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_hotspots(read_table(spark, data_dir, "hotspots"))


def _active_cells(season: FireSeason) -> DataFrame:
    return season.placed.select(*features.CELL_DAY_KEY).distinct()
