"""Queries for the grid fitted to the hotspots, its regions and analyst-supplied study grids."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators import regions, study_grids
from embergrid.operators.cleaning import clean_hotspots
from embergrid.plans.season import FireSeason
from embergrid.plans.settings import Settings
from embergrid.runtime import materialize, scratch_folder
from embergrid.sources.tables import read_table

log = logging.getLogger(__name__)


def grid_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspot extent padded by one cell, and the number of cells needed to cover it."""
    return FireSeason.load(spark, data_dir).grid.describe(spark)


def grid_owner_map(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return every cell with its bounds, midpoint and region."""
    return regions.owner_map(spark, FireSeason.load(spark, data_dir, settings).grid)


def cell_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell with its centroid in the web map projection."""
    grid = FireSeason.load(spark, data_dir).grid
    return grid.cells(spark).withColumns(grid.centroid())


def neighbor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ordered pair of cells that share a side or a corner."""
    grid = FireSeason.load(spark, data_dir).grid
    return regions.neighbor_edges(grid.cells(spark), grid)


def halo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's halo cells (neighbors owned by other regions), paired with the adjacent owned cell."""
    grid = FireSeason.load(spark, data_dir).grid
    return regions.halo_cells(grid.cells(spark), grid)


def boundary_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's boundary cells with their adjacent regions."""
    return regions.boundary_cells(halo_cells(spark, data_dir))


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned hotspot with its cell and region, read back from a table partitioned by region."""
    return FireSeason.load(spark, data_dir).store_hotspots(
        scratch_folder(spark, "hotspots_partitioned")
    )


def balanced_regions(
    spark: SparkSession, data_dir: str, region_count: int = 24
) -> DataFrame:
    """Partition the grid into contiguous regions balanced by hotspot count rather than cell count."""
    season = FireSeason.load(spark, data_dir)
    return regions.balanced_regions(season.placed, season.grid, region_count)


def study_grid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each study grid is regular and, if so, report its dimensions."""
    return study_grids.check_grids(read_table(spark, data_dir, "study_grids")).drop(
        "origin_lon", "origin_lat"
    )


def study_grid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign hotspots to the cells of regular study grids. Irregular grids are skipped with a warning."""
    hotspots = clean_hotspots(read_table(spark, data_dir, "hotspots"))
    return study_grids.assign_hotspots(hotspots, *_load_regular_grids(spark, data_dir))


def study_grid_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent cells in every study grid from their geometry."""
    return study_grids.find_adjacent_cells(read_table(spark, data_dir, "study_grids"))


def threat_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells of regular study grids within five hops of each day's fires, treating water as a barrier."""
    cells, grid_checks = _load_regular_grids(spark, data_dir)
    burning = study_grids.burning_cells(
        clean_hotspots(read_table(spark, data_dir, "hotspots")), cells, grid_checks
    )
    return study_grids.threat_rings(burning, cells)


def _load_regular_grids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cells of the regular study grids and the validation results for all grids."""
    cells = read_table(spark, data_dir, "study_grids")
    grid_checks = materialize(study_grids.check_grids(cells))
    for irregular_grid in grid_checks.filter(~F.col("is_regular")).toLocalIterator():
        log.warning(
            "Study grid %d is refused: its cells have no single positive size",
            irregular_grid.study_id,
        )
    return (
        cells.join(grid_checks.filter("is_regular"), "study_id", "left_semi"),
        grid_checks,
    )
