"""Grid partitioning into regions: cell ownership, adjacency and halo exchange."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators.grid import Grid
from embergrid.operators.neighborhood import surroundings
from embergrid.operators.running import with_exclusive_prefix_sum
from embergrid.runtime import materialize_with_metrics, alias_columns

_CELLS_PER_BUCKET = 4096


class Topology(NamedTuple):
    """The four grid topology tables used by per-region jobs."""

    owner_map: DataFrame
    neighbor_edges: DataFrame
    boundary_cells: DataFrame
    halo_cells: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, grid: Grid) -> "Topology":
        halo = halo_cells(grid.cells(spark), grid)
        return cls(
            owner_map(spark, grid),
            neighbor_edges(grid.cells(spark), grid),
            boundary_cells(halo),
            halo,
        )


def owner_map(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return every cell with its region, bounds, midpoint and west-to-east rank (equal to its id)."""
    columns = {"region_id": grid.region_of(), **grid.bounds(), **grid.midpoint()}
    return grid.cells(spark).select(
        "cell_id", *alias_columns(columns), F.col("cell_id").alias("partition_rank")
    )


def neighbor_edges(cells: DataFrame, grid: Grid) -> DataFrame:
    """Expand each row of `cells` into one row per `neighbor_cell_id` that shares a side or corner with it."""
    return surroundings(cells, grid).filter("distance = 1").drop("distance")


def halo_cells(cells: DataFrame, grid: Grid) -> DataFrame:
    """Pair each of `cells` with its adjacent cells in other regions. `region_id` is the input cell's region."""
    return (
        neighbor_edges(cells, grid)
        .select(
            grid.region_of().alias("region_id"),
            F.col("neighbor_cell_id").alias("halo_cell_id"),
            grid.region_of("neighbor_cell_id").alias("halo_owner_region"),
            F.col("cell_id").alias("touches_owned_cell_id"),
        )
        .filter("region_id <> halo_owner_region")
    )


def boundary_cells(halo: DataFrame) -> DataFrame:
    """Return each region's boundary cells with the count and owning regions of their adjacent halo cells."""
    halo_regions = F.array_sort(F.collect_set("halo_owner_region")).cast(
        "array<string>"
    )
    return halo.groupBy(
        "region_id", F.col("touches_owned_cell_id").alias("cell_id")
    ).agg(
        F.count("*").alias("num_foreign_neighbors"),
        F.array_join(halo_regions, ",").alias("foreign_neighbor_regions"),
    )


def regional_view(
    active_cells: DataFrame, boundary: DataFrame, halo: DataFrame
) -> DataFrame:
    """Return each region's active cells per date, including both owned and halo cells."""
    halo_routes = boundary.selectExpr("cell_id", "region_id AS owner_region_id").join(
        halo.selectExpr(
            "halo_cell_id AS cell_id",
            "halo_owner_region AS owner_region_id",
            "region_id",
        ),
        ["cell_id", "owner_region_id"],
    )
    receivers = halo_routes.groupBy("cell_id").agg(
        F.collect_set("region_id").alias("receivers")
    )
    return (
        active_cells.selectExpr("date", "cell_id", "region_id AS owner_region_id")
        .join(receivers, "cell_id", "left")
        .withColumn(
            "region_id",
            F.expr(
                "explode(array_append(coalesce(receivers, array()), owner_region_id))"
            ),
        )
        .selectExpr(
            "date",
            "region_id",
            "cell_id",
            "owner_region_id",
            "region_id <> owner_region_id AS is_halo",
        )
    )


def burning_neighbors_by_region(
    active_cells: DataFrame, topology: Topology
) -> DataFrame:
    """Count the burning neighbours of each region's own cells using only its `regional_view`.

    The result equals `neighborhood.burning_neighbors`, but needs only the stored tables and no grid.
    """
    visible_cells = regional_view(
        active_cells, topology.boundary_cells, topology.halo_cells
    )
    return (
        visible_cells.selectExpr("date", "region_id", "cell_id AS neighbor_cell_id")
        .join(topology.neighbor_edges, "neighbor_cell_id")
        .join(topology.owner_map, ["cell_id", "region_id"], "left_semi")
        .groupBy("date", "cell_id", "region_id")
        .agg(F.count("*").alias("burning_neighbors"))
    )


def balanced_regions(
    gridded_hotspots: DataFrame, grid: Grid, num_regions: int
) -> DataFrame:
    """Partition the cells into `num_regions` contiguous id ranges with similar hotspot counts.

    A cell is never split, so heavy skew leaves some region ids unused. `area_region_id` is the default
    partitioning by equal cell count, included for comparison.
    """
    counts, metrics = materialize_with_metrics(
        gridded_hotspots.groupBy("cell_id").agg(F.count("*").alias("hotspot_count")),
        total=F.sum("hotspot_count"),
    )
    cells = (
        grid.cells(gridded_hotspots.sparkSession)
        .join(counts, "cell_id", "left")
        .fillna(0, "hotspot_count")
    )
    bucket = F.expr(f"cell_id div {_CELLS_PER_BUCKET}")
    balanced_id = F.expr(
        f"least(hotspots_before * {num_regions} div {metrics['total'] or 1} + 1, {num_regions})"
    )
    return with_exclusive_prefix_sum(
        cells, "hotspots_before", "hotspot_count", "cell_id", bucket
    ).withColumns(
        {
            "balanced_region_id": balanced_id,
            "area_region_id": replace(grid, regions=num_regions).region_of(),
        }
    )
