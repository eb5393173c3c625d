"""Fire activity in neighbouring cells. Only active cells emit rows, so cost scales with activity, not grid size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.operators.grid import Grid

# Column names for the counts of burning cells at distances 1 and 2.
RING_COUNTS = ("burning_neighbors", "two_hop_burning_neighbors")


def surroundings(cells: DataFrame, grid: Grid, reach: int = 1) -> DataFrame:
    """Explode each row into one row per `neighbor_cell_id` within `reach` cells, with its `distance`.

    Uses Chebyshev distance, so diagonal neighbours are at distance 1. The cell itself is included at distance 0.
    """
    deltas = range(-reach, reach + 1)
    offsets = ", ".join(
        f"({dx}, {dy}, {max(abs(dx), abs(dy))})" for dx in deltas for dy in deltas
    )
    return (
        cells.selectExpr("*", f"inline(array({offsets})) AS (_east, _north, distance)")
        .withColumn("neighbor_cell_id", grid.step(F.col("_east"), F.col("_north")))
        .filter("neighbor_cell_id IS NOT NULL")
        .drop("_east", "_north")
    )


def exposed_cells(daily: DataFrame, grid: Grid, reach: int = 1) -> DataFrame:
    """Return every cell within `reach` (1 or 2) cells of a fire on each date, with burning cell counts per ring.

    `daily` has one row per date and active cell. Its other columns are passed through in the same shuffle;
    they are null for inactive cells, where `is_active` is false.
    """
    value_columns = [
        name for name in daily.columns if name not in ("date", "cell_id", "region_id")
    ]
    value_exprs = [
        f"max(IF(distance = 0, {name}, NULL)) AS {name}" for name in value_columns
    ]
    ring_count_exprs = [
        f"count_if(distance = {ring}) AS {RING_COUNTS[ring - 1]}"
        for ring in range(1, reach + 1)
    ]
    return (
        surroundings(daily, grid, reach)
        .groupBy("date", F.col("neighbor_cell_id").alias("cell_id"))
        .agg(
            *map(
                F.expr,
                ["bool_or(distance = 0) AS is_active", *value_exprs, *ring_count_exprs],
            )
        )
        .withColumn("region_id", grid.region_of())
    )


def with_burning_neighbors(daily: DataFrame, grid: Grid, reach: int = 1) -> DataFrame:
    """Add the number of burning cells in each surrounding ring to the rows of `daily`."""
    return (
        exposed_cells(daily, grid, reach)
        .filter("is_active")
        .select(*daily.columns, *RING_COUNTS[:reach])
    )


def burning_neighbors(daily: DataFrame, grid: Grid) -> DataFrame:
    """Count burning neighbours per date for every active or inactive cell that is adjacent to a fire."""
    exposed = exposed_cells(daily.select("date", "cell_id"), grid)
    return exposed.filter("burning_neighbors > 0").select(
        "date", "cell_id", "region_id", "burning_neighbors"
    )
