"""The regular analysis grid. Cells, regions and neighbours are computed with cell id arithmetic, without joins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions.geo import NATIONAL_BOX, clamp, mercator_mid_latitude
from embergrid.runtime import alias_columns

CELL_SIZE = 0.25
NUM_REGIONS = 3

_CELLS_PER_TASK = 250_000


class NoHotspotsError(ValueError):
    """Raised when a grid cannot be fitted because no hotspots remain after cleaning."""


@dataclass(frozen=True)
class Grid:
    """A grid of square cells, numbered in column-major order northward from the south-west corner.

    The last column and row may extend past `max_lon` and `max_lat`. Regions, numbered from 1, are contiguous
    ranges of cell ids whose sizes differ by at most one.
    """

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float
    cell_size: float = CELL_SIZE
    regions: int = NUM_REGIONS

    def __post_init__(self):
        if (
            not self.cell_size > 0
            or self.regions < 1
            or self.n_cols < 1
            or self.n_rows < 1
        ):
            raise ValueError(
                f"A grid needs a positive extent, cell size and region count: {self}"
            )

    @property
    def n_cols(self) -> int:
        return math.ceil((self.max_lon - self.min_lon) / self.cell_size)

    @property
    def n_rows(self) -> int:
        return math.ceil((self.max_lat - self.min_lat) / self.cell_size)

    @property
    def n_cells(self) -> int:
        return self.n_cols * self.n_rows

    def cell_at(self, lon: Column, lat: Column) -> Column:
        """Return a point's cell id, clamped to the grid. A point on an edge belongs to the cell east or north of it."""
        column = clamp(
            F.floor((lon - self.min_lon) / self.cell_size), 0, self.n_cols - 1
        )
        row = clamp(F.floor((lat - self.min_lat) / self.cell_size), 0, self.n_rows - 1)
        return column * self.n_rows + row

    def column_of(self, cell: str = "cell_id") -> Column:
        return F.expr(f"{cell} div {self.n_rows}")

    def row_of(self, cell: str = "cell_id") -> Column:
        return F.expr(f"{cell} % {self.n_rows}")

    def region_of(self, cell: str = "cell_id") -> Column:
        return F.expr(f"{cell} * {self.regions} div {self.n_cells} + 1")

    def step(self, dx: Column, dy: Column, cell: str = "cell_id") -> Column:
        """Return the cell id `dx` columns east and `dy` rows north of `cell`; null if out of bounds (no wraparound)."""
        column = self.column_of(cell) + dx
        row = self.row_of(cell) + dy
        in_bounds = column.between(0, self.n_cols - 1) & row.between(0, self.n_rows - 1)
        return F.when(in_bounds, column * self.n_rows + row)

    def west_edge(self, column: Column) -> Column:
        return column * float(self.cell_size) + self.min_lon

    def south_edge(self, row: Column) -> Column:
        return row * float(self.cell_size) + self.min_lat

    def bounds(self) -> dict[str, Column]:
        """Return the bounding box of `cell_id`."""
        west = self.west_edge(self.column_of())
        south = self.south_edge(self.row_of())
        east = west + self.cell_size
        north = south + self.cell_size
        return {"min_lon": west, "min_lat": south, "max_lon": east, "max_lat": north}

    def midpoint(self) -> dict[str, Column]:
        """Return the arithmetic midpoint of `cell_id` in degrees."""
        west, south, east, north = self.bounds().values()
        return {"center_lon": (west + east) / 2, "center_lat": (south + north) / 2}

    def centroid(self) -> dict[str, Column]:
        """Return the Web Mercator centroid of `cell_id`, which is slightly closer to the pole than its midpoint."""
        west, south, east, north = self.bounds().values()
        return {
            "centroid_lat": mercator_mid_latitude(south, north),
            "centroid_lon": (west + east) / 2,
        }

    def place(self, hotspots: DataFrame) -> DataFrame:
        """Add `cell_id` and `region_id` to rows with a `longitude` and `latitude`."""
        cell = self.cell_at(F.col("longitude"), F.col("latitude"))
        return hotspots.withColumn("cell_id", cell).withColumn(
            "region_id", self.region_of()
        )

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return every `cell_id` in the grid, generated on the executors."""
        return spark.range(
            0, self.n_cells, 1, math.ceil(self.n_cells / _CELLS_PER_TASK)
        ).toDF("cell_id")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the grid's extent and dimensions as a single row."""
        degree_fields = ("min_lon", "min_lat", "max_lon", "max_lat", "cell_size")
        columns = {
            name: F.lit(getattr(self, name)).cast("double") for name in degree_fields
        }
        columns |= {
            name: F.lit(getattr(self, name)).cast("bigint")
            for name in ("n_cols", "n_rows", "n_cells")
        }
        return spark.range(0, 1, 1, 1).select(alias_columns(columns))


# Stored and streamed tables use this grid because, unlike a fitted grid, its cell ids are stable across runs.
NATIONAL_GRID = Grid(*NATIONAL_BOX)


def fit_grid(
    hotspots: DataFrame, cell_size: float = CELL_SIZE, num_regions: int = NUM_REGIONS
) -> Grid:
    """Fit a grid to the extent of the cleaned `hotspots`, padded by one cell. Raise `NoHotspotsError` if empty."""
    extent = hotspots.selectExpr(
        "min(longitude)", "min(latitude)", "max(longitude)", "max(latitude)"
    )
    [(west, south, east, north)] = extent.collect()
    if west is None:
        raise NoHotspotsError("No hotspot survives cleaning")
    return Grid(
        west - cell_size,
        south - cell_size,
        east + cell_size,
        north + cell_size,
        cell_size,
        num_regions,
    )
