"""Pipeline steps from raw tables to predictions, shared by all jobs and analyses. Each is computed at most once."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators import (
    cleaning,
    evaluation,
    features,
    forecasts,
    neighborhood,
    scoring,
    weather,
)
from embergrid.operators.grid import Grid, fit_grid
from embergrid.operators.regions import Topology, burning_neighbors_by_region
from embergrid.plans.settings import Outputs, Settings
from embergrid.runtime import run_concurrently, materialize
from embergrid.sources.tables import read_documents, read_table, write_parquet

HOTSPOT_COLUMNS = (
    "latitude",
    "longitude",
    "timestamp",
    "date",
    "frp",
    "bright_ti4",
    "confidence",
)


def select_hotspots(raw: DataFrame, settings: Settings) -> DataFrame:
    """Clean raw hotspots and filter them by the configured source, bounding box and day range."""
    if settings.source is not None:
        raw = raw.filter(F.col("source_api") == settings.source)
    if settings.day_range is not None:
        return cleaning.get_recent_hotspots(raw, settings.day_range, settings.box)
    return cleaning.clean_hotspots(raw, settings.box)


class FireSeason:
    """Cleaned hotspots assigned to grid cells, and the datasets derived from them.

    The hotspots are never shuffled and are scanned twice: once for the grid extent and once for `daily`.
    All downstream steps use `daily`, whose size is bounded by the number of cells and dates.
    """

    def __init__(self, gridded_hotspots: DataFrame, grid: Grid):
        self.placed = gridded_hotspots
        self.grid = grid

    @classmethod
    def of(
        cls,
        hotspots: DataFrame,
        settings: Settings = Settings(),
        grid: Grid | None = None,
    ) -> "FireSeason":
        """Assign cleaned `hotspots` to the cells of `grid`, fitting a grid to them if none is given."""
        grid = grid or fit_grid(hotspots, settings.cell_size, settings.regions)
        return cls(grid.place(hotspots), grid)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = Settings(),
        grid: Grid | None = None,
    ) -> "FireSeason":
        """Build a season from the raw `hotspots` table."""
        return cls.of(
            select_hotspots(read_table(spark, data_dir, "hotspots"), settings),
            settings,
            grid,
        )

    @cached_property
    def daily(self) -> DataFrame:
        return materialize(features.daily_features(self.placed))

    @cached_property
    def targets(self) -> DataFrame:
        return features.get_target_dates(self.daily)

    def cells(self) -> DataFrame:
        """Return `daily` with each cell's `burning_neighbors` count."""
        return neighborhood.with_burning_neighbors(self.daily, self.grid)

    def scored(self, regional_weather: DataFrame | None) -> DataFrame:
        """Return the cells that have a target date, with their input features, score and predicted label."""
        return scoring.score_cells(self.cells(), self.targets, regional_weather)

    def predictions(self, regional_weather: DataFrame | None) -> DataFrame:
        return scoring.select_prediction_columns(self.scored(regional_weather))

    def outcomes(self, regional_weather: DataFrame | None) -> DataFrame:
        """Return the scored cells with their actual outcome on the target date."""
        return evaluation.with_outcome(self.scored(regional_weather), self.daily)

    def store_hotspots(self, path: str) -> DataFrame:
        """Overwrite `path` with the gridded hotspots partitioned by region, without a shuffle, and read them back."""
        return write_parquet(
            self.placed.select(*HOTSPOT_COLUMNS, "cell_id", "region_id"),
            path,
            "region_id",
        )

    def staged(self, outputs: Outputs) -> "StagedSeason":
        """Write the gridded hotspots and the four topology tables, and return a season backed by those files."""
        spark = self.placed.sparkSession
        tables = Topology.of(spark, self.grid)._asdict()
        gridded_hotspots, *topology = run_concurrently(
            spark,
            partial(self.store_hotspots, outputs["hotspots_partitioned"]),
            *[
                partial(write_parquet, table, outputs[name])
                for name, table in tables.items()
            ],
        )
        return StagedSeason(gridded_hotspots, self.grid, Topology(*topology))


class StagedSeason(FireSeason):
    """A season backed by five staged tables that uses halo exchange to count burning neighbors across regions."""

    def __init__(self, gridded_hotspots: DataFrame, grid: Grid, topology: Topology):
        super().__init__(gridded_hotspots, grid)
        self.topology = topology

    def cells(self) -> DataFrame:
        neighbor_counts = burning_neighbors_by_region(self.daily, self.topology)
        return self.daily.join(
            neighbor_counts, list(features.CELL_DAY_KEY), "left"
        ).fillna(0, "burning_neighbors")


class SiteForecasts:
    """Forecast `sites` for a set of regions or cells, with their `responses` and `latest` hourly forecasts."""

    def __init__(self, sites: DataFrame, data_dir: str):
        self.sites = materialize(sites)
        all_responses = read_documents(
            sites.sparkSession, data_dir, "forecast_responses"
        )
        self.responses = weather.filter_responses_by_sites(self.sites, all_responses)

    @classmethod
    def for_regions(
        cls, active_cells: DataFrame, grid: Grid, data_dir: str
    ) -> "SiteForecasts":
        """Load forecasts for one site per region that has an active cell."""
        lookups = read_table(active_cells.sparkSession, data_dir, "point_lookups")
        return cls(weather.region_sites(active_cells, grid, lookups), data_dir)

    @classmethod
    def for_cells(cls, cells: DataFrame, grid: Grid, data_dir: str) -> "SiteForecasts":
        """Load forecasts for the site nearest to each cell."""
        lookups = read_table(cells.sparkSession, data_dir, "point_lookups")
        return cls(weather.cell_sites(cells, grid, lookups), data_dir)

    @cached_property
    def latest(self) -> DataFrame:
        return forecasts.get_latest_hourly_forecasts(self.responses)


def regional_weather(season: FireSeason, data_dir: str) -> DataFrame:
    """Compute daily weather for the season's regions from the raw point lookups and forecasts."""
    regional_forecasts = SiteForecasts.for_regions(season.daily, season.grid, data_dir)
    return weather.region_daily_weather(
        regional_forecasts.sites, regional_forecasts.latest
    )
