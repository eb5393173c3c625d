"""Analyst-supplied grids of bounding boxes. Unlike the fitted grid, they may have holes and cells of any size."""

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions.geo import BOUNDS, clamp
from embergrid.functions.text import is_finite
from embergrid.runtime import (
    broadcast_if_small,
    literal_rows,
    materialize,
    materialize_with_metrics,
    require_columns,
    store,
)

MAX_THREAT_HOPS = 5

# Maximum number of grid specs sent to tasks as literals per hotspot scan. More grids require more scans.
GRIDS_PER_PASS = 256

_GRID_SPEC_COLUMNS = (
    "study_id",
    "origin_lon",
    "origin_lat",
    "cell_width",
    "cell_height",
    "n_cols",
    "n_rows",
)


def check_grids(cells: DataFrame) -> DataFrame:
    """Report each study's origin, whether its cell size is uniform to ten decimals, and if so its dimensions."""
    require_columns(cells.columns, ("study_id", "cell_id", *BOUNDS), "the study grids")
    with_size = cells.selectExpr(
        "*",
        "round(max_lon - min_lon, 10) AS width",
        "round(max_lat - min_lat, 10) AS height",
    )
    grids = with_size.groupBy("study_id").agg(
        F.expr("count(*) AS cell_count"),
        F.expr("count(DISTINCT width) AS width_count"),
        F.expr("count(DISTINCT height) AS height_count"),
        F.expr("min(width) AS width"),
        F.expr("min(height) AS height"),
        F.expr("min(min_lon) AS origin_lon"),
        F.expr("min(min_lat) AS origin_lat"),
        F.expr("max(max_lon) AS east"),
        F.expr("max(max_lat) AS north"),
    )
    has_uniform_size = F.expr(
        "width_count = 1 AND height_count = 1 AND width > 0 AND height > 0"
    )
    return grids.withColumn(
        "is_regular", has_uniform_size & is_finite(F.greatest("width", "height"))
    ).selectExpr(
        "study_id",
        "cell_count",
        "width_count",
        "height_count",
        "is_regular",
        "IF(is_regular, width, NULL) AS cell_width",
        "IF(is_regular, height, NULL) AS cell_height",
        "IF(is_regular, try_cast(rint((east - origin_lon) / width) AS bigint), NULL) AS n_cols",
        "IF(is_regular, try_cast(rint((north - origin_lat) / height) AS bigint), NULL) AS n_rows",
        "origin_lon",
        "origin_lat",
    )


def assign_hotspots(
    hotspots: DataFrame,
    cells: DataFrame,
    grid_checks: DataFrame,
    grids_per_pass: int = GRIDS_PER_PASS,
) -> DataFrame:
    """Count the hotspots per cell on every grid marked as regular in `grid_checks`.

    Out-of-bounds hotspots are clamped to the grid's edge and counted as clamped. Hotspots in holes are dropped.
    """
    grid_specs = _select_grid_specs(grid_checks)
    spec_iter = grid_specs.toLocalIterator()
    batches = list(iter(lambda: list(islice(spec_iter, grids_per_pass)), [])) or [[]]
    batch_dfs = [
        hotspots.select("*", F.inline(literal_rows(batch, grid_specs.schema)))
        for batch in batches
    ]
    counts = reduce(
        DataFrame.union, [_count_by_position(batch_df) for batch_df in batch_dfs]
    )
    return _join_cell_ids(counts, cells, grid_specs).select(
        "study_id", "cell_id", "hotspot_count", "clamped_count"
    )


def burning_cells(
    hotspots: DataFrame, cells: DataFrame, grid_checks: DataFrame
) -> DataFrame:
    """Return the cells of regular grids that contain a hotspot, per study and date.

    Each hotspot is joined only to grids whose extent intersects its one-degree tile.
    """
    tiles = grid_specs = _select_grid_specs(grid_checks)
    for axis, span in (
        ("lon", "n_cols * cell_width + 1e-6"),
        ("lat", "n_rows * cell_height + 1e-6"),
    ):
        tile_bounds = (
            F.floor(clamp(F.expr(f"origin_{axis} + {offset}"), -180, 180))
            for offset in (0, span)
        )
        tiles = tiles.withColumn(f"tile_{axis}", F.explode(F.sequence(*tile_bounds)))
    tiles, metrics = materialize_with_metrics(tiles, tiles=F.count("*"))
    tiled = hotspots.selectExpr(
        "*", "floor(longitude) AS tile_lon", "floor(latitude) AS tile_lat"
    )
    hotspots_with_specs = tiled.join(
        broadcast_if_small(tiles, metrics["tiles"]), ["tile_lon", "tile_lat"]
    )
    in_bounds = _count_by_position(hotspots_with_specs, "date").filter(
        "clamped_count < hotspot_count"
    )
    return _join_cell_ids(in_bounds, cells, grid_specs).select(
        "study_id", "date", "cell_id"
    )


def find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return each study's ordered cell pairs that touch at a `side` or `corner` without overlapping.

    Bounding boxes are deduplicated first, so a box shared by several cells is compared only once.
    """
    require_columns(cells.columns, ("study_id", "cell_id", *BOUNDS), "the study grids")
    has_finite_bounds = is_finite(F.greatest(*[F.abs(name) for name in BOUNDS]))
    valid_cells = cells.filter(has_finite_bounds).filter(
        "min_lon <= max_lon AND min_lat <= max_lat"
    )
    cell_boxes = valid_cells.select(
        "study_id", "cell_id", F.struct(*BOUNDS).alias("box")
    )
    return (
        _find_adjacent_boxes(cell_boxes.drop("cell_id").distinct())
        .join(cell_boxes.toDF("study_id", "cell_a", "a"), ["study_id", "a"])
        .join(cell_boxes.toDF("study_id", "cell_b", "b"), ["study_id", "b"])
        .filter("a <> b OR cell_a < cell_b")
        .selectExpr(
            "study_id",
            "stack(2, cell_a, cell_b, cell_b, cell_a) AS (cell_id, neighbor_cell_id)",
            "contact",
        )
    )


def threat_rings(
    active_cells: DataFrame, cells: DataFrame, max_hops: int = MAX_THREAT_HOPS
) -> DataFrame:
    """Find `cells` within `max_hops` of a burning cell per study and date, by breadth-first search over adjacent cells.

    `hops` is the shortest path length, and `source_cell_id` is the lowest burning cell id at that distance.
    """
    keys = ["study_id", "date", "cell_id"]
    edges = store(find_adjacent_cells(cells).drop("contact"))
    rings = [
        materialize(
            active_cells.selectExpr(*keys, "0 AS hops", "cell_id AS source_cell_id")
        )
    ]
    for hop in range(1, max_hops + 1):
        candidates = (
            rings[-1]
            .join(edges, ["study_id", "cell_id"])
            .withColumn("cell_id", F.col("neighbor_cell_id"))
        )
        ring = candidates.groupBy(keys).agg(
            F.lit(hop).alias("hops"), F.min("source_cell_id").alias("source_cell_id")
        )
        # The graph is undirected, so any already visited candidate must be in one of the last two rings.
        rings.append(
            materialize(
                ring.join(reduce(DataFrame.union, rings[-2:]), keys, "left_anti")
            )
        )
    return reduce(DataFrame.union, rings)


def _select_grid_specs(grid_checks: DataFrame) -> DataFrame:
    return grid_checks.filter("is_regular AND n_cols > 0 AND n_rows > 0").select(
        *_GRID_SPEC_COLUMNS
    )


def _join_cell_ids(
    counts: DataFrame, cells: DataFrame, grid_specs: DataFrame
) -> DataFrame:
    """Add the `cell_id` for each `column` and `row`, dropping positions with no cell."""
    positions = cells.join(grid_specs, "study_id").selectExpr(
        "study_id",
        "cell_id",
        "try_cast(rint((min_lon - origin_lon) / cell_width) AS bigint) AS column",
        "try_cast(rint((min_lat - origin_lat) / cell_height) AS bigint) AS row",
    )
    return counts.join(positions, ["study_id", "column", "row"])


def _count_by_position(hotspots_with_specs: DataFrame, *group_cols: str) -> DataFrame:
    located = hotspots_with_specs.selectExpr(
        "*",
        "floor((longitude - origin_lon) / cell_width) AS x",
        "floor((latitude - origin_lat) / cell_height) AS y",
    )
    column = clamp(F.col("x"), 0, F.col("n_cols") - 1)
    row = clamp(F.col("y"), 0, F.col("n_rows") - 1)
    return (
        located.withColumns({"column": column, "row": row})
        .groupBy("study_id", "column", "row", *group_cols)
        .agg(
            F.expr("count(*) AS hotspot_count"),
            F.expr("count_if(x <> column OR y <> row) AS clamped_count"),
        )
    )


def _find_adjacent_boxes(boxes: DataFrame) -> DataFrame:
    """Return each unordered pair `a`, `b` of touching boxes once. A zero-area box touches itself.

    Uses a hierarchical grid index. Each box is assigned the smallest power-of-two tile size that fits it, so it
    spans at most four tiles. Two boxes are compared only if they share a tile at the coarser of their levels.
    """
    size_sql = "greatest(box.max_lon - box.min_lon, box.max_lat - box.min_lat, 1e-9)"
    boxes = boxes.selectExpr("*", f"ceil(log2({size_sql})) AS own_level")
    levels = boxes.groupBy("study_id").agg(F.collect_set("own_level").alias("levels"))
    probe_boxes = (
        boxes.join(levels, "study_id")
        .withColumn("level", F.explode("levels"))
        .filter("level >= own_level")
    )
    indexed_boxes = boxes.withColumn("level", F.col("own_level"))
    return (
        _explode_to_tiles(probe_boxes, "a")
        .join(
            _explode_to_tiles(indexed_boxes, "b"),
            ["study_id", "level", "tile_x", "tile_y"],
        )
        .filter("a_level < b_level OR a <= b")
        .withColumn(
            "lon_overlap",
            F.expr("least(a.max_lon, b.max_lon) - greatest(a.min_lon, b.min_lon)"),
        )
        .withColumn(
            "lat_overlap",
            F.expr("least(a.max_lat, b.max_lat) - greatest(a.min_lat, b.min_lat)"),
        )
        .filter("least(lon_overlap, lat_overlap) = 0")
        .selectExpr(
            "study_id",
            "a",
            "b",
            "IF(lon_overlap = lat_overlap, 'corner', 'side') AS contact",
        )
        .distinct()
    )


def _explode_to_tiles(boxes: DataFrame, alias: str) -> DataFrame:
    """Explode each box into one row per tile it intersects at its row's `level`, renaming `box` to `alias`."""
    for tile_col, axis in (("tile_x", "lon"), ("tile_y", "lat")):
        first_tile, last_tile = (
            f"floor(box.{bound}_{axis} / pow(2, level))" for bound in ("min", "max")
        )
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS {tile_col}"
        )
    return boxes.selectExpr(
        "study_id",
        "level",
        "tile_x",
        "tile_y",
        f"box AS {alias}",
        f"own_level AS {alias}_level",
    )
