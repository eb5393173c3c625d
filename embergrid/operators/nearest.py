"""Exact nearest-neighbour search from points to forecast sites, with no distance limit and no full cross join.

Sites are indexed in a hierarchy of tiles. A branch-and-bound search starts each point at the coarsest tiles
and descends only into those that could contain a site closer than the best one found so far. A dense cluster
of sites therefore adds a few levels to the search rather than one comparison per site.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions.geo import clamp
from embergrid.runtime import literal_rows, materialize

# Maximum number of points, top-level tiles or sites per tile to compare with a row by brute force.
BRUTE_FORCE_THRESHOLD = 64

# Level 0 is a single 512-degree tile; each subsequent level splits a tile into 4 x 4.
_LEVELS = 15
_SQUARED_DISTANCE_SQL = "(latitude - center_lat) * (latitude - center_lat) + (longitude - center_lon) * (longitude - center_lon)"


def nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    key: str,
    threshold: int = BRUTE_FORCE_THRESHOLD,
) -> DataFrame:
    """Return each point's `key` with the `lookup_id` and `url` of its nearest site; empty if there are no sites.

    `points` has a unique `key`, `center_lon` and `center_lat`; `sites` comes from `forecasts.extract_point_metadata`.
    Sites are ranked by squared Euclidean distance in degrees, with ties broken by the lowest `lookup_id`.
    """
    points = points.select(key, "center_lon", "center_lat")
    sites = sites.selectExpr(
        "longitude", "latitude", "lookup_id", "forecast_hourly_url AS url"
    )
    first_points = points.take(threshold + 1)
    if len(first_points) <= threshold:
        candidates = sites.select(
            "*", F.inline(literal_rows(first_points, points.schema))
        )
    else:
        candidates = _find_candidate_sites(points, sites, key, threshold)
    nearest = candidates.groupBy(key).agg(
        F.expr(f"min(struct({_SQUARED_DISTANCE_SQL}, lookup_id, url)) AS site")
    )
    return nearest.select(key, "site.lookup_id", "site.url")


def _find_candidate_sites(
    points: DataFrame, sites: DataFrame, key: str, threshold: int
) -> DataFrame:
    """Join each point to the sites in the leaf tiles that could contain its nearest site."""
    unique_sites = materialize(
        sites.groupBy("longitude", "latitude").agg(
            F.min("lookup_id").alias("lookup_id"),
            F.min_by("url", "lookup_id").alias("url"),
        )
    )
    tiles = materialize(_summarize_tiles(unique_sites))
    levels = (
        tiles.groupBy("level")
        .agg(F.count("*").alias("tiles"), F.max("sites").alias("fullest"))
        .collect()
    )
    leaf_level = min(
        (row.level for row in levels if row.fullest <= threshold),
        default=_LEVELS if levels else 0,
    )
    top_level = max(
        (
            row.level
            for row in levels
            if row.tiles <= threshold and row.level <= leaf_level
        ),
        default=0,
    )

    top_tiles = tiles.filter(f"level = {top_level}")
    candidates = _prune_tiles(
        points.select("*", F.inline(literal_rows(top_tiles.collect(), tiles.schema))),
        key,
    )
    for level in range(top_level + 1, leaf_level + 1):
        children = tiles.filter(f"level = {level}").withColumn(
            "parent", _tile(F.lit(level - 1))
        )
        candidates = _prune_tiles(
            candidates.withColumnRenamed("tile", "parent").join(children, "parent"), key
        )
    return candidates.join(
        unique_sites.withColumn("tile", _tile(F.lit(leaf_level))), "tile"
    )


def _summarize_tiles(sites: DataFrame) -> DataFrame:
    """Return the site count, site bounding box and a representative site's coordinates per level and non-empty tile."""
    return (
        sites.selectExpr("*", f"explode(sequence(0, {_LEVELS})) AS level")
        .groupBy("level", _tile(F.col("level")).alias("tile"))
        .agg(
            F.expr("count(*) AS sites"),
            F.expr("min(longitude) AS west"),
            F.expr("max(longitude) AS east"),
            F.expr("min(latitude) AS south"),
            F.expr("max(latitude) AS north"),
            F.expr("min_by(longitude, lookup_id) AS longitude"),
            F.expr("min_by(latitude, lookup_id) AS latitude"),
        )
    )


def _prune_tiles(point_tile_pairs: DataFrame, key: str) -> DataFrame:
    """For each point, keep the tiles whose bounding box is no farther away than the nearest representative site."""
    lat_distance = F.expr("greatest(south - center_lat, center_lat - north, 0)")
    lon_distance = F.expr("greatest(west - center_lon, center_lon - east, 0)")
    return (
        point_tile_pairs.withColumn(
            "gap", lat_distance * lat_distance + lon_distance * lon_distance
        )
        .withColumn(
            "known", F.min(F.expr(_SQUARED_DISTANCE_SQL)).over(Window.partitionBy(key))
        )
        .filter("gap <= known")
        .select(key, "center_lon", "center_lat", "tile")
    )


def _tile(level: Column) -> Column:
    """Return a row's tile id. Out-of-range coordinates are clamped to edge tiles, whose bounds expand to cover them."""
    tiles_per_degree = F.pow(4, level) / 512
    column = F.floor((clamp(F.col("longitude"), -255, 255) + 256) * tiles_per_degree)
    row = F.floor((clamp(F.col("latitude"), -255, 255) + 256) * tiles_per_degree)
    return column * 4**_LEVELS + row
