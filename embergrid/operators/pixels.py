"""Fire radiative power (FRP) and pixel statistics: exact where cheap, otherwise approximated with sketches."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from embergrid.functions.clock import week_start
from embergrid.functions.geo import pixel
from embergrid.runtime import materialize, materialize_with_metrics, session_settings

SENSOR_PIXELS_PER_DEGREE = 256
HEAVY_PIXELS_PER_DEGREE = 64

# A KLL sketch of this size (about 100 kB) has a rank error within 0.07% at 99% confidence.
QUANTILE_ACCURACY = 4096
# An HLL sketch with 2**15 registers (32 kB) estimates distinct counts with a standard error of 0.6%.
DISTINCT_PRECISION = 15
# Number of sketches a task holds before falling back to sort-based aggregation. Spark's default is 128.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2048}


def persistent_heat_sources(
    hotspots: DataFrame, min_days: int = 10, weak_frp: float = 5.0
) -> DataFrame:
    """Find likely furnaces and flares: pixels active on at least `min_days` days and mostly below `weak_frp`."""
    daily_stats = hotspots.groupBy(
        *_pixel_columns(SENSOR_PIXELS_PER_DEGREE), F.to_date("date").alias("day")
    ).agg(
        F.count("*").alias("hotspots"),
        F.count_if(F.col("frp") < weak_frp).alias("weak"),
        F.sum("frp").alias("frp"),
    )
    pixel_stats = daily_stats.groupBy("pixel_x", "pixel_y").agg(
        F.expr("count(*) AS active_days"),
        F.expr("string(min(day)) AS first_date"),
        F.expr("string(max(day)) AS last_date"),
        F.expr("sum(hotspots) AS hotspot_count"),
        F.expr("sum(frp) / sum(hotspots) AS avg_frp"),
        F.expr("sum(weak) AS weak"),
    )
    return pixel_stats.filter(
        f"active_days >= {min_days} AND 2 * weak > hotspot_count"
    ).drop("weak")


def heavy_pixels(hotspots: DataFrame, share_divisor: int = 1000) -> DataFrame:
    """Return the heavy hitters: pixels containing at least 1 / `share_divisor` of all hotspots.

    The raster bounds the key cardinality, so counting all pixels in one pass is cheaper than a sketch
    followed by a verification pass. `estimated_count` is therefore exact.
    """
    counts, metrics = materialize_with_metrics(
        hotspots.groupBy(*_pixel_columns(HEAVY_PIXELS_PER_DEGREE)).agg(
            F.count("*").alias("estimated_count")
        ),
        total=F.sum("estimated_count"),
    )
    with_total = counts.withColumn(
        "total_hotspots", F.lit(metrics["total"]).cast("bigint")
    )
    return with_total.filter(f"estimated_count * {share_divisor} >= total_hotspots")


def frp_quantiles(placed: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th FRP percentiles per region, for each date and over `all` dates.

    Each hotspot is added to one sketch per region and date. Season sketches are merged from the daily ones.
    """
    daily = _materialize_sketches(
        placed.groupBy("region_id", "date"),
        F.kll_sketch_agg_double("frp", QUANTILE_ACCURACY),
    )
    seasonal = daily.groupBy("region_id", F.lit("all").alias("date")).agg(
        F.sum("hotspot_count").alias("hotspot_count"),
        F.kll_merge_agg_double("sketch", QUANTILE_ACCURACY),
    )
    quantiles = [
        F.expr(f"kll_sketch_get_quantile_double(sketch, {p / 100}D) AS frp_p{p}")
        for p in (50, 90, 99)
    ]
    return daily.union(seasonal).select(
        "region_id", "date", "hotspot_count", *quantiles
    )


def burned_pixels(placed: DataFrame) -> DataFrame:
    """Estimate weekly and season-to-date distinct burned pixels per region by merging daily HLL sketches."""
    sketch = F.hll_sketch_agg(
        F.xxhash64(*_pixel_columns(SENSOR_PIXELS_PER_DEGREE)), DISTINCT_PRECISION
    )
    season_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("region_id").orderBy("week_start")
    )
    return (
        _materialize_sketches(placed.groupBy("region_id", "date"), sketch)
        .groupBy("region_id", week_start("date").alias("week_start"))
        .agg(
            F.sum("hotspot_count").alias("hotspot_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .withColumn("week_pixels", F.hll_sketch_estimate("sketch"))
        .withColumn("season_pixels", F.hll_sketch_estimate(season_sketch))
        .drop("sketch")
    )


def _materialize_sketches(grouped: GroupedData, sketch: Column) -> DataFrame:
    sketches = grouped.agg(F.count("*").alias("hotspot_count"), sketch.alias("sketch"))
    with session_settings(sketches.sparkSession, _SKETCH_AGG_CONF):
        return materialize(sketches)


def _pixel_columns(per_degree: int) -> list[Column]:
    return [
        pixel("longitude", per_degree).alias("pixel_x"),
        pixel("latitude", per_degree).alias("pixel_y"),
    ]
