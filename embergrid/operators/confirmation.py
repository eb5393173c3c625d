"""Confirm detections against nearby detections from other sensors, without an all-pairs comparison in large fires.

One match per sensor is sufficient. Space and time are partitioned into blocks, and each detection is replicated to
every block within range. Blocks with a bounded row count are resolved locally after a single shuffle.

In skewed blocks, each sensor's detections are aggregated into small space-time boxes, each with its bounds and one
representative member (the witness). A detection is joined only to the surrounding boxes: a witness within range
confirms it, and boxes whose bounds are out of range are pruned. The few unresolved boxes are subdivided until they
are small enough for pairwise comparison.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions.geo import EARTH_RADIUS_KM, within_km
from embergrid.operators.cleaning import DETECTION_KEY
from embergrid.operators.skew import salted_join
from embergrid.runtime import broadcast_if_small, materialize_with_metrics, store

# Boxes with at most this many members are searched exhaustively.
SMALL_GROUP_LIMIT = 256
# A block is skewed if its row count, including replicas, exceeds this multiple of the small group limit.
_BOXES_PER_BLOCK = 16
# Target number of replicated rows per task; sorting them takes a few hundred megabytes.
VISITS_PER_TASK = 450_000

# A top-level box is 1/128 degree by 64 minutes; each level splits all three axes in four.
_BOXES_PER_DEGREE = 128
_BOX_MINUTES = 64
_LEVELS = 16

_PROBE_COLUMNS = ("latitude", "longitude", "minute")
_WITNESS_COLUMNS = ("witness_lat", "witness_lon", "witness_minute")
_BOUNDS_COLUMNS = (
    "west",
    "east",
    "south",
    "north",
    "first_minute",
    "last_minute",
    "lon_reach",
)
_EPOCH_MINUTE_EXPR = (
    "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', timestamp) AS minute"
)


@dataclass(frozen=True)
class ProximityThresholds:
    """Maximum distance and time difference for a confirming detection. Longitudes don't wrap at the date line."""

    km: float = 1.0
    minutes: int = 60

    @property
    def degrees(self) -> float:
        """The distance threshold in degrees of latitude, with a margin for floating-point error."""
        return math.degrees(self.km / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-12

    @property
    def part_sizes(self) -> dict[str, float]:
        """A quarter of the block size per axis. Blocks are large enough that most detections map to one or two."""
        degrees = 2 * max(self.degrees, 1 / _BOXES_PER_DEGREE)
        return {
            "longitude": 1.5 * degrees,
            "latitude": degrees,
            "minute": 4.0 * max(self.minutes, _BOX_MINUTES),
        }

    def lon_reach(self, latitude: Column) -> Column:
        """Return the distance threshold in degrees of longitude at `latitude`."""
        sine = math.sin(math.radians(self.degrees)) / F.abs(F.cos(F.radians(latitude)))
        return F.when(sine < 1, F.degrees(F.asin(sine))).otherwise(180.0)

    def reaches(self, other_lat: Column, other_lon: Column) -> Column:
        lat = F.col("latitude")
        in_lat_band = F.abs(lat - other_lat) <= self.degrees
        return in_lat_band & within_km(
            lat - other_lat, F.col("longitude") - other_lon, lat, other_lat, self.km
        )

    def holds_for_witness(self, box: Column) -> Column:
        in_time_range = F.abs(F.col("minute") - box.witness_minute) <= self.minutes
        return in_time_range & self.reaches(box.witness_lat, box.witness_lon)

    def may_hold_in_box(self, box: Column) -> Column:
        lat, lon = F.col("latitude"), F.col("longitude")
        lat_gap = F.greatest(box.south - lat, lat - box.north, F.lit(0))
        lon_gap = F.greatest(box.west - lon, lon - box.east, F.lit(0))
        in_time_range = F.col("minute").between(
            box.first_minute - self.minutes, box.last_minute + self.minutes
        )
        in_spatial_range = (lat_gap <= self.degrees) & (lon_gap <= box.lon_reach)
        max_abs_lat = F.greatest(F.abs(box.south), F.abs(box.north))
        return (
            in_time_range
            & in_spatial_range
            & within_km(lat_gap, lon_gap, lat, max_abs_lat, self.km * (1 + 1e-9))
        )


def count_confirmations(
    hotspots: DataFrame,
    proximity: ProximityThresholds = ProximityThresholds(),
    group_limit: int = SMALL_GROUP_LIMIT,
) -> DataFrame:
    """For each distinct detection, count the other sources with a detection within the `proximity` thresholds."""
    detections = store(hotspots.select(*DETECTION_KEY))
    replicas = _replicate_to_blocks(detections, proximity)
    block_sizes = replicas.groupBy("block").count()
    skewed, metrics = materialize_with_metrics(
        block_sizes.filter(f"count > {group_limit * _BOXES_PER_BLOCK}").select("block"),
        blocks=F.count("*"),
    )
    skewed = broadcast_if_small(skewed, metrics["blocks"])
    # Adaptive execution never splits aggregation partitions, so a fixed partition count would spill as data grows.
    cores = hotspots.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(replicas.count() / VISITS_PER_TASK))
    counts = _count_in_blocks(
        replicas.join(skewed, "block", "left_anti"), proximity, num_partitions
    )
    if metrics["blocks"]:
        counts = counts.unionByName(
            _count_by_boxes(
                replicas.join(skewed, "block", "left_semi"), proximity, group_limit
            )
        )
    count_expr = "int(coalesce(count, 0)) AS confirming_sources"
    return counts.selectExpr(
        "source_api", "latitude", "longitude", "timestamp", count_expr
    )


def _replicate_to_blocks(
    detections: DataFrame, proximity: ProximityThresholds
) -> DataFrame:
    """Replicate each detection to every `block` in which it could confirm another, including its own."""
    radius = {
        "longitude": proximity.lon_reach(F.col("latitude")),
        "latitude": proximity.degrees,
        "minute": proximity.minutes,
    }
    replicas = detections.selectExpr("*", _EPOCH_MINUTE_EXPR)
    for axis, size in proximity.part_sizes.items():
        first, last = (
            _block_index(F.col(axis) + sign * radius[axis], size) for sign in (-1, 1)
        )
        replicas = replicas.withColumn(
            f"block_{axis}", F.explode_outer(F.sequence(first, last))
        )
    return replicas.select(
        F.xxhash64(*[f"block_{axis}" for axis in proximity.part_sizes]).alias("block"),
        *DETECTION_KEY,
    )


def _block_index(position: Column, part_size: float) -> Column:
    return F.shiftright(F.floor(position / part_size), 2)


def _is_own_block(proximity: ProximityThresholds) -> Column:
    """Check whether a replica is in its detection's own block. Blocks with colliding hashes are treated as one."""
    return F.col("block") == F.xxhash64(
        *[
            _block_index(F.col(axis), size)
            for axis, size in proximity.part_sizes.items()
        ]
    )


def _count_in_blocks(
    replicas: DataFrame, proximity: ProximityThresholds, num_partitions: int
) -> DataFrame:
    """Return the distinct detections located in the given blocks, each with its `count` of confirming sources.

    A scan groups detections by source and timestamp. Only other sources' scans within the time threshold are
    searched, and each search stops at the first match.
    """
    # Adding zero normalises -0.0 to 0.0, so the two deduplicate as one coordinate.
    points = F.expr(
        "collect_set(struct(latitude + 0 AS latitude, longitude + 0 AS longitude)) AS places"
    )
    by_block = replicas.repartition(num_partitions, "block")
    scans = (
        by_block.groupBy("block", "source_api", "timestamp")
        .agg(points)
        .selectExpr("*", _EPOCH_MINUTE_EXPR)
    )
    block_scans = F.collect_list(F.struct("source_api", "minute", "places")).over(
        Window.partitionBy("block")
    )

    def is_candidate(scan: Column) -> Column:
        return (F.abs(scan.minute - F.col("minute")) <= proximity.minutes) & (
            scan.source_api != F.col("source_api")
        )

    def has_match(scan: Column) -> Column:
        return F.exists(
            scan.places,
            lambda point: proximity.reaches(point.latitude, point.longitude),
        )

    probes = scans.withColumn("candidates", block_scans).withColumn(
        "candidates", F.filter("candidates", is_candidate)
    )
    detections = probes.selectExpr("*", "inline(places)").filter(
        _is_own_block(proximity)
    )
    sources = F.array_distinct(F.filter("candidates", has_match).source_api)
    return detections.select(*DETECTION_KEY, F.size(sources).alias("count"))


def _count_by_boxes(
    replicas: DataFrame, proximity: ProximityThresholds, group_limit: int
) -> DataFrame:
    """Compute the same counts as `_count_in_blocks` for blocks of any size, distributing each across tasks."""
    deduplicated = (
        replicas.selectExpr("*", _EPOCH_MINUTE_EXPR)
        .groupBy(*DETECTION_KEY)
        .agg(F.bool_or(_is_own_block(proximity)).alias("at_home"))
    )
    detections = store(
        deduplicated.selectExpr(
            "*", "monotonically_increasing_id() AS id", _EPOCH_MINUTE_EXPR
        )
    )
    probes = detections.filter("at_home")

    confirmed = []
    candidates = _join_top_level_boxes(
        probes, _summarize_boxes(_as_witnesses(detections, 0), proximity), proximity
    )
    for level in range(_LEVELS + 1):
        results = store(_evaluate_candidate_boxes(candidates, proximity))
        [(num_unresolved, max_members)] = (
            results.selectExpr("inline(open_boxes)")
            .agg(F.count("*"), F.max("members"))
            .collect()
        )
        confirmed.append(results.filter("confirmed").select("id", "other"))
        if not num_unresolved:
            break
        unresolved = results.selectExpr(
            "id", "probe.*", "other", "explode(open_boxes.box) AS box"
        )
        if level:
            # Below the top level, a detection has one row per source and parent box, and any of them may have matched.
            unresolved = unresolved.join(confirmed[-1], ["id", "other"], "left_anti")
        unresolved_boxes = broadcast_if_small(
            unresolved.select("other", "box"), num_unresolved
        )
        members = _as_witnesses(detections, level).join(
            unresolved_boxes, ["other", "box"], "left_semi"
        )
        if max_members <= group_limit or level == _LEVELS:
            pairs = salted_join(unresolved, members, ["other", "box"])
            confirmed.append(
                pairs.filter(proximity.holds_for_witness(F.struct(*_WITNESS_COLUMNS)))
                .select("id", "other")
                .distinct()
            )
            break
        boxes = _summarize_boxes(
            members.withColumnRenamed("box", "key").withColumn(
                "box", _box_key(level + 1)
            ),
            proximity,
            "key",
        )
        candidates = salted_join(
            unresolved.withColumnRenamed("box", "key"),
            _collect_boxes_by_key(boxes),
            ["other", "key"],
        )

    counts = (
        reduce(DataFrame.union, confirmed)
        .repartition("id")
        .distinct()
        .groupBy("id")
        .count()
    )
    return probes.join(counts, "id", "left").select(*DETECTION_KEY, "count")


def _as_witnesses(detections: DataFrame, level: int) -> DataFrame:
    return detections.selectExpr(
        "source_api AS other",
        "id AS witness_id",
        "latitude AS witness_lat",
        "longitude AS witness_lon",
        "minute AS witness_minute",
    ).withColumn("box", _box_key(level))


def _box_key(level: int) -> Column:
    """Return the hash key of a witness's box at `level`. Collisions merge boxes but do not affect correctness."""
    per_degree = _BOXES_PER_DEGREE * 4**level
    per_minute = 4**level / _BOX_MINUTES
    lon = F.col("witness_lon")
    lat = F.col("witness_lat")
    minute = F.col("witness_minute")
    return F.xxhash64(
        F.floor(lon * per_degree),
        F.floor(lat * per_degree),
        F.floor(minute * per_minute),
    )


def _summarize_boxes(
    witnesses: DataFrame, proximity: ProximityThresholds, *extra_keys: Column | str
) -> DataFrame:
    """Compute the member count, bounds, one witness and longitude search radius per source and box."""
    boxes = witnesses.groupBy("box", "other", *extra_keys).agg(
        F.expr("count(*) AS members"),
        F.expr("min(witness_lon) AS west"),
        F.expr("max(witness_lon) AS east"),
        F.expr("min(witness_lat) AS south"),
        F.expr("max(witness_lat) AS north"),
        F.expr("min(witness_minute) AS first_minute"),
        F.expr("max(witness_minute) AS last_minute"),
        *[F.min_by(name, "witness_id").alias(name) for name in _WITNESS_COLUMNS],
    )
    return boxes.withColumn(
        "lon_reach", proximity.lon_reach(F.expr("greatest(abs(south), abs(north))"))
    )


def _join_top_level_boxes(
    detections: DataFrame, boxes: DataFrame, proximity: ProximityThresholds
) -> DataFrame:
    """Join detections to other sources' boxes, replicating each box to every block within range.

    The join key splits each block by source and in four along each axis, so that in a dense fire a detection is
    joined only to the other sources' boxes immediately around it.
    """
    bounds = {
        "longitude": ("west - lon_reach", "east + lon_reach"),
        "latitude": (f"south - {proximity.degrees}D", f"north + {proximity.degrees}D"),
        "minute": (
            f"first_minute - {proximity.minutes}",
            f"last_minute + {proximity.minutes}",
        ),
    }
    for axis, size in proximity.part_sizes.items():
        index, first, last = (
            f"floor(({value}) / {size}D)" for value in (axis, *bounds[axis])
        )
        detections = detections.selectExpr(
            "*", f"{index} AS part_{axis}", f"{index} >> 2 AS block_{axis}"
        )
        boxes = boxes.selectExpr(
            "*", f"{first} AS first_part_{axis}", f"{last} AS last_part_{axis}"
        )
        block_range = f"sequence(first_part_{axis} >> 2, last_part_{axis} >> 2)"
        boxes = boxes.selectExpr("*", f"explode({block_range}) AS block_{axis}")

    block_cols, part_cols = (
        [f"{prefix}_{axis}" for axis in bounds] for prefix in ("block", "part")
    )
    block_sources = detections.select(*block_cols, "source_api").distinct()
    sources, metrics = materialize_with_metrics(
        block_sources.groupBy(block_cols).agg(
            F.collect_list("source_api").alias("sources")
        ),
        blocks=F.count("*"),
    )
    boxes = boxes.join(broadcast_if_small(sources, metrics["blocks"]), block_cols)
    boxes = boxes.selectExpr("*", "explode(array_remove(sources, other)) AS asking")
    for axis in bounds:
        first = f"greatest(first_part_{axis}, 4 * block_{axis})"
        last = f"least(last_part_{axis}, 4 * block_{axis} + 3)"
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS part_{axis}"
        )

    def with_join_key(df: DataFrame, source_col: str) -> DataFrame:
        return df.withColumn("key", F.xxhash64(*part_cols, source_col)).drop(
            *block_cols, *part_cols
        )

    candidates = salted_join(
        with_join_key(detections, "source_api"),
        _collect_boxes_by_key(with_join_key(boxes, "asking")),
        ["key"],
    )
    return candidates.filter("source_api <> other")


def _collect_boxes_by_key(boxes: DataFrame) -> DataFrame:
    """Collect `boxes` into one array per `key` and source. The key's space-time extent bounds the array size."""
    return boxes.groupBy("key", "other").agg(
        F.collect_list(
            F.struct("box", "members", *_BOUNDS_COLUMNS, *_WITNESS_COLUMNS)
        ).alias("boxes")
    )


def _evaluate_candidate_boxes(
    candidates: DataFrame, proximity: ProximityThresholds
) -> DataFrame:
    """Flag each candidate row as confirmed if a witness matches; otherwise list the boxes that may still match."""
    evaluated = candidates.withColumn(
        "confirmed", F.exists("boxes", proximity.holds_for_witness)
    )
    unresolved_boxes = F.filter(
        "boxes", lambda box: (box.members > 1) & proximity.may_hold_in_box(box)
    )
    is_unconfirmed = ~F.col("confirmed")
    return evaluated.select(
        "id",
        "other",
        "confirmed",
        F.when(is_unconfirmed, F.struct(*_PROBE_COLUMNS)).alias("probe"),
        F.when(
            is_unconfirmed,
            F.transform(
                unresolved_boxes,
                lambda box: box.dropFields(*_BOUNDS_COLUMNS, *_WITNESS_COLUMNS),
            ),
        ).alias("open_boxes"),
    )
