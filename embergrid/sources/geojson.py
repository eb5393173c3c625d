"""Read and write maps as one GeoJSON FeatureCollection (longitude/latitude) per date, at `date=<date>/map.geojson`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embergrid.sources import storage
from embergrid.sources.tables import empty

MAP_FILE = "map.geojson"
UNDATED = "undated"

_FEATURE_COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['


def write_maps(df: DataFrame, feature: Column, path: str) -> None:
    """Overwrite `path` with one map per `date`, containing each row's `feature`. Empty input produces no maps.

    Dates are written in parallel and line by line, so a whole map is never held in memory.
    """
    date = (
        F.coalesce("date", F.lit(UNDATED)) if "date" in df.columns else F.lit(UNDATED)
    )
    features = df.select(
        date.alias("date"),
        F.to_json(feature, {"ignoreNullFields": False}).alias("feature"),
    )
    window = Window.partitionBy("date").orderBy("feature")
    numbered = features.withColumns(
        {"place": F.row_number().over(window), "next": F.lead("date").over(window)}
    )
    prefix = F.when(F.col("place") == 1, _FEATURE_COLLECTION_PREFIX).otherwise(",")
    line = F.concat(prefix, "feature", F.when(F.isnull("next"), "]}").otherwise(""))
    lines = (
        numbered.select("date", "place", line.alias("line"))
        .sortWithinPartitions("date", "place")
        .drop("place")
    )
    options = {
        "partitionOverwriteMode": "static",
        "maxRecordsPerFile": 0,
        "compression": "none",
    }
    lines.write.save(path, "text", "overwrite", "date", **options)
    for part_file in storage.glob_paths(df.sparkSession, f"{path}/date=*/part-*"):
        storage.rename(
            df.sparkSession, part_file, f"{part_file.rpartition('/')[0]}/{MAP_FILE}"
        )


def write_empty_map(spark: SparkSession, path: str) -> None:
    """Write an undated map with no features, for readers that require a document to exist."""
    storage.create_json(
        spark,
        f"{path}/date={UNDATED}/{MAP_FILE}",
        {"type": "FeatureCollection", "features": []},
    )


def read_maps(spark: SparkSession, path: str) -> DataFrame:
    """Read each map's `date` and `content`. `map_id` is the date as a yyyyMMdd integer, falling back to a hash."""
    if storage.last_glob_match(spark, f"{path}/date=*/{MAP_FILE}") is None:
        return empty(spark, "map_id bigint, date string, content string")
    maps = spark.read.schema("value string, date string").text(
        path, wholetext=True, pathGlobFilter=MAP_FILE
    )
    map_id = (
        "coalesce(try_cast(replace(date, '-') AS bigint), xxhash64(date)) AS map_id"
    )
    return maps.selectExpr(map_id, "date", "value AS content")
