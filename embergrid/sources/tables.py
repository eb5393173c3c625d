"""Readers for the landing tables, and writers for Parquet and CSV output."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from embergrid.sources import storage

# `hotspots` has no entry: feeds differ in their optional columns, so its schema is inferred from the files.
SCHEMAS = {
    "hotspot_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content string",
    "point_lookups": (
        "lookup_id bigint, latitude double, longitude double, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "forecast_responses": "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, body string",
    "map_files": "map_id bigint, published_at timestamp_ntz, content string",
    "state_severity": (
        "week_start date, state string, severity_score double, severity_class string, "
        "hotspot_count bigint, avg_temp double, avg_wind_speed double, avg_humidity double"
    ),
    "state_shapes": "state string, state_name string, outline array<struct<lon: double, lat: double>>",
}

# Preserve whitespace and treat only unquoted empty fields as null, so that values round-trip through CSV.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": "\0", "enforceSchema": False}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landing table `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return spark.read.load(table_path(data_dir, name), "parquet", SCHEMAS.get(name))


def read_documents(
    spark: SparkSession, data_dir: str, name: str, at_a_time: float = 1.0
) -> DataFrame:
    """Read a landing table of whole documents. `at_a_time` is the fraction of the table parsed per batch.

    Documents compress so well that one input split can take many seconds to parse. The table is repartitioned by
    ID if a batch has fewer splits than half the cores; larger tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    has_enough_partitions = df.rdd.getNumPartitions() * at_a_time >= cores / 2
    return df if has_enough_partitions else df.repartition(cores, df.columns[0])


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options: bool | str
) -> DataFrame:
    """Read CSV files with a header. Columns are strings unless `schema` is given, which the header must match."""
    return spark.read.load(path, "csv", schema, **_CSV_READ_OPTIONS, **options)


def read_csv_if_present(
    spark: SparkSession, path: str | None, schema: str
) -> DataFrame:
    """Read `path` with `read_csv`, or return an empty DataFrame if it is unset or does not exist."""
    return (
        read_csv(spark, path, schema)
        if path and storage.exists(spark, path)
        else empty(spark, schema)
    )


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite `path` with CSV files that have a header, and return the number of rows written."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.save(
        path, "csv", "overwrite", **_CSV_OPTIONS
    )
    return observation.get["rows"]


def write_parquet(rows: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Overwrite `path` and return the table read back, with the same column order and types."""
    rows.write.save(
        path, "parquet", "overwrite", split_by, partitionOverwriteMode="static"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
