"""Read a landed table in incremental loads or as a stream to backfill its history in bounded batches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from embergrid.runtime import scratch_folder
from embergrid.sources.tables import read_table, table_path

NUM_LOADS = 3


def compute_load_boundaries(
    df: DataFrame, arrival_col: str, num_loads: int
) -> list[str]:
    """Return upper bounds on `arrival_col` for up to `num_loads` similarly sized loads. The last is its maximum."""
    quantiles = [i / num_loads for i in range(1, num_loads + 1)]
    cutoffs = F.slice(
        F.percentile_approx(arrival_col, quantiles, 100), 1, num_loads - 1
    )
    [(bounds,)] = df.agg(
        F.array_distinct(F.array_append(cutoffs, F.max(arrival_col))).cast(
            "array<string>"
        )
    ).collect()
    return bounds or []


def filter_arrival_range(
    df: DataFrame, arrival_col: str, after: str | None, until: str | None = None
) -> DataFrame:
    """Filter to the range (`after`, `until`], with bounds from `compute_load_boundaries`. None means unbounded."""
    data_type = df.schema[arrival_col].dataType
    if after is not None:
        df = df.filter(F.col(arrival_col) > F.lit(after).cast(data_type))
    return (
        df
        if until is None
        else df.filter(F.col(arrival_col) <= F.lit(until).cast(data_type))
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from `path`."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files whose modification time is more than a week older than the latest file's.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_table_as_stream(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = NUM_LOADS
) -> DataFrame:
    """Read a table as a stream of approximately `num_batches` micro-batches.

    Micro-batches consume whole files. A table with enough files is read in place. Otherwise it is first copied
    to the shared directory as files small enough to spread each batch across all cores.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = scratch_folder(spark, name)
        records_per_file = math.ceil(
            df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", records_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, df.schema, math.ceil(len(df.inputFiles()) / num_batches)
    )
