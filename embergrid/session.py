"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single fire or forecast site can skew a join, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feed files are small and expensive to parse: pack more per task and split small tables into more partitions.
    "spark.sql.files.openCostInBytes": "512k",
    # Successive loads and batches generate the same code, so cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str, num_partitions: int | None = None) -> SparkSession:
    """Get or create a session. Master, memory and `spark.checkpoint.dir` are left to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
    if num_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", num_partitions)
        builder = builder.config("spark.default.parallelism", num_partitions)
    return builder.getOrCreate()
