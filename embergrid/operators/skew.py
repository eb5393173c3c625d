"""Salted joins for skewed join keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.runtime import materialize_with_metrics

ROWS_PER_SALT = 20_000

# A hot key holds more than 1/N of all rows, so there are fewer than N hot keys: few enough to broadcast.
_HOT_KEY_SHARE_DIVISOR = 10_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join on `keys`, salting the hot keys of `left` to distribute their rows across tasks.

    Adaptive query execution splits partitions by byte size, which misses keys with high join fan-out. Rows of
    `right` are replicated only for hot keys. `left` should be distinct and materialized, as it is counted first.
    """
    row_count = left.count()
    skew_threshold = max(rows_per_salt, math.ceil(row_count / _HOT_KEY_SHARE_DIVISOR))
    if row_count <= skew_threshold:
        return left.join(right, keys)
    salt_counts = left.groupBy(keys).agg(
        F.ceil(F.count("*") / skew_threshold).alias("_salts")
    )
    hot_keys, metrics = materialize_with_metrics(
        salt_counts.filter("_salts > 1"), keys=F.count("*")
    )
    if not metrics["keys"]:
        return left.join(right, keys)

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_left = left.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_right = right.join(F.broadcast(hot_keys), keys, "left").withColumn(
        "_salt", all_salts
    )
    # An explicit partition count prevents the salted partitions from being coalesced back into one task.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = salted_left.drop("_salts").repartition(
        num_partitions, *keys, "_salt"
    )
    # Force a sort-merge join, since broadcasting either side would defeat the salting.
    return repartitioned.join(
        salted_right.drop("_salts").hint("merge"), [*keys, "_salt"]
    ).drop("_salt")
