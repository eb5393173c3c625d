"""Distributed prefix sums for data too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_col: str,
    bucket: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`: the sum of `value_col` over rows in the same `within` group with a lower `order_col`.

    `order_col` must be unique per group. `bucket` splits it into contiguous ranges, so it must be non-decreasing
    in `order_col`. Buckets are summed in parallel, and only their totals are combined to compute offsets.
    """
    keys = [*within, "_run"]
    bucketed = df.withColumn("_run", bucket)
    bucket_totals = bucketed.groupBy(keys).agg(F.sum(value_col).alias("_total"))
    bucket_offset = F.sum("_total").over(
        Window.partitionBy(*within).orderBy("_run")
    ) - F.col("_total")
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy(keys).orderBy(order_col)
    ) - F.col(value_col)
    offsets = bucket_totals.select(*keys, bucket_offset.alias("_offset"))
    return bucketed.join(offsets, keys).select(
        *df.columns, (F.col("_offset") + local_prefix_sum).alias(output_col)
    )
