from pyspark.sql import functions as F

from embergrid.operators.running import with_exclusive_prefix_sum
from embergrid.operators.skew import salted_join
from tests.support import assert_same_rows


def test_salted_join_spreads_hot_key_across_partitions_and_matches_plain_join(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS partner", "id % 100 AS key")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], rows_per_salt=50)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    partition_ids = [
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_exclusive_prefix_sum_carries_across_buckets(spark):
    df = spark.range(-50, 50).selectExpr(
        "id", "abs(id) % 2 AS side", "id * id AS value"
    )
    totals = with_exclusive_prefix_sum(
        df, "before", "value", "id", F.expr("floor(id / 7)"), within=["side"]
    )
    expected = [
        (row_id, sum(prev_id**2 for prev_id in range(row_id - 2, -51, -2)))
        for row_id in range(-50, 50)
    ]
    assert_same_rows(totals.select("id", "before"), expected)
