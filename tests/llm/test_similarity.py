import random

import pytest
from pyspark.sql import functions as F

from embergrid import runtime
from embergrid.llm import similarity
from tests.llm.corpora import brute_force_components
from tests.support import create_df


class SingleBucketHasher(similarity.SimilarityScheme):
    """Hash all texts to one bucket, so nearly all matches must be found among texts dissimilar to the pivot."""

    percent = 60

    def buckets(self, items):
        return items.selectExpr("item", "signature AS bucket")

    def are_close(self, left, right):
        return left == right

    def with_content(self, texts):
        return texts.withColumn("content", F.col("text"))

    def shingles(self, content):
        return F.split(content, " ").cast("array<bigint>")


@pytest.mark.parametrize("broadcast_rows", [0, runtime.BROADCAST_ROWS])
def test_skewed_bucket_clusters_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(similarity, "_BLOCK_ITEMS", 16)
    monkeypatch.setattr(runtime.broadcast_if_small, "__defaults__", (broadcast_rows,))
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(22), rng.randint(3, 9))) for _ in range(200)]
    shingle_sets += shingle_sets[:20]
    texts_df = create_df(
        spark,
        enumerate(" ".join(map(str, shingles)) for shingles in shingle_sets),
        "place bigint, text string",
    )
    signatures_df = texts_df.groupBy(*similarity.fingerprint("text")).agg(
        F.count("*").alias("copies")
    )
    items_df = runtime.store(
        similarity.assign_item_ids(signatures_df.withColumn("signature", F.lit(0)))
    )
    cluster_ids = dict(
        similarity.cluster_similar_texts(
            texts_df, items_df, SingleBucketHasher()
        ).collect()
    )
    expected = brute_force_components(shingle_sets, 60)
    assert 40 < len(set(expected)) < 180
    assert [cluster_ids[position] for position in range(len(shingle_sets))] == expected
