"""Cluster exact and near-duplicate texts using signatures that hash likely matches to the same bucket.

The result is the same as comparing all pairs of close signatures in every bucket, without enumerating those pairs:

1. Exact duplicates are collapsed into a single item.
2. Each item is compared with the pivot of each of its buckets, and matches are merged with union-find. This resolves
   almost all of a near-duplicate cluster in linear time.
3. When a pivot has many items outside its largest component (`strays`), those with too many unique shingles are
   pruned. This resolves texts that only share a passage, also in linear time.
4. The remaining items outside the largest component are compared with items of other components, in blocks of
   bounded size. Each is represented by its shingle difference from the pivot, which is small for near duplicates.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.llm.steps import get_fixed_partition_count, materialize
from embergrid.llm.union_find import union_find
from embergrid.runtime import broadcast_if_small

FINGERPRINT_COLUMNS = ["hash", "checksum"]

_BLOCK_ITEMS = 256
_MEMBER_KEY = ["pivot", "item"]


def fingerprint(text: Column | str) -> list[Column]:
    """Return the columns of the 96-bit fingerprint used to detect exact duplicates."""
    return [F.xxhash64(text).alias("hash"), F.crc32(text).alias("checksum")]


class SimilarityScheme(ABC):
    """Bucketing and comparison strategy. Texts match if their shingles' Jaccard similarity is at least `percent`%."""

    percent: int
    # With at most this many items outside a pivot's largest component, comparing them is cheaper than pruning.
    few_strays = 16

    @abstractmethod
    def buckets(self, items: DataFrame) -> DataFrame:
        """Return one row per `item` and `bucket` that its `signature` maps to."""

    @abstractmethod
    def are_close(self, left: Column, right: Column) -> Column:
        """Return whether two signatures form a candidate pair. Close signatures must share a bucket."""

    @abstractmethod
    def with_content(self, texts: DataFrame) -> DataFrame:
        """Add `content`, the representation of `text` that is shuffled for comparison."""

    @abstractmethod
    def shingles(self, content: Column) -> Column:
        """Return an array of the 64-bit hashes of all shingles in `content`."""


def assign_item_ids(distinct_texts: DataFrame) -> DataFrame:
    """Add an `item` ID to distinct texts with a `copies` count. The result must be materialized before use.

    The lowest ID in a bucket is its pivot. Frequent texts get lower IDs, as they are the likeliest cluster centres.
    """
    return distinct_texts.selectExpr(
        "*",
        "monotonically_increasing_id() - shiftleft(floor(log2(copies)), 56) AS item",
    )


def cluster_similar_texts(
    occurrences: DataFrame, items: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Return the `place` of each candidate duplicate and the `first` place in its connected component.

    `occurrences` has a `text` and a sortable `place`, and is scanned once. `items` has one row per distinct text to
    cluster, with its ID from `assign_item_ids`, its `FINGERPRINT_COLUMNS` and its `signature`.
    """
    members, metrics = _get_bucket_members(scheme.buckets(items))

    compared_ids = members.selectExpr(
        "explode(array(pivot, item)) AS item", "true AS is_compared"
    ).distinct()
    flagged_items = items.join(
        broadcast_if_small(compared_ids, 2 * metrics["rows"]), "item", "left"
    )
    candidates, metrics = materialize(flagged_items.filter("copies > 1 OR is_compared"))
    lookup = broadcast_if_small(
        candidates.select(*FINGERPRINT_COLUMNS, "item", "is_compared"), metrics["rows"]
    )
    matched = occurrences.select("place", "text", *fingerprint("text")).join(
        lookup, FINGERPRINT_COLUMNS
    )
    matched, _ = materialize(
        matched.selectExpr("item", "place", "if(is_compared, text, NULL) AS text")
    )

    texts = matched.filter("text IS NOT NULL").select("item", "text").distinct()
    contents, _ = materialize(
        scheme.with_content(texts)
        .join(candidates, "item")
        .select("item", "signature", "content")
    )
    components = _find_components(
        _compare_with_pivots(members, contents, scheme), scheme
    )

    labelled = _with_component(
        matched.select("item", "place"), components, metrics["rows"]
    )
    first_positions, _ = materialize(
        labelled.groupBy("component").agg(F.min("place").alias("first"))
    )
    return labelled.join(
        broadcast_if_small(first_positions, metrics["rows"]), "component"
    ).select("place", "first")


def _get_bucket_members(buckets: DataFrame) -> tuple[DataFrame, dict]:
    """Pair each `item` with the `pivot` (lowest item) of each of its buckets, excluding self-pairs."""
    ranges = buckets.groupBy("bucket").agg(
        F.min("item").alias("pivot"), F.max("item").alias("last")
    )
    shared_buckets, metrics = materialize(ranges.filter("pivot < last").drop("last"))
    members = buckets.join(
        broadcast_if_small(shared_buckets, metrics["rows"]), "bucket"
    )
    return materialize(
        members.filter("pivot < item").select("pivot", "item").distinct()
    )


def _compare_with_pivots(
    members: DataFrame, contents: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Compute each member's `size`, its shingles `added` and `lost` relative to the pivot, and a `linked` flag."""
    pairs = members.join(contents, "item").join(
        contents.toDF("pivot", "pivot_signature", "pivot_content"), "pivot"
    )
    shingled = pairs.select(
        "*",
        scheme.shingles(F.col("content")).alias("own"),
        scheme.shingles(F.col("pivot_content")).alias("other"),
    )
    diffs = shingled.selectExpr(
        "*",
        "bigint(size(array_distinct(own))) AS size",
        "array_except(own, other) AS added",
        "array_except(other, own) AS lost",
    )
    is_similar = F.expr(
        f"100 * (size - size(added)) >= {scheme.percent} * (size + size(lost))"
    )
    is_linked = is_similar & scheme.are_close(
        F.col("signature"), F.col("pivot_signature")
    )
    return diffs.select(
        "pivot", "item", "signature", "size", "added", "lost", is_linked.alias("linked")
    )


def _find_components(comparisons: DataFrame, scheme: SimilarityScheme) -> DataFrame:
    """Return the connected `component` of each linked item (`vertex`).

    Unresolved members are identified on narrow tables, and shingles are joined back only for those members.
    """
    members, metrics = materialize(comparisons, unlinked=F.count_if(~F.col("linked")))
    pivot_components = union_find(
        members.filter("linked").selectExpr("pivot AS a", "item AS b")
    )
    max_vertices = 2 * metrics["rows"]
    if not metrics["unlinked"]:
        return pivot_components
    labelled = _with_component(
        members.selectExpr(*_MEMBER_KEY, "size", "0L AS private"),
        pivot_components,
        max_vertices,
    )
    unresolved, metrics = _filter_mixed_groups(labelled)
    if (metrics["most_strays"] or 0) > scheme.few_strays:
        unresolved, metrics = _filter_mixed_groups(
            _prune_candidates(unresolved, metrics["rows"], members, scheme)
        )
    candidates = members.drop("size").join(
        broadcast_if_small(unresolved, metrics["rows"]), _MEMBER_KEY
    )
    merged = union_find(_find_cross_component_links(candidates, scheme))
    relabelled = _with_component(
        pivot_components.toDF("vertex", "item"), merged, max_vertices
    )
    return relabelled.select(merged.columns).union(merged).distinct()


def _filter_mixed_groups(members: DataFrame) -> tuple[DataFrame, dict]:
    """Keep members of multi-component pivots, adding the `largest` component and the count outside it (`strays`)."""
    component_sizes = members.groupBy("pivot", "component").count().groupBy("pivot")
    pivot_stats = component_sizes.agg(
        F.expr("max(struct(count, component)).component AS largest"),
        F.expr("sum(count) - max(count) AS strays"),
        F.expr("sum(count) AS members"),
    )
    pivot_stats, metrics = materialize(pivot_stats.filter("strays > 0"))
    return materialize(
        members.join(broadcast_if_small(pivot_stats, metrics["rows"]), "pivot"),
        most_strays=F.max("strays"),
    )


def _prune_candidates(
    unresolved: DataFrame, count: int, members: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Filter the `count` unresolved members to possible matches, with their known unique shingle count (`private`).

    Two sets of sizes a and b match if their symmetric difference is at most (100 - percent) / (100 + percent) of
    a + b. Shingles unique to a member consume its share of that budget, and the remainder is its slack.
    """
    large_groups = broadcast_if_small(
        unresolved.filter(F.col("strays") > scheme.few_strays), count
    )
    group_members = members.join(large_groups, _MEMBER_KEY, "left_semi").repartition(
        get_fixed_partition_count(members), *_MEMBER_KEY
    )
    by_shingle = group_members.select(
        *_MEMBER_KEY, F.explode("added").alias("shingle")
    ).groupBy("pivot", "shingle")
    unique_shingles = by_shingle.agg(
        F.min("item").alias("item"), F.count("*").alias("holders")
    ).filter("holders = 1")
    unique_counts = broadcast_if_small(
        unique_shingles.groupBy(_MEMBER_KEY).agg(F.count("*").alias("private")), count
    )
    member_stats, _ = materialize(
        unresolved.drop("private")
        .join(unique_counts, _MEMBER_KEY, "left")
        .fillna(0, "private")
    )
    slack = F.expr(f"{100 - scheme.percent} * size - {100 + scheme.percent} * private")
    max_slack, metrics = materialize(
        member_stats.groupBy("pivot").agg(F.max(slack).alias("most_slack"))
    )
    candidates = member_stats.join(
        broadcast_if_small(max_slack, metrics["rows"]), "pivot"
    ).filter(slack + F.col("most_slack") >= 0)
    return materialize(candidates.select(*_MEMBER_KEY, "size", "private", "component"))[
        0
    ]


def _find_cross_component_links(
    members: DataFrame, scheme: SimilarityScheme
) -> DataFrame:
    """Return the component pairs (`a`, `b`) that have matching members under the same pivot."""
    join_keys = ["pivot", "stray_block", "member_block"]

    def partition_into_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        own_block = (
            f"pmod(xxhash64(item), ceil({side}s / {_BLOCK_ITEMS})) AS {side}_block"
        )
        other_blocks = f"explode(sequence(0, ({other_side}s - 1) DIV {_BLOCK_ITEMS})) AS {other_side}_block"
        blocked = rows.selectExpr(
            "*", "concat(added, lost) AS difference", own_block, other_blocks
        )
        return blocked.repartition(get_fixed_partition_count(rows), *join_keys).alias(
            side
        )

    def are_similar(diff_overlap: str) -> Column:
        # The symmetric difference of two sets equals the symmetric difference of their diffs against the pivot.
        distance = f"bigint(size(stray.difference) + size(member.difference) - 2 * {diff_overlap})"
        return F.expr(
            f"{100 + scheme.percent} * {distance} <= {100 - scheme.percent} * (stray.size + member.size)"
        )

    minority_members = partition_into_blocks(
        members.filter("component <> largest"), "stray", "member"
    )
    all_members = partition_into_blocks(members, "member", "stray")
    is_candidate_pair = (
        F.expr(
            "member.component = member.largest OR member.component < stray.component"
        )
        & are_similar(
            "least(size(stray.difference) - stray.private, size(member.difference) - member.private)"
        )
        & scheme.are_close(F.col("stray.signature"), F.col("member.signature"))
    )
    is_linked = F.when(
        is_candidate_pair,
        are_similar("size(array_intersect(stray.difference, member.difference))"),
    )
    pairs = minority_members.join(all_members.hint("merge"), join_keys).filter(
        is_linked
    )
    return pairs.selectExpr("stray.component AS a", "member.component AS b").distinct()


def _with_component(
    rows: DataFrame, components: DataFrame, max_vertices: int
) -> DataFrame:
    """Add each `item`'s `component`, defaulting to its own ID. `max_vertices` bounds the size of `components`."""
    labelled = rows.join(
        broadcast_if_small(components.toDF("item", "component"), max_vertices),
        "item",
        "left",
    )
    return labelled.withColumn("component", F.coalesce("component", "item"))
