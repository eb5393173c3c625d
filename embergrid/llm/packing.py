"""Pack document pieces into as few fixed-length sequences as possible using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing. Nearly
full bins are final. Underfull bins become the items of the next level, which merges several groups, until one
group remains. Packing uses only the lengths; the pieces are joined to their assignments at the end.
"""

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.llm.pieces import SEQUENCE_TOKENS
from embergrid.llm.steps import materialize
from embergrid.runtime import broadcast_if_small

# Number of groups that feed into one group at the next level.
_FAN_IN = 4


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_items: int = 50_000,
    fill_threshold: float = 0.98,
) -> DataFrame:
    """Add `sequence_id` and `offset` so that the pieces of each sequence are contiguous from offset 0.

    Only `length` is read. Duplicate rows are separate pieces, and equal lengths are placed in their stored order. A
    piece whose length is null or not between 1 and `capacity` is assigned nulls. Empty input gives empty output.

    Each task packs about `group_items` items. Bins with a fill ratio below `fill_threshold` are carried over to the
    next level, emptiest first, up to that level's size limit; the rest become sequences unchanged.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    indexed, counts = materialize(
        unassigned.selectExpr(
            "struct(*) AS row", "monotonically_increasing_id() AS item"
        )
    )
    items = indexed.selectExpr("item", "bigint(row.length) AS length").filter(
        F.col("length").between(1, capacity)
    )
    assignments = _assign_bins(
        items, counts["rows"], capacity, group_items, fill_threshold
    )
    joined = indexed.join(
        broadcast_if_small(assignments, counts["rows"]), "item", "left"
    )
    return joined.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's `token_ids` and its `pieces` (`doc_id`, `offset` and `length`) for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "token_ids"))
    ).alias("members")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "members.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.transform("members", lambda piece: piece.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Put each item into the fullest bin that fits it. Return bin ids (each bin's first item index) and offsets."""
    bin_ids, offsets, open_bins = [], [], []
    for item, length in enumerate(lengths):
        best_fit = bisect_left(open_bins, (length,))
        remaining, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, item)
        )
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bin_ids, offsets


def _assign_bins(
    items: DataFrame,
    n_items: int,
    capacity: int,
    group_items: int,
    fill_threshold: float,
) -> DataFrame:
    """Return the final `bin` and `offset` of each `item`. A bin takes the id of its first item."""
    n_groups = max(1, math.ceil(n_items / group_items))
    max_carryover = group_items // _FAN_IN if n_groups > 1 else 0

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bin_indices, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_loads = np.bincount(bin_indices, lengths, len(item_ids)).astype(np.int64)
        underfull = np.flatnonzero(
            (bin_loads > 0) & (bin_loads < fill_threshold * capacity)
        )
        emptiest = underfull[
            np.argsort(bin_loads[underfull], kind="stable")[:max_carryover]
        ]
        residual = np.zeros_like(bin_loads)
        residual[emptiest] = bin_loads[emptiest]
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bin_indices],
                "offset": offsets,
                "residual": residual,
            }
        )

    grouped = items.withColumn(
        "group", F.pmod(F.xxhash64("item"), F.lit(n_groups))
    ).groupBy("group")
    packed = grouped.applyInArrow(
        pack_group, "item bigint, bin bigint, offset bigint, residual bigint"
    )
    packed, counts = materialize(packed, underfull=F.count_if(F.col("residual") > 0))
    if not counts["underfull"]:
        return packed.drop("residual")
    underfull = packed.filter("residual > 0").selectExpr(
        "bin AS item", "residual AS length"
    )
    merged_bins = _assign_bins(
        underfull, counts["underfull"], capacity, group_items, fill_threshold
    ).toDF("bin", "host", "shift")
    joined = packed.join(
        broadcast_if_small(merged_bins, counts["underfull"]), "bin", "left"
    )
    return joined.selectExpr(
        "item", "coalesce(host, bin) AS bin", "offset + coalesce(shift, 0) AS offset"
    )
