import random
from collections import defaultdict
from itertools import product

import pytest

from embergrid.operators.components import (
    Linkage,
    connected_components,
    label_cells,
    decode_node_id,
)
from tests.support import reference_connected_components, create_df


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_long_chain_star_and_small_components_match_reference(spark, edges_per_task):
    rng = random.Random(2)
    chain = rng.sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 1400))]
    edges += [tuple(rng.sample(range(-200, 0), 2)) for _ in range(80)] * 2
    neighbors = defaultdict(list)
    for a, b in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    components_df = connected_components(
        create_df(spark, [*edges, (7000, 7000)], "a bigint, b bigint"), edges_per_task
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        reference_connected_components(neighbors, neighbors.get).items()
    )


@pytest.mark.parametrize(
    "linkage, share",
    [
        (Linkage(corners=True, days=0, tile_cells=4, tile_days=2), 0.35),
        (Linkage(corners=False, days=0, tile_cells=5, tile_days=1), 0.55),
        (Linkage(corners=True, days=3, tile_cells=4, tile_days=2), 0.035),
        (Linkage(corners=True, days=3), 0.04),
    ],
)
def test_labels_do_not_depend_on_tile_boundaries(spark, linkage, share):
    rng = random.Random(3)
    cells = [
        cell
        for cell in product(range(-5, 6), range(-14, 14), range(-14, 14))
        if rng.random() < share
    ]
    offsets = product(range(-linkage.days, linkage.days + 1), (-1, 0, 1), (-1, 0, 1))
    offsets = [offset for offset in offsets if linkage.corners or 0 in offset[1:]]
    expected = reference_connected_components(
        cells, lambda cell: [tuple(map(sum, zip(cell, offset))) for offset in offsets]
    )
    labeled_df = label_cells(
        create_df(spark, cells, "day int, x bigint, y bigint"), linkage, "label"
    )
    rows = labeled_df.select("day", "x", "y", *decode_node_id("label")).collect()
    assert sorted((row[:3], row[3:]) for row in rows) == sorted(expected.items())


def test_empty_input_returns_no_labels(spark):
    assert label_cells(
        create_df(spark, [], "day int, x bigint, y bigint"), Linkage(), "label"
    ).isEmpty()
