import random
from collections import defaultdict
from itertools import pairwise

import pytest

from embergrid.llm.union_find import LINKS_PER_TASK, union_find
from tests.support import reference_connected_components, create_df


@pytest.mark.parametrize("links_per_task", [0, LINKS_PER_TASK])
def test_components_match_reference(spark, links_per_task):
    rng = random.Random(0)
    path_edges = [
        *pairwise(rng.sample(range(-100, 0), 100)),
        *pairwise(range(1000, 1100)),
    ]
    star_edges = [(5000, leaf) for leaf in range(4000, 4200)]
    edges = (
        path_edges
        + star_edges
        + star_edges
        + [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    )
    neighbors = defaultdict(set)
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        neighbors[a].add(b)
        neighbors[b].add(a)
    components_df = union_find(
        create_df(spark, [*edges, (9000, 9000), (None, 1)], "a bigint, b bigint"),
        links_per_task,
    )
    assert sorted(components_df.collect()) == sorted(
        reference_connected_components(neighbors, neighbors.get).items()
    )


def test_empty_input_returns_no_components(spark):
    assert union_find(create_df(spark, [], "a bigint, b bigint")).collect() == []
