"""Distributed union-find using only DataFrame operations (the star operations of Kiveris et al. 2014).

Every edge points from a child to a parent with a lower ID. Each iteration attaches vertices to the minimum vertex
in a neighbourhood and compresses paths, until every component is a star rooted at its minimum vertex. Neighbourhoods
are only aggregated and joined, never collected, so there is no limit on vertex degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.llm.steps import materialize

LINKS_PER_TASK = 500_000


def union_find(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Label each `vertex` of the edges (`a`, `b`) with the minimum vertex of its `component`, ignoring self-loops.

    Once the edge count is at most `links_per_task`, an iteration runs as a single task without shuffles.
    """
    edges = links.filter("a <> b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    while True:
        edges, metrics = materialize(edges)
        is_small = metrics["rows"] <= links_per_task
        edges = edges.coalesce(1) if is_small else edges
        neighbors = edges.selectExpr(
            "stack(2, child, parent, parent, child) AS (vertex, other)"
        ).groupBy("vertex")
        neighbor_bounds = neighbors.agg(
            F.least(F.min("other"), "vertex").alias("lowest"),
            F.max("other").alias("highest"),
        )
        neighbor_bounds, metrics = materialize(
            neighbor_bounds,
            unsettled=F.expr("count_if(lowest < vertex AND highest > lowest)"),
        )
        if not metrics["unsettled"]:
            return neighbor_bounds.selectExpr("vertex", "lowest AS component")
        min_neighbors = (
            neighbor_bounds.coalesce(1) if is_small else neighbor_bounds
        ).selectExpr("vertex AS parent", "lowest")
        edges = _merge_parents(
            edges.join(min_neighbors, "parent").selectExpr("child", "lowest AS parent")
        )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Attach each child, and all its other parents, to its minimum parent."""
    roots = edges.groupBy("child").agg(F.min("parent").alias("root"))
    merged = edges.join(roots, "child").selectExpr(
        "if(parent = root, child, parent) AS child", "root AS parent"
    )
    return merged.distinct()
