"""Batched construction and search of a nearest-neighbor graph for one vector shard (after Subramanya et al. 2019).

Edges are selected by the distances between the vectors after inversion in the unit sphere. This leaves unit vectors
unchanged and otherwise biases edges towards high-norm vectors, which have large inner products (Zhou et al. 2019).
Queries traverse the graph by inner product. Distances are squared, and the point count serves as a sentinel index.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Searches start from the first points: half are the highest-norm vectors and half are chosen at random.
_ENTRY_POINTS = 64
# Approximate number of vector components per batch, chosen to keep the working arrays in the CPU cache.
_BATCH_COMPONENTS = 2**12
_MAX_PRUNE_CANDIDATES = 128
# Graph traversal uses single precision, so norms are clipped to within this factor of the median.
_MAX_NORM_RATIO = 1e8


class GraphSettings(NamedTuple):
    """Graph parameters. Pruning keeps `degree` edges, and a point may accumulate 50% more before it is pruned again."""

    degree: int = 32
    relaxation: float = 1.2
    build_beam: int = 64
    search_beam: int = 128


def get_insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return the vector indices with the highest-norm vectors first and the rest shuffled."""
    order = np.argsort(
        -np.linalg.norm(_rescale_vectors(vectors), axis=1), kind="stable"
    )
    np.random.default_rng(0).shuffle(order[_ENTRY_POINTS // 2 :])
    return order


def invert_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return the inverted vectors, each augmented with its squared norm and a 1, followed by a sentinel row."""
    scaled = _rescale_vectors(vectors)
    squared_norms = np.square(scaled).sum(axis=1, keepdims=True)
    return _append_sentinel_row(
        np.hstack(
            [scaled / squared_norms, 1 / squared_norms, np.ones_like(squared_norms)]
        )
    )


def build_edges(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Insert the vectors in order: search for candidate neighbors, prune them, and add reverse edges."""
    points = invert_vectors(vectors)
    n_points = len(vectors)
    edges = np.full((n_points + 1, settings.degree * 3 // 2), n_points, np.int32)
    n_inserted = 1
    while n_inserted < n_points:
        # Points in the same batch cannot find each other, so keep batches small relative to the graph.
        new_ids = np.arange(
            n_inserted,
            min(n_points, n_inserted + min(1 + n_inserted // 8, _batch_size(points))),
        )
        candidates = _beam_search(
            points,
            edges,
            _build_probes(points[new_ids]),
            settings.build_beam,
            min(n_inserted, _ENTRY_POINTS),
        )
        edges[new_ids, : settings.degree] = robust_prune(
            points, new_ids, candidates, settings
        )
        _add_reverse_edges(points, edges, new_ids, settings)
        n_inserted += len(new_ids)
    return edges[:-1]


def search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> Iterator[tuple]:
    """Yield each slice of `queries` with its approximate top `beam_width` points by inner product."""
    points = _append_sentinel_row(_rescale_vectors(vectors))
    n_points = len(vectors)
    # Link each point to the next so that all points stay reachable regardless of pruning.
    edges = _mask_duplicate_edges(
        np.column_stack([edges, np.arange(1, n_points + 1)]), n_points
    )
    edges = np.pad(edges, ((0, 1), (0, 0)), constant_values=n_points)
    probes = (-queries / np.abs(queries).max(axis=1, keepdims=True)).astype(np.float32)
    for start in range(0, len(queries), _batch_size(points)):
        batch = slice(start, start + _batch_size(points))
        yield batch, _beam_search(
            points, edges, probes[batch], beam_width, min(n_points, _ENTRY_POINTS)
        )


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each source point's neighbors from its candidates, nearest first.

    A candidate is occluded if a selected neighbor is closer to it than the source is. Unoccluded candidates come
    first; the remaining edges go to those occluded by less than a factor of `relaxation`.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(sources))
    distances = np.where(
        candidates == sentinel,
        np.inf,
        _compute_costs(points, candidates, _build_probes(points[sources])),
    )
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :_MAX_PRUNE_CANDIDATES]
    candidates = np.take_along_axis(candidates, nearest, 1)
    distances = np.take_along_axis(distances, nearest, 1)
    candidate_points = points[candidates]
    pairwise_distances = np.maximum(
        candidate_points @ _build_probes(candidate_points).transpose(0, 2, 1), 1e-20
    )
    occlusion = np.where(candidates == sentinel, np.float32(np.inf), np.float32(0))
    neighbors = np.empty((len(sources), settings.degree), np.int32)
    for edge in range(settings.degree):
        priority = (occlusion < 1).astype(np.int8) + (
            occlusion < settings.relaxation**2
        )
        best = priority.argmax(axis=1)
        neighbors[:, edge] = np.where(
            priority[rows, best] > 0, candidates[rows, best], sentinel
        )
        np.maximum(occlusion, distances / pairwise_distances[rows, best], out=occlusion)
        occlusion[rows, best] = np.inf
    return neighbors


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    probes: np.ndarray,
    beam_width: int,
    n_entry_points: int,
) -> np.ndarray:
    """Expand the lowest-cost unvisited point in each probe's beam until none remain.

    Each beam entry packs the cost bits, the point index and a visited flag into one sortable integer.
    """
    sentinel = len(points) - 1
    rows = np.arange(len(probes))
    empty_entry = 0x7FFFFFFF << 32 | sentinel << 1 | 1
    beam = np.full(
        (len(probes), beam_width + max(n_entry_points, edges.shape[1])), empty_entry
    )
    unseen = np.tile(np.arange(sentinel + 1) != sentinel, len(probes))
    row_offsets = rows[:, None] * (sentinel + 1)
    candidates = np.tile(np.arange(n_entry_points), (len(probes), 1))
    while True:
        is_new = unseen.take(flat_indices := row_offsets + candidates)
        unseen.put(flat_indices, False)
        cost_bits = _compute_costs(points, candidates * is_new, probes).view(np.int32)
        sort_keys = (cost_bits ^ (cost_bits >> 31 & 0x7FFFFFFF)).astype(np.int64)
        beam[:, -candidates.shape[1] :] = np.where(
            is_new, sort_keys << 32 | candidates << 1, empty_entry
        )
        beam.sort()
        slot = (beam[:, :beam_width] & 1).argmin(axis=1)
        current = np.where(beam[rows, slot] & 1, empty_entry, beam[rows, slot])
        if (current == empty_entry).all():
            return (beam[:, :beam_width] & 0xFFFFFFFF) >> 1
        beam[rows, slot] |= 1
        candidates = edges.take((current & 0xFFFFFFFF) >> 1, axis=0)


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_ids: np.ndarray, settings: GraphSettings
) -> None:
    """Add edges back to the new points from their neighbors, and prune neighbors that exceed the maximum degree."""
    sentinel = len(points) - 1
    max_degree = edges.shape[1]
    sources, slots = np.nonzero(edges[new_ids] != sentinel)
    order = np.argsort(targets := edges[new_ids[sources], slots], kind="stable")
    neighbors, starts, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    column = np.arange(len(row)) - starts[row]
    reverse_edges = np.full((len(neighbors), column.max() + 1), sentinel, np.int32)
    reverse_edges[row, column] = new_ids[sources[order]]
    merged = np.sort(np.hstack([edges[neighbors], reverse_edges]))
    edges[neighbors] = merged[:, :max_degree]
    overfull = np.flatnonzero(merged[:, max_degree] != sentinel)
    for start in range(0, len(overfull), _batch_size(points)):
        batch = overfull[start : start + _batch_size(points)]
        edges[neighbors[batch]] = sentinel
        edges[neighbors[batch], : settings.degree] = robust_prune(
            points, neighbors[batch], merged[batch], settings
        )


def _compute_costs(
    points: np.ndarray, candidates: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return the inner products of each probe with the points in its row of `candidates`."""
    return (points.take(candidates, axis=0) @ probes[:, :, None])[:, :, 0]


def _build_probes(points: np.ndarray) -> np.ndarray:
    """For each inverted point, build the vector whose inner product with another point is their squared distance."""
    return np.concatenate([-2 * points[..., :-2], points[..., :-3:-1]], axis=-1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    max_norms = np.abs(vectors).max(axis=1, keepdims=True)
    return (
        vectors
        / max_norms
        * np.clip(
            max_norms / np.median(max_norms), 1 / _MAX_NORM_RATIO, _MAX_NORM_RATIO
        )
    )


def _append_sentinel_row(points: np.ndarray) -> np.ndarray:
    return np.pad(points, ((0, 1), (0, 0))).astype(np.float32)


def _mask_duplicate_edges(edges: np.ndarray, sentinel: int) -> np.ndarray:
    edges = np.sort(edges)
    return np.where(np.diff(edges, prepend=-1) == 0, sentinel, edges)


def _batch_size(points: np.ndarray) -> int:
    return min(256, max(1, _BATCH_COMPONENTS // points.shape[1]))
