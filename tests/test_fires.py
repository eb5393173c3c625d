import json
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from statistics import fmean

import pytest

from embergrid.operators.grid import Grid
from embergrid.operators.outlines import cluster_outlines
from embergrid.queries import fires
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    expected_rows,
    create_df,
)

NEIGHBOR_OFFSETS = [(1, 0), (0, 1), (-1, 0), (0, -1)]


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def events(request) -> tuple[str, dict]:
    """Return a data directory and its reference events from graph search: hotspots keyed by start date and origin."""
    data_dir = request.getfixturevalue(request.param)
    hotspots_by_node = defaultdict(list)
    for row in expected_rows(data_dir, "hotspots_clean"):
        row["pixel"] = (
            math.floor(row["longitude"] * 64),
            math.floor(row["latitude"] * 64),
        )
        hotspots_by_node[(row["timestamp"].toordinal(), *row["pixel"])].append(row)
    offsets = list(product(range(-3, 4), (-1, 0, 1), (-1, 0, 1)))
    origins = reference_connected_components(
        hotspots_by_node,
        lambda pos: [(pos[0] + dt, pos[1] + dx, pos[2] + dy) for dt, dx, dy in offsets],
    )
    hotspots_by_event = defaultdict(list)
    for node, origin in origins.items():
        hotspots_by_event[
            (hotspots_by_node[origin][0]["date"], *origin[1:])
        ] += hotspots_by_node[node]
    return data_dir, hotspots_by_event


def test_events_match_reference(spark, events):
    data_dir, hotspots_by_event = events
    expected = [
        (
            *event_key,
            max(r["date"] for r in rows),
            len(rows),
            len({r["pixel"] for r in rows}),
            max(r["frp"] for r in rows),
        )
        for event_key, rows in hotspots_by_event.items()
    ]
    assert_same_rows(fires.fire_events(spark, data_dir), expected)


def test_event_growth_matches_reference(spark, events):
    data_dir, hotspots_by_event = events
    expected = []
    for event_key, rows in hotspots_by_event.items():
        burned_pixels = set()
        for day in sorted({row["date"] for row in rows}):
            day_rows = [row for row in rows if row["date"] == day]
            pixels = {row["pixel"] for row in day_rows}
            centroid = [
                fmean(row[axis] for row in day_rows)
                for axis in ("longitude", "latitude")
            ]
            expected.append(
                (
                    *event_key,
                    day,
                    len(pixels),
                    len(pixels - burned_pixels),
                    len(pixels | burned_pixels),
                    *centroid,
                )
            )
            burned_pixels |= pixels
    assert_same_rows(fires.fire_event_growth(spark, data_dir), expected)


def covered_cells(polygon: list) -> set:
    """Return the unit cells inside a polygon, asserting that its rings are closed, simple and correctly oriented."""
    winding_numbers = Counter()
    for ring_index, ring in enumerate(polygon):
        assert ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
        assert (sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(ring)) > 0) == (
            ring_index == 0
        )
        for (x, y), (_, next_y) in pairwise(ring):
            for cell in product(
                range(int(x)), range(int(min(y, next_y)), int(max(y, next_y)))
            ):
                winding_numbers[cell] += 1 if next_y > y else -1
    assert set(winding_numbers.values()) <= {0, 1}
    return set(+winding_numbers)


def test_outlines_exactly_cover_cluster_cells(spark):
    rng = random.Random(4)
    cells_by_date = {
        f"2024-10-0{day}": {
            cell for cell in product(range(20), repeat=2) if rng.random() < day / 10
        }
        for day in range(1, 10)
    }
    daily_df = create_df(
        spark,
        [(day, x * 20 + y) for day in cells_by_date for x, y in cells_by_date[day]],
        "date string, cell_id bigint",
    )
    outlines = cluster_outlines(daily_df, Grid(0, 0, 20, 20, 1)).collect()
    assert sum(row.cells for row in outlines) == daily_df.count()
    for row in outlines:
        clusters = reference_connected_components(
            cells_by_date[row.date],
            lambda c: product(*(range(coord - 1, coord + 2) for coord in c)),
        )
        cells = {
            cell
            for cell, label in clusters.items()
            if label == divmod(row.cluster_id, 20)
        }
        components = reference_connected_components(
            cells, lambda c: [(c[0] + x, c[1] + y) for x, y in NEIGHBOR_OFFSETS]
        )
        geometry = json.loads(row.geometry)
        polygons = (
            geometry["coordinates"]
            if geometry["type"] == "MultiPolygon"
            else [geometry["coordinates"]]
        )
        cells_by_polygon = [covered_cells(polygon) for polygon in polygons]
        assert sorted(
            (cell, min(component))
            for component in cells_by_polygon
            for cell in component
        ) == sorted(components.items())
        perimeter = sum(
            math.dist(*edge)
            for polygon in polygons
            for ring in polygon
            for edge in pairwise(ring)
        )
        assert (
            perimeter
            == row.border_sides
            == sum(
                (x + dx, y + dy) not in cells
                for x, y in cells
                for dx, dy in NEIGHBOR_OFFSETS
            )
        )
        xs, ys = zip(*cells)
        assert (row.cells, *row[4:8]) == (
            len(cells),
            min(xs),
            min(ys),
            max(xs) + 1,
            max(ys) + 1,
        )


def test_perimeters_match_clusters_and_are_written_as_geojson(
    spark, data_dir, tmp_path
):
    rows = fires.fire_perimeters(spark, data_dir, str(tmp_path / "map")).collect()
    cells = expected_rows(data_dir, "fire_clusters_daily")
    clusters = {(row["date"], row["cluster_id"], row["cluster_cells"]) for row in cells}
    assert_same_rows([row[:3] for row in rows], clusters)
    features = [
        feature
        for file in tmp_path.glob("map/*/*.geojson")
        for feature in json.loads(file.read_text())["features"]
    ]
    written_geometries = {
        (feature["properties"]["date"], feature["properties"]["cluster_id"]): feature[
            "geometry"
        ]
        for feature in features
    }
    assert len(features) == len(rows) and written_geometries == {
        row[:2]: json.loads(row.geometry) for row in rows
    }
