import json
import logging
import math
from datetime import datetime

import numpy as np
import pytest

from embergrid.functions.geo import BOUNDS
from embergrid.operators.grid import Grid
from embergrid.operators.overlay import state_overlaps
from embergrid.queries.maps import map_archive_atlas
from embergrid.queries.states import state_fire_outlook
from tests.support import (
    assert_same_rows,
    expected_rows,
    create_df,
    make_hotspot,
    write_landing_tables,
)

# A 2x2 grid of one-degree cells: 0 and 1 form the west column, 0 and 2 the south row.
GRID = Grid(0, 0, 2, 2, cell_size=1)


def shape(state: str, *vertices: tuple) -> tuple:
    return state, state, [{"lon": lon, "lat": lat} for lon, lat in vertices]


@pytest.mark.parametrize(
    "vertices, areas, whole",
    [
        ([(0, 0), (2, 0), (None, 1), (0, 2), (math.inf, 0)], {0: 1, 1: 0.5, 2: 0.5}, 2),
        ([(0, 2), (2, 0), (0, 0), (0, 2)], {0: 1, 1: 0.5, 2: 0.5}, 2),
        ([(0, 0), (1, 1), (1, 0), (0, 1)], {0: 0.5}, 0.5),
        ([(-9, -9), (1.5, -9), (1.5, 11), (-9, 11)], {0: 1, 1: 1, 2: 0.5, 3: 0.5}, 210),
        ([(0, 0), (2, 0), (0, 2)] * 2, {}, 0),
        ([(0, 0), (2, 2)], {}, 0),
        ([], {}, 0),
    ],
)
def test_overlap_areas_match_manual_calculation(spark, vertices, areas, whole):
    overlaps_df = state_overlaps(
        create_df(spark, [shape("AA", *vertices)], "state_shapes"), GRID
    )
    assert_same_rows(
        overlaps_df,
        [("AA", cell, float(area), float(whole)) for cell, area in areas.items()],
    )


def test_self_intersecting_polygon_areas_match_raster_approximation(spark):
    ring = np.random.default_rng(0).uniform(-0.5, 2.5, (40, 2))
    lon, lat = np.meshgrid(*[(np.arange(1000) + 0.5) / 500] * 2, indexing="ij")
    inside = np.zeros(lon.shape, bool)
    for (x1, y1), (x2, y2) in zip(ring, np.roll(ring, 1, axis=0)):
        inside ^= ((y1 > lat) != (y2 > lat)) & (
            x1 + (lat - y1) * (x2 - x1) / (y2 - y1) > lon
        )
    overlaps_df = state_overlaps(
        create_df(spark, [shape("AA", *ring.tolist())], "state_shapes"), GRID
    ).orderBy("cell_id")
    expected = inside.reshape(2, 500, 2, 500).mean(axis=(1, 3)).ravel()
    assert [row.area for row in overlaps_df.collect()] == pytest.approx(
        expected, abs=1e-3
    )


def test_border_cell_counts_in_both_states(spark, tmp_path):
    hotspots = [make_hotspot()] * 10 + [
        make_hotspot(-119.75),
        make_hotspot(acq_date="2024-10-02"),
    ]
    west = shape("AA", (-121, 40), (-119.875, 40), (-119.875, 41), (-121, 41))
    east = shape("BB", (-119.875, 40), (-119.5, 40), (-119.5, 40.25), (-119.875, 40.25))
    outlook_df = state_fire_outlook(
        spark,
        write_landing_tables(tmp_path, hotspots=hotspots, state_shapes=[west, east]),
    )
    expected = [
        ("AA", 1, 1 / 32, 1 / 32, 1 / 36, 20.5, 20.5),
        ("BB", 2, 3 / 32, 1 / 32, 1 / 3, 11.5, 20.5),
    ]
    assert_same_rows(outlook_df.drop("date", "target_date"), expected)


def test_total_state_scored_area_does_not_exceed_scored_cell_area(spark, small_dir):
    rows = state_fire_outlook(spark, small_dir).collect()
    assert (
        0.5
        < sum(row.scored_area for row in rows)
        / (len(expected_rows(small_dir, "predict_next_day")) / 16)
        <= 1 + 1e-9
    )
    assert all(
        0 <= row.predicted_share <= 1 and row.avg_score <= row.max_score + 1e-9
        for row in rows
    )


def test_atlas_weights_misaligned_features_by_area_and_logs_invalid_ones(
    spark, tmp_path, caplog
):
    def make_feature(
        west: float, south: float, score: float, size=0.25, target_date="2023-07-04"
    ) -> dict:
        properties = {
            "target_date": target_date,
            "score": score,
            "predicted_fire_next_day": int(score >= 15),
        }
        return {
            "properties": properties
            | dict(zip(BOUNDS, (west, south, west + size, south + size)))
        }

    first = [
        make_feature(-125.125, 24.0625, 20),
        make_feature(-125, 24, 99, size=0.5),
        make_feature(10, 24, 99),
    ]
    second = [
        make_feature(-125, 24, 9),
        make_feature(-125, 24, 99, target_date="2023-02-30"),
        {},
    ]
    maps = [
        (file_id, datetime(2023, 7, 3), json.dumps({"features": features}))
        for file_id, features in enumerate([first, second])
    ]
    with caplog.at_level(logging.INFO, "embergrid"):
        atlas_df = map_archive_atlas(
            spark,
            write_landing_tables(
                tmp_path, map_files=[*maps, (2, datetime(2023, 7, 3), "{")]
            ),
        )
    assert_same_rows(
        atlas_df,
        [
            ("2023-07", 0, 2, 1.375, 12.0, 20.0, 3 / 11),
            ("2023-07", 1, 1, 0.125, 20.0, 20.0, 1.0),
        ],
    )
    assert "3 unusable features" in caplog.text
