"""Check that sketch estimates stay within their error bounds relative to exact values."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from embergrid.queries import activity
from tests.support import expected_rows


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def placed(request) -> tuple[str, list[dict]]:
    input_dir = request.getfixturevalue(request.param)
    return input_dir, expected_rows(input_dir, "hotspot_cells")


def test_approx_frp_quantiles_are_within_rank_error(spark, placed):
    input_dir, hotspots = placed
    frp_by_group = defaultdict(list)
    for row in hotspots:
        for day in (row["date"], "all"):
            frp_by_group[row["region_id"], day].append(row["frp"])
    rows = activity.frp_quantiles_approx(spark, input_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in frp_by_group.items()
    )
    for row in rows:
        values = np.array(frp_by_group[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.002 and (
                values <= estimate
            ).mean() >= quantile - 0.002


def test_approx_distinct_burned_pixels_are_within_tolerance(spark, placed):
    input_dir, hotspots = placed
    weekly_pixels = defaultdict(list)
    for row in hotspots:
        monday = row["timestamp"].date() - timedelta(row["timestamp"].weekday())
        weekly_pixels[row["region_id"], monday].append(
            (math.floor(row["longitude"] * 256), math.floor(row["latitude"] * 256))
        )
    rows = sorted(activity.burned_pixels_approx(spark, input_dir).collect())
    assert [row[:3] for row in rows] == sorted(
        (*key, len(pixels)) for key, pixels in weekly_pixels.items()
    )
    cumulative_pixels = defaultdict(set)
    for row in rows:
        cumulative_pixels[row.region_id].update(weekly_pixels[row[:2]])
        assert row.week_pixels == pytest.approx(
            len(set(weekly_pixels[row[:2]])), rel=0.03, abs=1
        )
        assert row.season_pixels == pytest.approx(
            len(cumulative_pixels[row.region_id]), rel=0.03, abs=1
        )
