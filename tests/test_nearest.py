import random

import pytest

from embergrid.operators.nearest import nearest_sites
from tests.support import assert_same_rows, create_df

POINT_SCHEMA = "point bigint, center_lon double, center_lat double"
SITE_SCHEMA = (
    "lookup_id bigint, longitude double, latitude double, forecast_hourly_url string"
)


def brute_force_nearest_sites(points, sites):
    for point_id, x, y in points:
        lookup_id, _, _, url = min(
            sites,
            key=lambda s: ((s[2] - y) * (s[2] - y) + (s[1] - x) * (s[1] - x), s[0]),
        )
        yield point_id, lookup_id, url


@pytest.mark.parametrize("few", [4, 64, 1000])
def test_matches_brute_force_with_ties_clusters_and_outliers(spark, few):
    rng = random.Random(few)
    coords = [(rng.randint(-125, -100), rng.randint(30, 45)) for _ in range(300)]
    coords += [
        (-120.5 + rng.random() / 1000, 39.5 + rng.random() / 1000) for _ in range(300)
    ]
    coords += [(-110, 40)] * 100 + [(500.0, -700.0)]
    rng.shuffle(coords)
    sites = [
        (lookup_id, x, y, f"site-{lookup_id % 50}")
        for lookup_id, (x, y) in enumerate(coords)
    ]
    points = [
        (point_id, rng.randint(-260, -180) / 2, rng.randint(50, 100) / 2)
        for point_id in range(400)
    ]
    points += [(400, -120.4995, 39.5005), (401, 179.0, -89.0), (402, 450.0, -600.0)]
    nearest_df = nearest_sites(
        create_df(spark, points, POINT_SCHEMA),
        create_df(spark, sites, SITE_SCHEMA),
        "point",
        few,
    )
    assert_same_rows(nearest_df, brute_force_nearest_sites(points, sites))


@pytest.mark.parametrize("few", [1, 64])
def test_returns_no_rows_without_sites(spark, few):
    assert nearest_sites(
        create_df(spark, [(1, 0, 0), (2, 1, 1)], POINT_SCHEMA),
        create_df(spark, [], SITE_SCHEMA),
        "point",
        few,
    ).isEmpty()
