from collections import Counter

import pytest

from embergrid.operators import neighborhood, regions, scoring
from embergrid.operators.features import get_target_dates
from embergrid.operators.grid import NATIONAL_GRID, Grid, NoHotspotsError, fit_grid
from tests.support import assert_same_rows, create_df

POINT_SCHEMA = "longitude double, latitude double"


def test_national_grid_has_fixed_dimensions():
    assert (NATIONAL_GRID.n_cols, NATIONAL_GRID.n_rows, NATIONAL_GRID.n_cells) == (
        236,
        104,
        24544,
    )


@pytest.mark.parametrize("grid", [(0, 0, 0, 1), (0, 0, 1, 1, 0), (0, 0, 1, 1, 0.25, 0)])
def test_rejects_empty_grid(grid):
    with pytest.raises(ValueError, match="positive"):
        Grid(*grid)


def test_fit_grid_raises_on_empty_input(spark):
    with pytest.raises(NoHotspotsError):
        fit_grid(create_df(spark, [], POINT_SCHEMA))


def test_assigns_boundary_points_east_and_north_and_clamps_out_of_bounds_points(spark):
    points_df = create_df(
        spark, [(0, 0), (1, 0.5), (0.5, 1), (3, 2), (-9, 9)], POINT_SCHEMA
    )
    assert [row.cell_id for row in Grid(0, 0, 3, 2, 1).place(points_df).collect()] == [
        0,
        2,
        1,
        5,
        1,
    ]


@pytest.mark.parametrize("count", [1, 4, 7])
def test_regions_are_contiguous_and_of_nearly_equal_size(spark, count):
    region_ids = [
        row.region_id
        for row in sorted(
            regions.owner_map(spark, Grid(0, 0, 6, 5, 1, count)).collect()
        )
    ]
    sizes = Counter(region_ids)
    assert region_ids == sorted(region_ids) and set(sizes) == set(range(1, count + 1))
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_neighbor_edges_are_symmetric_and_do_not_wrap(spark):
    grid = Grid(0, 0, 5, 4, 1)
    edges = {
        tuple(row) for row in regions.neighbor_edges(grid.cells(spark), grid).collect()
    }
    assert edges == {(b, a) for a, b in edges}
    assert Counter(Counter(a for a, _ in edges).values()) == {3: 4, 5: 10, 8: 6}


def test_single_region_has_no_boundary_or_halo_cells(spark):
    topology = regions.Topology.of(spark, Grid(0, 0, 5, 4, 1, 1))
    assert topology.boundary_cells.isEmpty() and topology.halo_cells.isEmpty()


def test_neighbor_regions_are_sorted_numerically(spark):
    boundary_df = regions.Topology.of(spark, Grid(0, 0, 4, 3, 1, 12)).boundary_cells
    assert (
        boundary_df.filter("cell_id = 7").first().foreign_neighbor_regions
        == "4,5,6,7,9,10,11,12"
    )


@pytest.mark.parametrize("count", [1, 3, 17])
def test_halo_neighbor_counts_match_global_counts(spark, count):
    grid = Grid(0, 0, 7, 5, 1, count)
    active_df = create_df(
        spark,
        [(str(cell % 2), cell * cell % 35) for cell in range(18)],
        "date string, cell_id bigint",
    )
    active_df = active_df.distinct().withColumn("region_id", grid.region_of())
    by_region_df = regions.burning_neighbors_by_region(
        active_df, regions.Topology.of(spark, grid)
    )
    assert_same_rows(by_region_df, neighborhood.burning_neighbors(active_df, grid))


@pytest.mark.parametrize(
    "days, pairs",
    [
        ([], []),
        (["2024-10-01"] * 2, []),
        (["2024-10-19", "2024-10-16"], [("2024-10-16", "2024-10-19")]),
    ],
)
def test_target_date_is_next_date_with_data(spark, days, pairs):
    assert_same_rows(
        get_target_dates(create_df(spark, [(day,) for day in days], "date string")),
        pairs,
    )


def test_predicted_label_uses_score_rounded_to_six_decimals(spark):
    cells_df = create_df(spark, [(15.0,), (14.9999999,), (14.999999,)], "points double")
    assert [
        row.predicted_fire_next_day
        for row in scoring.with_score(cells_df, {"points": 1}).collect()
    ] == [1, 1, 0]
