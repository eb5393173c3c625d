import pytest

from embergrid.operators import study_grids
from embergrid.queries.feed import hotspots_clean
from embergrid.queries.grid import study_grid_assign
from embergrid.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, create_df


def test_validation_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="cell_id, max_lat"):
        study_grids.check_grids(
            create_df(spark, [], "study_grids").drop("max_lat", "cell_id")
        )


def test_irregular_grids_are_rejected_and_logged(spark, awkward_dir, caplog):
    assert {
        row.study_id for row in study_grid_assign(spark, awkward_dir).collect()
    } == {0, 1, 2}
    assert "grid 3 is refused" in caplog.text and "grid 4 is refused" in caplog.text


def test_multi_pass_grid_assignment_matches_sql(spark, awkward_dir):
    cells = read_table(spark, awkward_dir, "study_grids")
    hotspots = hotspots_clean(spark, awkward_dir)
    assigned_df = study_grids.assign_hotspots(
        hotspots, cells, study_grids.check_grids(cells), grids_per_pass=2
    )
    assert_matches_sql(spark, awkward_dir, "study_grid_assign", assigned_df)


def test_threat_rings_route_around_missing_cells_and_stop_after_five_hops(spark):
    coords = [(0, 0), (0, 1), (0, 2), (1, 3), (2, 2), (2, 1), (2, 0)]
    cells = create_df(
        spark,
        [(1, cell_id, x, y, x + 1, y + 1) for cell_id, (x, y) in enumerate(coords)],
        "study_grids",
    )
    burning_cells = create_df(
        spark, [(1, "2024-10-01", 0)], "study_id bigint, date string, cell_id bigint"
    )
    rings = study_grids.threat_rings(burning_cells, cells)
    assert_same_rows(
        rings.select("cell_id", "hops"), [(cell_id, cell_id) for cell_id in range(6)]
    )
