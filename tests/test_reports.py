from itertools import groupby, product

from pyspark.sql import functions as F

from embergrid.operators import map_reports, state_sheets
from embergrid.operators.polygons import StateLocator
from embergrid.operators.state_reports import SEVERITY_CLASSES
from embergrid.plans import sheet_job
from embergrid.queries import feed, maps, states
from embergrid.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, create_df, physical_plan


def test_large_state_polygons_are_joined_without_broadcast(spark, awkward_dir):
    locator = StateLocator(
        read_table(spark, awkward_dir, "state_shapes"), broadcast_sides=1
    )
    weekly_df = state_sheets.weekly_hotspots(
        feed.hotspots_clean(spark, awkward_dir), locator
    )
    assert "Broadcast" not in physical_plan(weekly_df)
    assert_matches_sql(spark, awkward_dir, "state_week_hotspots", weekly_df)


def test_severity_is_non_decreasing_in_hotspot_count(spark):
    metrics_df = create_df(
        spark,
        product([None, 95.0], [None, 0.0, 40.0], [5.0, 90.0], [0, 1, 30, 900, 10**9]),
        "avg_temp double, avg_wind_speed double, avg_humidity double, hotspot_count bigint",
    )
    scored_df = metrics_df.withColumn("score", state_sheets.severity_score())
    rows = scored_df.withColumn(
        "grade", state_sheets.severity_class(F.col("score"))
    ).collect()
    for _, weather_group in groupby(rows, lambda row: row[:3]):
        scores = [row.score for row in weather_group]
        assert scores == sorted(scores) and 0 <= scores[0] and scores[-1] <= 100
    severity_ranks = [
        SEVERITY_CLASSES.index(row.grade)
        for row in sorted(rows, key=lambda row: row.score)
    ]
    assert severity_ranks == sorted(severity_ranks) and set(severity_ranks) == {
        0,
        1,
        2,
        3,
    }


def test_sheets_round_trip_through_csv(spark, awkward_dir, tmp_path):
    sheets = read_table(spark, awkward_dir, "state_severity")
    assert sheet_job.write(sheets, str(tmp_path / "sheets")) == sheets.count()
    assert_same_rows(sheet_job.read(spark, str(tmp_path / "sheets")), sheets)


def test_state_overview_filters_by_severity_class(spark, small_dir):
    rows = states.state_overview(spark, small_dir, ["Critical"]).collect()
    assert rows and all(row.states == row.critical_count for row in rows)
    assert states.state_overview(spark, small_dir, []).isEmpty()


def test_min_score_filters_summary_and_top_cells(spark, small_dir):
    alerts = (
        maps.map_summary(spark, small_dir, min_score=1e9)
        .filter("selection = 'alert'")
        .collect()
    )
    assert {row[4:] for row in alerts} == {(0, None, None, 0, None)}
    top_cells = map_reports.top_cells(
        maps.map_features_load(spark, small_dir), min_score=12
    ).collect()
    assert top_cells and min(row.score for row in top_cells) >= 12
