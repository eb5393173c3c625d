"""Small test cases with manually calculated expected rows.

Without weather data, a cell scores 4 plus 1.5 per hotspot and per burning neighbor. On a grid fitted to
hotspots at a single latitude, longitudes -120, -119.75, -119.5, ... map to cells 3, 5, 7, ...
"""

import math
from datetime import date, datetime

import pytest

from embergrid.queries import (
    activity,
    evaluation,
    feed,
    grid,
    maps,
    prediction,
    states,
    weather,
)
from tests.support import (
    assert_same_rows,
    make_hotspot,
    write_landing_tables,
    lookup,
    period,
    make_response,
)

FIRST, SECOND = "2024-10-01", "2024-10-02"


def burning(longitude: float, counts_by_day: dict[int, int]) -> list[dict]:
    return [
        make_hotspot(longitude, acq_date=f"2024-10-{day}")
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]


def write_tables_with_forecast(input_dir, hotspots: list[dict], *periods: dict) -> str:
    return write_landing_tables(
        input_dir,
        hotspots=hotspots,
        point_lookups=[lookup()],
        forecast_responses=[make_response(1, periods)],
    )


@pytest.fixture(scope="module")
def outcomes_dir(spark, tmp_path_factory) -> str:
    """Write landing tables with known prediction outcomes.

    Region 1 has two cells that burn again (scores 19 and 5.5), two that do not (19 and 7), and a new fire.
    Region 3 has one cell with a score of 5.5.
    """
    counts_by_lon = {
        -120: {1: 10, 2: 1},
        -119.5: {1: 10},
        -119: {1: 1, 2: 1},
        -118.5: {1: 2},
        -118: {2: 1},
        -100: {1: 1},
    }
    return write_landing_tables(
        tmp_path_factory.mktemp("outcomes"),
        hotspots=sum(map(burning, counts_by_lon, counts_by_lon.values()), []),
    )


def test_backtest_computes_metrics_per_region(spark, outcomes_dir):
    expected = [
        (FIRST, 1, 1, 1, 1, 1, 1, 1 / 2, 1 / 3),
        (FIRST, 3, 0, 0, 0, 1, 0, None, None),
    ]
    assert_same_rows(evaluation.prediction_backtest(spark, outcomes_dir), expected)


def test_score_threshold_is_inclusive(spark, outcomes_dir):
    rows = sorted(evaluation.threshold_sweep(spark, outcomes_dir).collect())
    expected = [
        (0, 2, 3, 0, 0, 2 / 5, 1.0, 4 / 7),
        (7, 1, 2, 1, 1, 1 / 3, 1 / 2, 2 / 5),
        (19, 1, 1, 1, 2, 1 / 2, 1 / 2, 1 / 2),
        (20, 0, 0, 2, 3, None, 0.0, 0.0),
    ]
    assert len(rows) == 101
    assert_same_rows([rows[threshold] for threshold in (0, 7, 19, 20)], expected)


def test_auc_counts_tied_pair_as_half(spark, outcomes_dir):
    assert_same_rows(
        evaluation.score_auc(spark, outcomes_dir),
        [(0, 2, 3, 3 / 6), (1, 2, 2, 1.5 / 4), (3, 0, 1, None)],
    )


def test_zoom_levels_average_cell_scores_per_block(spark, outcomes_dir):
    blocks_df = maps.map_zoom_levels(spark, outcomes_dir).filter(
        "block_size IN (4, 16) AND min_lon < -110"
    )
    expected = [
        (4, FIRST, 0, 0, -120.25, 39.75, 2, 2, 20, 19.0, 19.0),
        (4, FIRST, 1, 0, -119.25, 39.75, 2, 0, 3, 6.25, 7.0),
        (16, FIRST, 0, 0, -120.25, 39.75, 4, 2, 23, 12.625, 19.0),
    ]
    assert_same_rows(blocks_df, expected)


def test_point_in_time_prediction_includes_data_landed_at_cutoff(spark, tmp_path):
    cutoff = datetime(2024, 10, 2, 6)
    after_cutoff = datetime(2024, 10, 2, 6, 0, 1)
    hotspots = [
        make_hotspot(landed_at=cutoff),
        make_hotspot(landed_at=after_cutoff),
        make_hotspot(-119.75, landed_at=after_cutoff),
    ]
    hotspots.append(make_hotspot(acq_date=SECOND))
    responses = [
        make_response(1, [period(temperature=50)], fetched_at=cutoff),
        make_response(2, [period()], fetched_at=after_cutoff),
    ]
    input_dir = write_landing_tables(
        tmp_path,
        hotspots=hotspots,
        point_lookups=[lookup()],
        forecast_responses=responses,
    )
    expected = [
        (FIRST, 3, SECOND, 1, 0, 8.7, 0, 12.5),
        (FIRST, 5, SECOND, 0, 1, None, 0, 11.0),
    ]
    assert_same_rows(evaluation.predict_as_known(spark, input_dir), expected)


def test_nnw_and_nne_winds_average_to_southward_drift(spark, tmp_path):
    periods = period(direction="NNW"), period(
        "2024-10-02T13:00:00-06:00", direction="NNE"
    )
    input_dir = write_tables_with_forecast(
        tmp_path,
        [make_hotspot(), make_hotspot(latitude=40.25), make_hotspot(acq_date=SECOND)],
        *periods,
    )
    drift = 10 * math.cos(math.radians(22.5))
    expected = [
        (FIRST, 4, SECOND, drift, "S", 3, False),
        (FIRST, 5, SECOND, drift, "S", 4, True),
    ]
    assert_same_rows(prediction.downwind_cells(spark, input_dir), expected)


def test_weather_risk_is_zero_without_forecast(spark, tmp_path):
    risk_df = prediction.weather_risk(
        spark,
        write_tables_with_forecast(
            tmp_path, burning(-120, {1: 1, 2: 1, 3: 1}), period()
        ),
    )
    metrics_df = risk_df.selectExpr(
        "date", "score", "weather_risk", "forecast_hours", "round(fosberg_index, 1)"
    )
    assert_same_rows(
        metrics_df, [(FIRST, 9.5, 4.0, 1, 22.0), (SECOND, 5.5, 0.0, 0, None)]
    )


def test_forecast_revisions_are_grouped_by_whole_lead_days(spark, tmp_path):
    fetches = [
        (datetime(2024, 10, 1, 18), 60, "4 mph"),
        (datetime(2024, 10, 1, 18, 1), 67, None),
        (datetime(2024, 10, 2, 18), 75, "12 mph"),
        (datetime(2024, 10, 2, 19), None, "9 mph"),
        (datetime(2024, 10, 2, 20), 0, "0 mph"),
        (datetime(2024, 10, 2, 20), 70, "10 mph"),
    ]
    responses = [
        make_response(
            response_id,
            [period(temperature=temperature, wind=wind)],
            fetched_at=fetched_at,
        )
        for response_id, (fetched_at, temperature, wind) in enumerate(fetches)
    ]
    expected = [
        (1, 1, 10.0, 10.0, 6.0, 6.0),
        (0, 2, 4.0, 5.0, 2.0, 2.0),
        (-1, 1, None, None, 1.0, 1.0),
    ]
    assert_same_rows(
        weather.forecast_revisions(
            spark, write_landing_tables(tmp_path, forecast_responses=responses)
        ),
        expected,
    )


def test_new_ignition_requires_seven_days_without_nearby_hotspots(spark, tmp_path):
    hotspots = (
        burning(-120, {1: 1})
        + burning(-119.75, {1: 2, 8: 1, 16: 1})
        + burning(-119.25, {8: 1})
    )
    ignitions_df = activity.new_ignitions(
        spark, write_landing_tables(tmp_path, hotspots=hotspots)
    )
    expected = [
        (FIRST, 3, 1, False),
        (FIRST, 5, 2, False),
        ("2024-10-08", 9, 1, True),
        ("2024-10-16", 5, 1, True),
    ]
    assert_same_rows(
        ignitions_df.select("date", "cell_id", "hotspot_count", "full_history"),
        expected,
    )


def test_burn_episode_spans_feed_outage_but_not_inactive_day(spark, tmp_path):
    input_dir = write_landing_tables(
        tmp_path,
        hotspots=burning(-120, {15: 1, 16: 2, 19: 2, 21: 1})
        + burning(-119.75, {20: 1}),
    )
    expected = [
        (3, "2024-10-15", "2024-10-19", 3, 5, "2024-10-16", False),
        (3, "2024-10-21", "2024-10-21", 1, 1, "2024-10-21", True),
        (5, "2024-10-20", "2024-10-20", 1, 1, "2024-10-20", False),
    ]
    assert_same_rows(activity.cell_burn_episodes(spark, input_dir), expected)


def test_rolling_window_spans_seven_calendar_days(spark, tmp_path):
    input_dir = write_landing_tables(
        tmp_path, hotspots=[make_hotspot(frp=50), *burning(-120, {7: 3, 8: 2, 30: 1})]
    )
    expected = [
        (FIRST, 3, 1, 1, 1, 50.0, None, None),
        ("2024-10-07", 3, 3, 4, 2, 50.0, 6, 2),
        ("2024-10-08", 3, 2, 5, 2, 10.0, 1, -1),
        ("2024-10-30", 3, 1, 1, 1, 10.0, 22, -1),
    ]
    assert_same_rows(activity.cell_rolling_features(spark, input_dir), expected)


def test_balanced_regions_skip_ids_after_high_load_cell(spark, tmp_path):
    input_dir = write_landing_tables(
        tmp_path, hotspots=burning(-120, {1: 3}) + burning(-119.75, {2: 1})
    )
    expected = [
        (0, 0, 0, 1, 1),
        (1, 0, 0, 1, 5),
        (2, 0, 0, 1, 9),
        (3, 3, 0, 1, 13),
        (4, 0, 3, 19, 17),
        (5, 1, 3, 19, 21),
    ]
    assert_same_rows(grid.balanced_regions(spark, input_dir), expected)


def test_state_join_includes_west_and_south_borders_and_breaks_ties_by_lowest_code(
    spark, tmp_path
):
    def make_square(state: str, west: float) -> tuple:
        return (
            state,
            state,
            [
                {"lon": west + x, "lat": 40 + y}
                for x, y in [(0, 0), (2, 0), (2, 2), (0, 2)]
            ],
        )

    hotspots = burning(-120, {5: 2, 6: 1, 7: 1}) + [
        make_hotspot(-118.5),
        make_hotspot(-117),
        make_hotspot(-120, 42),
    ]
    input_dir = write_landing_tables(
        tmp_path,
        hotspots=hotspots,
        state_shapes=[make_square("BB", -120), make_square("AA", -119)],
    )
    expected = [
        (date(2024, 9, 30), "BB", 3, 2, 30.0, 10.0),
        (date(2024, 10, 7), "BB", 1, 1, 10.0, 10.0),
        (date(2024, 9, 30), "AA", 1, 1, 10.0, 10.0),
        (date(2024, 9, 30), "(none)", 2, 1, 20.0, 10.0),
    ]
    assert_same_rows(states.state_week_hotspots(spark, input_dir), expected)


def test_exact_one_day_delay_is_not_late_and_zero_frp_is_not_missing(spark, tmp_path):
    cutoff = datetime(2024, 10, 2, 12)
    after_cutoff = datetime(2024, 10, 2, 12, 1, 59)
    hotspots = [
        make_hotspot(frp=0, landed_at=cutoff),
        make_hotspot(frp="n/a", landed_at=after_cutoff, pull_id=2),
        make_hotspot(latitude="x"),
    ]
    expected = [
        ("THERM_K1_NRT", SECOND, 2, 2, 2, 1, 1, 1441),
        ("THERM_K1_NRT", FIRST, 1, 1, 0, 0, 0, None),
    ]
    assert_same_rows(
        feed.feed_quality_daily(
            spark, write_landing_tables(tmp_path, hotspots=hotspots)
        ),
        expected,
    )


def test_file_audit_assigns_first_matching_status(spark, tmp_path):
    valid_csv = " LATITUDE,longitude,acq_date,acq_time\n40,-120,2024-10-01,830\n\n40,-120,2024-10-01,2400\n"
    contents = {
        "a.csv": valid_csv,
        "b.CSV": valid_csv,
        "c.txt": " \n",
        "d.csv": "acq_date,longitude\n1,2",
    }
    files = [
        (file_id, name, datetime(2024, 10, 2), content)
        for file_id, (name, content) in enumerate(contents.items())
    ]
    expected = [
        (0, "a.csv", "ok", [], 2, 1),
        (1, "b.CSV", "ignored", [], 0, 0),
        (2, "c.txt", "empty", [], 0, 0),
        (3, "d.csv", "missing_columns", ["latitude", "acq_time"], 1, 0),
    ]
    assert_same_rows(
        feed.hotspot_files_audit(
            spark, write_landing_tables(tmp_path, hotspot_files=files)
        ),
        expected,
    )
