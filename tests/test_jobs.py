from datetime import datetime
from pathlib import Path

import pytest

from embergrid.operators.grid import NoHotspotsError
from embergrid.plans import prediction_job, weather_job
from embergrid.plans.refresh import PARQUET_OUTPUTS
from embergrid.plans.settings import Outputs, Settings
from embergrid.queries.weather import region_weather_failures
from tests.support import (
    assert_same_rows,
    make_hotspot,
    write_landing_tables,
    lookup,
    period,
    make_response,
)


@pytest.fixture
def tiny_dir(spark, tmp_path) -> str:
    """Write two adjacent cells active on October 1, one of them active again on October 4, and a revised forecast."""
    noon = "2024-10-04T12:00:00-07:00"
    one_pm = "2024-10-04T13:00:00-07:00"
    return write_landing_tables(
        tmp_path / "in",
        hotspots=[
            make_hotspot(frp=10, confidence="h"),
            make_hotspot(frp=None),
            make_hotspot(-119.75),
            make_hotspot(acq_date="2024-10-04"),
        ],
        point_lookups=[
            lookup(1),
            lookup(2, http_status=500),
            lookup(3, http_status=404),
        ],
        forecast_responses=[
            make_response(
                1, [period(noon, 99), period(one_pm, 60, "5 to 10 mph", "NNW")]
            ),
            make_response(
                2, [period(noon, 80, "20 mph", "NNE")], fetched_at=datetime(2024, 10, 2)
            ),
            make_response(3, body='{"properties": {'),
        ],
    )


def test_prediction_matches_manual_calculation(spark, tiny_dir, tmp_path):
    outputs = Outputs(str(tmp_path / "out"))
    settings = Settings(regions=1)
    assert weather_job.run(
        spark, tiny_dir, outputs["weather_region_daily"], settings
    ) == (1, 2)
    assert prediction_job.run(spark, tiny_dir, outputs, settings) == (3, 2, 1)
    score = (
        1.5 * 1
        + 1.5 * 2
        + 0.08 * 5
        + 0.02 * 10
        + 0.01 * 300
        + 0.5
        + 0.25
        + 0.04 * 80
        + 0.12 * 20
    )
    expected = (
        "2024-10-01",
        "2024-10-04",
        1,
        3,
        2,
        1,
        5.0,
        10.0,
        300.0,
        1,
        70.0,
        80.0,
        13.75,
        20.0,
        180.0,
        score,
        0,
    )
    assert_same_rows(
        prediction_job.read(spark, outputs["predictions"]).filter("cell_id = 3"),
        [expected],
    )


def test_intermediate_outputs_and_parallelism_do_not_affect_predictions(
    spark, awkward_dir, tmp_path
):
    direct_outputs = Outputs(
        str(tmp_path / "plain"), predictions=str(tmp_path / "elsewhere")
    )
    staged_outputs = Outputs(str(tmp_path / "staged"))
    prediction_job.run(
        spark, awkward_dir, direct_outputs, Settings(regions=7), partitions=3
    )
    prediction_job.run(
        spark,
        awkward_dir,
        staged_outputs,
        Settings(regions=7),
        write_intermediates=True,
    )
    assert_same_rows(
        *[
            prediction_job.read(spark, outputs["predictions"])
            for outputs in (direct_outputs, staged_outputs)
        ]
    )
    assert {path.name for path in tmp_path.glob("plain/*")} == {"daily_features"}
    assert {path.name for path in tmp_path.glob("staged/*")} == {
        "daily_features",
        "predictions",
        *PARQUET_OUTPUTS,
    }
    assert Path(staged_outputs["hotspots_partitioned"], "region_id=7").is_dir()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_single_date_run_overwrites_predictions_with_empty_output(
    spark, tiny_dir, tmp_path
):
    outputs = Outputs(str(tmp_path / "out"))
    prediction_job.run(spark, tiny_dir, outputs)
    assert prediction_job.run(spark, tiny_dir, outputs, Settings(day_range=1)) == (
        1,
        0,
        3,
    )
    assert prediction_job.read(spark, outputs["predictions"]).isEmpty()


def test_jobs_fail_without_valid_hotspots(spark, tmp_path):
    input_dir = write_landing_tables(
        tmp_path / "in", hotspots=[make_hotspot(latitude="n/a")]
    )
    outputs = Outputs(str(tmp_path / "out"))
    with pytest.raises(NoHotspotsError):
        prediction_job.run(spark, input_dir, outputs, Settings(day_range=3))
    with pytest.raises(NoHotspotsError):
        weather_job.run(spark, input_dir, outputs["weather_region_daily"])
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "content, message",
    [
        ("latitude,longitude,acq_date\n40,-120,2024-10-01", ": acq_time$"),
        ("latitude,longitude,acq_date,acq_time\n", "No hotspot"),
    ],
)
def test_invalid_files_raise_descriptive_errors(spark, tmp_path, content, message):
    (tmp_path / "feed.csv").write_text(content)
    with pytest.raises(ValueError, match=message):
        prediction_job.run_from_files(
            spark, str(tmp_path), Outputs(str(tmp_path / "out"))
        )


def test_empty_weather_result_preserves_existing_output(spark, tiny_dir, tmp_path):
    path = str(tmp_path / "weather")
    row_count = weather_job.run(spark, tiny_dir, path).rows
    assert weather_job.run(
        spark, write_landing_tables(tmp_path / "dry", hotspots=[make_hotspot()]), path
    ) == (0, 0)
    assert weather_job.read(spark, path).count() == row_count > 0


def test_counts_all_failures_and_attributes_them_by_region(spark, tmp_path):
    lookups = [
        lookup(1, -121),
        lookup(2, -100, url="site-b"),
        lookup(3, -70, url="unused"),
    ]
    lookups += [lookup(4, -120.5, http_status=500), lookup(5, -110, http_status=None)]
    responses = [
        make_response(1, [period(temperature=0)]),
        make_response(2, url="unused", body="{"),
    ]
    responses += [
        make_response(4, url="site-b", http_status=503),
        make_response(3, url="site-b", body="["),
    ]
    hotspots = [
        make_hotspot(lon, acq_date=f"2024-10-0{day}")
        for lon in (-120, -100)
        for day in (1, 2, 3)
    ]
    input_dir = write_landing_tables(
        tmp_path / "in",
        hotspots=hotspots,
        point_lookups=lookups,
        forecast_responses=responses,
    )
    assert weather_job.run(
        spark,
        input_dir,
        str(tmp_path / "weather"),
        errors_path=str(tmp_path / "errors"),
    ) == (1, 5)
    errors_df = spark.read.parquet(str(tmp_path / "errors")).select(
        "region_id", "center_lon", "kind", "request_id"
    )
    assert_same_rows(
        errors_df,
        [
            (1, -119.875, "lookup", 4),
            (3, -99.875, "forecast", 3),
            (3, -99.875, "forecast", 4),
        ],
    )
    expected = [
        (1, 1, "site-a", 0, None, 1, 1, 2, 1, ["2024-10-03"]),
        (3, 2, "site-b", 2, "http_error", 0, 0, 2, 2, ["2024-10-02", "2024-10-03"]),
    ]
    assert_same_rows(
        region_weather_failures(spark, input_dir).drop("center_lat", "center_lon"),
        expected,
    )


def test_failed_lookups_are_attributed_at_any_distance_when_no_site_exists(
    spark, tmp_path
):
    lookups = [
        lookup(1, 1e200, http_status=500),
        lookup(2, float("nan"), http_status=500),
    ]
    failures_df = region_weather_failures(
        spark,
        write_landing_tables(
            tmp_path, hotspots=[make_hotspot()], point_lookups=lookups
        ),
    )
    assert_same_rows(
        failures_df.drop("center_lat", "center_lon"),
        [(3, None, None, 0, None, 1, 0, 0, 0, [])],
    )


def test_empty_refresh_does_not_use_stale_weather_from_previous_grid(
    spark, tiny_dir, tmp_path
):
    outputs = Outputs(str(tmp_path / "out"))
    settings = Settings(regions=1)
    east_dir = write_landing_tables(
        tmp_path / "east",
        hotspots=[make_hotspot(-70), make_hotspot(-70, acq_date="2024-10-04")],
    )
    for input_dir, temperature in ((tiny_dir, 80), (east_dir, 0)):
        prediction_job.run(spark, input_dir, outputs, settings, refresh_weather=True)
        assert (
            prediction_job.read(spark, outputs["predictions"]).first().temp_max
            == temperature
        )
