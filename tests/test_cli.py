import pytest

from embergrid import cli
from embergrid.plans import prediction_job, sheet_job
from embergrid.plans.incremental import DailyFeatureTable, HotspotArchive
from tests.support import assert_matches_sql, assert_same_rows, expected_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_weather_predict_export_and_publish_end_to_end(spark, run, small_dir, tmp_path):
    filter_args = [
        "--source",
        "THERM_K1_NRT",
        "--day-range",
        3,
        "--box",
        -125,
        24,
        -66,
        50,
    ]
    run("weather", small_dir, tmp_path, *filter_args)
    run(
        "predict",
        small_dir,
        tmp_path,
        *filter_args,
        "--write-intermediates",
        "--predictions-path",
        tmp_path / "scores"
    )
    run("export", tmp_path / "scores", tmp_path, "--owner-map", tmp_path / "owner_map")
    assert_matches_sql(
        spark,
        small_dir,
        "predict_recent_days",
        prediction_job.read(spark, str(tmp_path / "scores")),
    )
    assert len(list(tmp_path.glob("predictions_map/*/map.geojson"))) == 2
    run(
        "publish",
        tmp_path / "scores",
        tmp_path / "maps",
        "--owner-map",
        tmp_path / "owner_map",
    )
    assert len(list(tmp_path.glob("maps/*/map.geojson"))) == 2


def test_sheets_update_and_query_commands(spark, run, small_dir, tmp_path):
    run("sheets", small_dir, tmp_path / "sheets")
    expected = expected_rows(small_dir, "state_severity_build")
    sheets_df = sheet_job.read(spark, str(tmp_path / "sheets" / "state_sheets"))
    assert_same_rows(sheets_df.select(*expected[0]), [row.values() for row in expected])
    run("update", "archive", small_dir, tmp_path / "archive")
    archive = HotspotArchive(spark, str(tmp_path / "archive"))
    assert_matches_sql(spark, small_dir, "hotspot_archive_upsert", archive.read())
    run("query", "state_top10", small_dir, tmp_path / "top")
    assert_matches_sql(
        spark, small_dir, "state_top10", spark.read.parquet(str(tmp_path / "top"))
    )
