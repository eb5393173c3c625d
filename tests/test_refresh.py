import pytest

from embergrid.plans import prediction_job
from embergrid.plans.refresh import Refresh
from embergrid.plans.settings import Settings
from tests.support import (
    assert_matches_sql,
    make_hotspot,
    write_landing_tables,
    lookup,
    period,
    make_response,
)

ALL_JOBS = ["weather", "prediction", "export"]
HOTSPOTS = [make_hotspot(), make_hotspot(-119, 41), make_hotspot(acq_date="2024-10-02")]


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    weather_tables = {
        "point_lookups": [lookup()],
        "forecast_responses": [make_response(periods=[period()])],
    }
    return write_landing_tables(
        tmp_path / "in", hotspots=HOTSPOTS, **weather_tables
    ), str(tmp_path / "out")


def test_restart_resumes_unfinished_jobs(spark, folders, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(prediction_job, "publish", raise_interrupted)
        Refresh(spark, *folders).run()
    assert Refresh(spark, *folders).run() == ["prediction", "export"]
    assert Refresh(spark, *folders).run() == []

    (tmp_path / "out" / "halo_cells" / "_SUCCESS").unlink()
    assert Refresh(spark, *folders).run() == ["prediction", "export"]
    assert_matches_sql(
        spark, folders[0], "full_refresh", Refresh(spark, *folders).row_counts()
    )
    assert_matches_sql(
        spark,
        folders[0],
        "predict_next_day",
        prediction_job.read(spark, f"{folders[1]}/predictions"),
    )


def test_changed_inputs_or_settings_rerun_all_jobs_and_ignore_stale_weather(
    spark, folders, tmp_path
):
    assert Refresh(spark, *folders, Settings(regions=2)).run() == ALL_JOBS
    assert Refresh(spark, *folders).run() == ALL_JOBS
    write_landing_tables(tmp_path / "in", hotspots=HOTSPOTS * 2)
    assert Refresh(spark, *folders).run() == ALL_JOBS
    assert_matches_sql(
        spark, folders[0], "full_refresh", Refresh(spark, *folders).row_counts()
    )
    assert_matches_sql(
        spark,
        folders[0],
        "predict_next_day",
        prediction_job.read(spark, f"{folders[1]}/predictions"),
    )


def test_row_counts_handle_empty_outputs(spark, tmp_path):
    input_dir = write_landing_tables(tmp_path / "in", hotspots=[make_hotspot()])
    refresh = Refresh(spark, input_dir, str(tmp_path / "out"))
    refresh.run()
    assert_matches_sql(spark, input_dir, "full_refresh", refresh.row_counts())
