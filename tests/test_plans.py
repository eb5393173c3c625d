"""Tests for physical plan properties that results on small datasets would not reveal."""

import re
from types import SimpleNamespace

import pytest

from embergrid import runtime
from embergrid.operators import features, pixels, regions, weather
from embergrid.operators.grid import NATIONAL_GRID
from embergrid.operators.skew import salted_join
from embergrid.plans.season import select_hotspots
from embergrid.queries import catalog
from embergrid.queries.feed import hotspots_clean
from embergrid.queries.prediction import ROUTINE_RUN_SETTINGS
from embergrid.sources import storage
from embergrid.sources.tables import read_table
from tests.support import create_df, physical_plan


@pytest.fixture(autouse=True)
def whole_plans(spark):
    settings = {
        "spark.sql.maxMetadataStringLength": 10_000,
        "spark.sql.adaptive.enabled": False,
    }
    with runtime.session_settings(spark, settings):
        yield


def test_hotspots_are_partially_aggregated_before_single_shuffle(spark, small_dir):
    plan = physical_plan(
        features.daily_features(NATIONAL_GRID.place(hotspots_clean(spark, small_dir)))
    )
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan.partition("Exchange")[2]
    )
    assert "Python" not in plan


def test_columns_are_pruned_and_parsed_once(spark, small_dir):
    plan = physical_plan(
        hotspots_clean(spark, small_dir).filter("source_api = 'x'").select("latitude")
    )
    scanned_columns = re.findall(r"(\w+):string", plan.partition("ReadSchema")[2])
    assert set(scanned_columns) == {
        "source_api",
        "latitude",
        "longitude",
        "acq_date",
        "acq_time",
    }
    assert "EqualTo(source_api,x)" in plan and plan.count("concat(latitude") == 1


def test_source_and_date_filters_are_pushed_down(spark, small_dir):
    plan = physical_plan(
        select_hotspots(read_table(spark, small_dir, "hotspots"), ROUTINE_RUN_SETTINGS)
    )
    assert "EqualTo(source_api," in plan and "GreaterThanOrEqual(acq_date," in plan


def test_grid_tables_are_built_without_joins(spark):
    assert not any(
        "Join" in physical_plan(table)
        for table in regions.Topology.of(spark, NATIONAL_GRID)
    )


def test_small_forecast_url_filter_is_pushed_down(spark, small_dir):
    sites = create_df(spark, [("a",), ("b",)], "url string")
    responses = weather.filter_responses_by_sites(
        sites, read_table(spark, small_dir, "forecast_responses")
    )
    assert "In(url, [a,b])" in physical_plan(responses)


@pytest.mark.parametrize("limit, is_broadcast", [(100, True), (99, False)])
def test_filtering_by_many_sites_does_not_shuffle_responses(
    spark, small_dir, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(weather, "BROADCAST_ROWS", limit)
    sites = spark.range(100).selectExpr("string(id) AS url")
    plan = physical_plan(
        weather.filter_responses_by_sites(
            sites, read_table(spark, small_dir, "forecast_responses")
        )
    )
    assert ("Broadcast" in plan) == is_broadcast and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "hotspots_clean",
        "feed_quality_daily",
        "hotspot_files_audit",
        "forecast_hourly",
        "map_features_load",
    ],
)
def test_generated_parser_methods_stay_under_jit_size_limit(
    spark, small_dir, capsys, name
):
    catalog()[name](spark, small_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_salted_join_uses_sort_merge_instead_of_broadcast(spark):
    skewed_df = spark.range(300).selectExpr("id", "0L AS key")
    lookup_df = spark.range(3).toDF("key")
    plan = physical_plan(salted_join(skewed_df, lookup_df, ["key"], rows_per_salt=50))
    assert re.findall(r"(\w+Join) .*_salt#", plan) == ["SortMergeJoin"]


def test_predict_tomorrow_filters_to_latest_date_before_exploding_neighbours(
    spark, small_dir
):
    plan = physical_plan(catalog()["predict_tomorrow"](spark, small_dir))
    assert re.search(
        r"Generate inline\(\[.*\n(?:.*Project.*\n)?.*Filter .*date#\d+ = 2024-", plan
    )


@pytest.mark.parametrize(
    "statistic, merge",
    [(pixels.frp_quantiles, "kll_merge"), (pixels.burned_pixels, "hll_union")],
)
def test_daily_sketches_are_built_once_then_merged(
    spark, small_dir, monkeypatch, statistic, merge
):
    plans = []
    monkeypatch.setattr(
        pixels,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or runtime.store(df),
    )
    plans.append(
        physical_plan(statistic(NATIONAL_GRID.place(hotspots_clean(spark, small_dir))))
    )
    daily_plan, merge_plan = plans
    assert "Expand" not in daily_plan and re.findall(
        r"hashpartitioning\(region_id#\w+, (\w+)", daily_plan
    ) == ["date"]
    assert f"partial_{merge}" in merge_plan and "hotspots.parquet" not in merge_plan


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = runtime.store(spark.range(3))
    with runtime.scratch_scope(spark):
        scoped_files = runtime.store(spark.range(3)).inputFiles()
    assert (
        outer_df.count() == 3
        and scoped_files
        and not any(storage.exists(spark, file) for file in scoped_files)
    )


def test_scratch_data_is_written_under_shared_root(spark):
    root = runtime.shared_root(spark)
    assert root == spark.conf.get(runtime.CHECKPOINT_DIR_KEY, root)
    assert all(root in file for file in runtime.store(spark.range(3)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.shared_root(cluster_session)
