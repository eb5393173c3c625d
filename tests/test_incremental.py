from datetime import datetime

import pytest
from pyspark.sql import functions as F

from embergrid.plans.incremental import DailyFeatureTable, ForecastTable, HotspotArchive
from embergrid.runtime import session_settings
from embergrid.sources import stored_table
from embergrid.sources.storage import Journal
from embergrid.sources.tables import read_table
from embergrid.streaming.live_tables import CellSessions, DeduplicatedDetections
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    make_hotspot,
    period,
    physical_plan,
    make_response,
)


def load(spark, *days: int):
    return create_df(
        spark, [make_hotspot(acq_date=f"2024-10-{day}") for day in days], "hotspots"
    )


def counts(spark, path) -> dict[int, int]:
    return {
        int(row.date[-2:]): row.hotspot_count
        for row in DailyFeatureTable(spark, str(path)).read().collect()
    }


@pytest.mark.parametrize(
    "kind, table, name",
    [
        (HotspotArchive, "hotspots", "hotspot_archive_upsert"),
        (ForecastTable, "forecast_responses", "forecast_latest_upsert"),
    ],
)
def test_upserts_are_idempotent_and_independent_of_order_and_batching(
    spark, awkward_dir, tmp_path, kind, table, name
):
    raw_df = read_table(spark, awkward_dir, table)
    for bucket in (2, 0, 1, 2):
        kind(spark, str(tmp_path)).apply(
            raw_df.filter(F.pmod(F.hash("*"), 3) == bucket)
        )
    assert_matches_sql(spark, awkward_dir, name, kind(spark, str(tmp_path)).read())


def test_load_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    for load_id, days in [(0, (1, 2)), (1, (2, 3)), (1, (2, 3)), (0, (1, 2)), (2, ())]:
        DailyFeatureTable(spark, str(tmp_path)).apply(load(spark, *days), load_id)
    assert counts(spark, tmp_path) == {1: 1, 2: 2, 3: 1}
    assert {path.name for path in tmp_path.glob("version=2-*/date=*")} == {
        "date=2024-10-02",
        "date=2024-10-03",
    }
    with pytest.raises(ValueError, match="expects load 3"):
        DailyFeatureTable(spark, str(tmp_path)).apply(load(spark, 1), 4)


def test_interrupted_merge_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    DailyFeatureTable(spark, str(tmp_path)).apply(load(spark, 1, 2), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "record", raise_interrupted)
        DailyFeatureTable(spark, str(tmp_path)).apply(load(spark, 2, 3), 1)
    assert counts(spark, tmp_path) == {1: 1, 2: 1}
    DailyFeatureTable(spark, str(tmp_path)).apply(load(spark, 2, 3), 1)
    assert counts(spark, tmp_path) == {1: 1, 2: 2, 3: 1}


def test_stale_writer_fails_without_modifying_table(spark, tmp_path):
    writer, stale_writer = (DailyFeatureTable(spark, str(tmp_path)) for _ in range(2))
    writer.apply(load(spark, 1))
    with pytest.raises(FileExistsError):
        stale_writer.apply(load(spark, 2))
    assert counts(spark, tmp_path) == {1: 1}


def test_partition_fragmented_by_appends_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MOST_VERSIONS", 2)
    table = stored_table.StoredTable(
        spark, str(tmp_path), "id bigint, part int", "part"
    )
    for end in (2, 4, 6):
        table.add_new(spark.range(end).withColumn("part", F.lit(0)), ["id"])
    assert len(table.folders()) == 1
    assert_same_rows(table.read(), [(row_id, 0) for row_id in range(6)])


def test_catch_up_counts_rows_exactly_once_after_failure_and_new_pulls(
    spark, small_dir, tmp_path
):
    class FailingTable(DailyFeatureTable):
        def apply(self, raw, load=None):
            if load == 2:
                raise InterruptedError
            super().apply(raw, load)

    raw_df = read_table(spark, small_dir, "hotspots")
    with pytest.raises(InterruptedError):
        FailingTable(spark, str(tmp_path)).catch_up(
            raw_df.filter("landed_at < '2024-10-25'"), loads=3
        )
    for _ in range(2):
        features_df = DailyFeatureTable(spark, str(tmp_path)).catch_up(raw_df, loads=1)
        assert_matches_sql(spark, small_dir, "daily_features_incremental", features_df)
    assert len(list(tmp_path.glob("version=*"))) == 3


LATE_ROWS = {
    "hotspots": [
        [make_hotspot(pull_id=5), make_hotspot(pull_id=5, frp=None, bright_ti4=10)],
        [
            make_hotspot(-119, pull_id=6),
            make_hotspot(-118, pull_id=2, landed_at=datetime(2024, 10, 1, 13)),
        ],
        [
            make_hotspot(pull_id=5),
            make_hotspot(pull_id=5, frp=10, bright_ti4=None),
            make_hotspot(-117, pull_id=5),
        ],
    ],
    "forecast_responses": [
        [make_response(5, [period()])],
        [make_response(2, [period()], url="site-b")],
        [make_response(3, [period(temperature=1)], fetched_at=datetime(2024, 10, 2))],
    ],
}


@pytest.mark.parametrize(
    "kind, table",
    [
        (DailyFeatureTable, "hotspots"),
        (HotspotArchive, "hotspots"),
        (ForecastTable, "forecast_responses"),
    ],
)
def test_catch_up_includes_late_rows_with_equal_or_older_timestamp_or_id(
    spark, tmp_path, kind, table
):
    class FailingTable(kind):
        def apply(self, raw, load=None):
            raise InterruptedError

    first, second, third = LATE_ROWS[table]
    path = str(tmp_path / "table")
    kind(spark, path).catch_up(create_df(spark, first, table))
    with pytest.raises(InterruptedError):
        FailingTable(spark, path).catch_up(
            create_df(spark, first + second + third, table)
        )
    kind(spark, path).catch_up(create_df(spark, first + second, table))
    full_load_table = kind(spark, str(tmp_path / "scratch"))
    full_load_table.apply(
        all_rows_df := create_df(spark, first + second + third, table)
    )
    for _ in range(2):
        assert_same_rows(
            kind(spark, path).catch_up(all_rows_df), full_load_table.read()
        )


def test_loads_are_bounded_by_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(HotspotArchive, "LOAD_ROWS", 4)
    pulls = [
        make_hotspot(pull_id=day, landed_at=datetime(2024, 10, day))
        for day in range(1, 9)
    ]
    archive = HotspotArchive(spark, str(tmp_path))
    assert (
        archive.catch_up(create_df(spark, pulls, "hotspots"), loads=1).count() == 1
        and archive.stored.loads == 2
    )


@pytest.mark.parametrize(
    "kind, read, written",
    [(HotspotArchive, 0, 3), (DeduplicatedDetections, 2, 2), (CellSessions, 2, 21)],
)
def test_small_batch_avoids_full_table_scan_and_rewrite(
    spark, tmp_path, monkeypatch, kind, read, written
):
    history = [
        make_hotspot(-120 + cell, acq_date=f"2024-10-{day}")
        for cell in range(20)
        for day in range(1, 31, 2)
    ]
    batch = [
        make_hotspot(-120, 40, "2024-10-27"),
        make_hotspot(-119, 40, "2024-10-27", 1300),
        make_hotspot(-90, 30, "2024-10-28"),
    ]
    table, full_load_table = (
        kind(spark, str(tmp_path / name)) for name in ("table", "whole")
    )
    table.apply(create_df(spark, history, "hotspots"))
    full_load_table.apply(create_df(spark, history + batch, "hotspots"))
    list_dirs = table.stored.folders
    scanned_dirs = set()
    with monkeypatch.context() as patch:
        patch.setattr(
            table.stored,
            "folders",
            lambda partitions: scanned_dirs.update(list_dirs(partitions))
            or list_dirs(partitions),
        )
        table.apply(create_df(spark, batch, "hotspots"))
    [version_dir] = tmp_path.glob("table/version=2-*")
    assert (
        len(scanned_dirs) <= read
        and spark.read.parquet(str(version_dir)).count() == written
    )
    assert_same_rows(table.read(), full_load_table.read())


def test_stored_keys_are_not_shuffled_for_small_batch(spark, tmp_path, monkeypatch):
    table = stored_table.StoredTable(
        spark, str(tmp_path), "id bigint, part int", "part"
    )
    plans = []
    table.add_new(spark.range(1000).withColumn("part", F.lit(0)), ["id"])
    monkeypatch.setattr(
        table, "replace", lambda partitions, df, load: plans.append(physical_plan(df))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        table.add_new(spark.range(998, 1001).withColumn("part", F.lit(0)), ["id"])
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_compaction_and_expiration_preserve_rows(spark, tmp_path):
    archive = HotspotArchive(spark, str(tmp_path))
    for days in [(1, 2), (2, 3)]:
        archive.apply(load(spark, *days))
    rows_before = archive.read().collect()
    archive.compact()
    superseded = archive.stored.superseded()
    assert [path.rpartition("=")[2] for path in superseded] == ["2024-10-02"] * 2
    assert not any(
        path.partition("version")[2] in str(archive.read().inputFiles())
        for path in superseded
    )
    assert len(rows_before) == 3 and "Exchange" not in physical_plan(archive.read())
    assert_same_rows(archive.read(), rows_before)
