"""Tests for streaming jobs under restarts, out-of-order input and micro-batch replay."""

import os
from collections import defaultdict
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from embergrid.plans.incremental import DailyFeatureTable
from embergrid.queries import live
from embergrid.sources.arrivals import read_table_as_stream, read_parquet_stream
from embergrid.sources.feed_folder import FeedFolder
from embergrid.streaming import jobs, live_tables
from tests import awkward_tables
from tests.support import (
    TABLE_SCHEMAS,
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    expected_rows,
    make_hotspot,
    period,
    make_response,
)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing and committing the last batch, so the stream replays it on restart."""
    last_commit = max(
        (output_dir / "_checkpoint" / "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def run_with_restarts(
    spark, base_dir: Path, table_name: str, job, batches: list[list]
) -> str:
    """Run `job` after each input batch, simulating a pre-commit crash between runs, and return its output path."""
    (base_dir / "in").mkdir()
    for batch_index, rows in enumerate(batches):
        if batch_index:
            delete_last_commit(base_dir / "out")
        pq.write_table(
            arrow_table(rows, table_name), base_dir / "in" / f"{batch_index}.parquet"
        )
        stream = read_parquet_stream(
            spark, str(base_dir / "in"), TABLE_SCHEMAS[table_name], 1
        )
        job(stream, path=str(base_dir / "out")).awaitTermination()
    return str(base_dir / "out")


def test_weather_enrichment_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    rows = awkward_tables.tables()["hotspots"]
    job = partial(jobs.tag_with_weather, data_dir=awkward_dir)
    path = run_with_restarts(spark, tmp_path, "hotspots", job, [rows[1::2], rows[::2]])
    assert_matches_sql(
        spark,
        awkward_dir,
        "stream_hotspot_weather",
        live_tables.EnrichedHotspots(spark, path).read(),
    )


def test_each_file_is_ingested_once_even_if_corrupt_or_old(spark, tmp_path):
    def ingest(name: str, content: bytes, mtime: int) -> None:
        (tmp_path / "in" / name).write_bytes(content)
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        jobs.ingest_files(
            FeedFolder(spark, str(tmp_path / "in")), str(tmp_path / "out"), 1
        ).awaitTermination()

    valid_csv = b"latitude,longitude,acq_date,acq_time\n40,-120,2024-10-01,830"
    (tmp_path / "in").mkdir()
    ingest("a.csv", valid_csv, 1_700_000_000)
    delete_last_commit(tmp_path / "out")
    # These bytes are deliberately invalid UTF-8.
    ingest("bad.csv", b'\xff\xfe"\x00\n\x80,', 1_700_000_001)
    ingest("old.txt", valid_csv, 1_600_000_000)
    ingested_df = spark.read.parquet(str(tmp_path / "out")).select(
        "file_name", "confidence", "region_id"
    )
    assert_same_rows(ingested_df, [("a.csv", "nan", 1), ("old.txt", "nan", 1)])


def test_duplicates_are_dropped_regardless_of_lateness_or_formatting(spark, tmp_path):
    batches = [
        [make_hotspot(pull_id=1), make_hotspot(acq_date="2025-06-01", pull_id=1)],
        [
            make_hotspot("-1.2e2", " 40 ", "2024-10-1", "12:00", pull_id=2),
            make_hotspot(acq_date="2023-01-01", pull_id=2),
        ],
    ]
    path = run_with_restarts(spark, tmp_path, "hotspots", jobs.deduplicate, batches)
    deduped_df = live_tables.DeduplicatedDetections(spark, path).read()
    assert_same_rows(
        deduped_df.select("date", "pull_id"),
        [("2024-10-01", 1), ("2025-06-01", 1), ("2023-01-01", 2)],
    )


def test_alert_is_emitted_once_in_batch_containing_tenth_hotspot(spark, tmp_path):
    path = run_with_restarts(
        spark,
        tmp_path,
        "hotspots",
        jobs.raise_alerts,
        [[make_hotspot()] * count for count in (9, 2, 5)],
    )
    assert [
        row.count_at_alert
        for row in live_tables.FlareAlerts(spark, path).read().collect()
    ] == [11]


def test_late_hotspot_merges_two_sessions(spark, tmp_path):
    first_batch = [
        make_hotspot(),
        make_hotspot(acq_date="2024-10-03"),
        make_hotspot(acq_date="2024-10-04", acq_time="1201"),
    ]
    path = run_with_restarts(
        spark,
        tmp_path,
        "hotspots",
        jobs.track_sessions,
        [first_batch, [make_hotspot(acq_date="2024-10-02")]],
    )
    sessions = (
        live_tables.CellSessions(spark, path)
        .read()
        .select("first_seen", "hotspot_count")
    )
    assert_same_rows(
        sessions, [(datetime(2024, 10, 1, 12), 3), (datetime(2024, 10, 4, 12, 1), 1)]
    )


def test_daily_weather_row_is_removed_when_its_only_hour_changes_date(spark, tmp_path):
    older = make_response(1, [period("2024-10-02T20:00:00-06:00", 90)])
    newer = make_response(2, [period("2024-10-03T02:00:00Z", 50)])
    path = run_with_restarts(
        spark, tmp_path, "forecast_responses", jobs.track_weather, [[older], [newer]]
    )
    assert_same_rows(
        live_tables.SiteWeather(spark, path).read().select("date", "temp_max"),
        [("2024-10-03", 50.0)],
    )


@pytest.mark.parametrize("files", [1, 6])
def test_landing_table_is_streamed_in_multiple_batches(
    spark, small_dir, tmp_path, files
):
    hotspots = spark.read.parquet(f"{small_dir}/hotspots.parquet")
    hotspots.repartition(files).write.parquet(str(tmp_path / "hotspots.parquet"))
    query = jobs.track_sessions(
        read_table_as_stream(spark, str(tmp_path), "hotspots", 3), str(tmp_path / "out")
    )
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_deduplication_keeps_one_input_row_per_detection(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    values_by_key = defaultdict(set)
    for row in expected_rows(input_dir, "hotspots_clean"):
        values = (row["date"], row["pull_id"], row["frp"], row["confidence"])
        values_by_key[
            row["source_api"], row["latitude"], row["longitude"], row["timestamp"]
        ].add(values)
    deduped_rows = live.stream_hotspot_dedup(spark, input_dir).collect()
    assert sorted(row[:4] for row in deduped_rows) == sorted(values_by_key)
    assert all(row[4:] in values_by_key[row[:4]] for row in deduped_rows)
