from datetime import datetime

import pytest
from pyspark.sql import functions as F

from embergrid.plans import prediction_job
from embergrid.plans.settings import Outputs
from embergrid.queries import feed, live, prediction
from embergrid.sources.feed_folder import FeedFolder
from embergrid.sources.tables import read_table
from embergrid.streaming import jobs
from tests.support import assert_matches_sql, assert_same_rows, write_landing_tables

EDGE_CASE_FILE_NAMES = [
    "a.csv",
    "_b.csv",
    ".c.txt",
    "pull_2024-10-01T08:30.csv",
    "火" * 80 + ".csv",
    "[x]{y}*?.csv",
]


def make_feed_csv(*days: int) -> str:
    return "latitude,longitude,acq_date,acq_time\n" + "".join(
        f"40,-120,2024-10-{day},830\n" for day in days
    )


def test_columns_are_matched_by_name_in_each_file(spark, tmp_path):
    (tmp_path / "a b+c%41.csv").write_text("latitude,longitude\n40,-120\n")
    (tmp_path / "d.txt").write_text("FRP, Longitude ,latitude\n5,-100,30\n")
    (tmp_path / "e.bak").write_text("latitude,longitude\n1,2\n")
    df = (
        FeedFolder(spark, str(tmp_path))
        .read()
        .select("file_name", "latitude", "longitude", "frp")
    )
    assert_same_rows(
        df, [("a b+c%41.csv", "40", "-120", None), ("d.txt", "30", "-100", "5")]
    )


def test_folder_without_feed_files_raises(spark, tmp_path):
    (tmp_path / "a.CSV").write_text("latitude\n1\n")
    for folder in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match="No .txt or .csv file"):
            FeedFolder(spark, str(folder)).read()


@pytest.mark.parametrize("split_bytes", [1, 40])
def test_rows_do_not_depend_on_split_size(spark, awkward_dir, tmp_path, split_bytes):
    archive_df = read_table(spark, awkward_dir, "hotspot_files")
    path = FeedFolder.restore(archive_df, str(tmp_path / "with space")).path
    assert_matches_sql(
        spark,
        awkward_dir,
        "hotspot_files_read",
        FeedFolder(spark, path, archive_df, split_bytes).read(),
    )


def test_read_predict_and_stream_handle_edge_case_file_names(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in EDGE_CASE_FILE_NAMES:
        (tmp_path / "in" / name).write_text(make_feed_csv(1, 2))
    folder = FeedFolder(spark, str(tmp_path / "in"))
    outputs = Outputs(str(tmp_path))
    prediction_job.run_from_files(spark, folder.path, outputs)
    jobs.ingest_files(folder, outputs["ingested"], 4).awaitTermination()
    assert prediction_job.read(
        spark, outputs["predictions"]
    ).first().current_hotspot_count == len(EDGE_CASE_FILE_NAMES)
    for df in (folder.read(), spark.read.parquet(outputs["ingested"])):
        assert sorted(row.file_name for row in df.collect()) == sorted(
            EDGE_CASE_FILE_NAMES * 2
        )


def test_archive_preserves_duplicate_and_invalid_file_names(spark, tmp_path):
    names = [*EDGE_CASE_FILE_NAMES, "a.csv", "../up/" + "x" * 300 + ".txt"]
    files = [
        (i - 2, name, datetime(2024, 10, 3), make_feed_csv(1, 2))
        for i, name in enumerate([*names, "d.csv.tmp"])
    ]
    data_dir = write_landing_tables(tmp_path, hotspot_files=files)
    assert prediction.predict_from_files(
        spark, data_dir
    ).first().current_hotspot_count == len(names)
    for query in (feed.hotspot_files_read, live.stream_file_ingest):
        assert sorted(
            row.file_name for row in query(spark, data_dir).collect()
        ) == sorted(names * 2)


def test_streaming_splits_large_file_across_tasks_and_skips_missing_file(
    spark, tmp_path
):
    (tmp_path / "out" / "_files").mkdir(parents=True)
    (tmp_path / "out" / "_files" / f"{0:010d}.json").write_text(
        '[["vanished.csv", 100]]'
    )
    (tmp_path / "large.csv").write_text(make_feed_csv(*[1] * 2000))
    query = jobs.ingest_files(
        FeedFolder(spark, str(tmp_path), split_bytes=500), str(tmp_path / "out"), 1
    )
    query.awaitTermination()
    output_df = spark.read.parquet(str(tmp_path / "out")).select(
        F.input_file_name().alias("file")
    )
    rows_per_task = [count for _, count in output_df.groupBy("file").count().collect()]
    assert sum(rows_per_task) == 2000 > max(rows_per_task)
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 2
