from datetime import datetime

import pytest

from embergrid.functions.geo import Box
from embergrid.operators import cleaning
from embergrid.sources.tables import read_table
from tests.support import create_df, make_hotspot


def test_normalizes_column_names_and_defaults_optional_columns(spark):
    raw_df = create_df(
        spark,
        [(40.5, -120, "2024-10-1", 830, "x")],
        "a double, b int, c string, d int, e string",
    )
    [row] = cleaning.clean_hotspots(
        raw_df.toDF(" Latitude", "LONGITUDE ", "Acq_Date", "acq_time", "latitude")
    ).collect()
    assert (row.latitude, row.longitude) == (40.5, -120)
    assert (row.timestamp, row.date) == (datetime(2024, 10, 1, 8, 30), "2024-10-01")
    assert (row.frp, row.bright_ti4, row.scan, row.confidence) == (
        0,
        0,
        None,
        "unknown",
    )


@pytest.mark.parametrize("name", cleaning.REQUIRED_FIELDS)
def test_missing_required_column_raises_with_column_name(spark, name):
    with pytest.raises(ValueError, match=f": {name}$"):
        cleaning.clean_hotspots(
            create_df(spark, [make_hotspot()], "hotspots").drop(name)
        )


def test_bounding_box_is_inclusive_configurable_and_optional(spark):
    raw_df = create_df(
        spark,
        [
            make_hotspot(-125, 24),
            make_hotspot(-66, 50),
            make_hotspot(-125.001, 30),
            make_hotspot(10, 5),
        ],
        "hotspots",
    )
    assert cleaning.clean_hotspots(raw_df).count() == 2
    assert cleaning.clean_hotspots(raw_df, Box(0, 0, 20, 20)).count() == 1
    assert cleaning.clean_hotspots(raw_df, None).count() == 4


def test_rejected_rows_include_first_failure_reason_and_raw_fields(spark):
    rows = [
        make_hotspot("x", 99, "x", "x"),
        make_hotspot(0, 99, "x", "x"),
        make_hotspot(0, 99, acq_time="x"),
        make_hotspot(0, " 99 "),
    ]
    raw_df = create_df(spark, rows, "hotspots")
    rejected_df = cleaning.get_rejected_hotspots(raw_df)
    assert [row.reason for row in rejected_df.collect()] == [
        "bad_position",
        "bad_date",
        "bad_time",
        "outside_box",
    ]
    assert rejected_df.drop("reason").collect() == raw_df.collect()


def test_every_row_is_either_clean_or_rejected(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "hotspots")
    assert (
        cleaning.clean_hotspots(raw_df).count()
        + cleaning.get_rejected_hotspots(raw_df).count()
        == raw_df.count()
    )


def test_day_range_counts_calendar_days_across_date_formats(spark):
    date_formats = ["2024-09-0{}", "2024-9-{}", "\t2024-09-0{}", "\xa02024-09-{} "]
    rows = [
        make_hotspot(acq_date=date_format.format(day))
        for day in (1, 2, 3, 5)
        for date_format in date_formats
    ]
    recent_df = cleaning.get_recent_hotspots(
        create_df(spark, [*rows, make_hotspot("x", acq_date="2024-09-09")], "hotspots"),
        3,
    )
    assert (
        sorted(row.date for row in recent_df.collect())
        == ["2024-09-03"] * 4 + ["2024-09-05"] * 4
    )


def test_day_range_is_relative_to_latest_date_with_valid_row(spark):
    rows = [
        make_hotspot(-120 if day < 4 else 0, acq_date=f"2024-10-{day}")
        for day in range(1, 20)
    ]
    recent_df = cleaning.get_recent_hotspots(create_df(spark, rows, "hotspots"), 2)
    assert sorted(row.date for row in recent_df.collect()) == [
        "2024-10-02",
        "2024-10-03",
    ]
