import csv
import json

import pytest
from pyspark.errors import PySparkException

from embergrid.functions.geo import BOUNDS
from embergrid.operators.map_reports import load_features
from embergrid.operators.scoring import PREDICTION_COLUMNS
from embergrid.plans import export_job
from embergrid.queries.maps import export_prediction_map, publish_daily_maps
from embergrid.sources import rewrite
from embergrid.sources.geojson import read_maps
from embergrid.sources.tables import write_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    expected_rows,
    make_hotspot,
    write_landing_tables,
)


def make_cells_with_bounds(spark, num_cells: int):
    date_expr = "concat('2024-10-0', id % 2 + 1) AS date"
    return spark.range(num_cells).selectExpr(
        date_expr, "id AS cell_id", *(f"1D AS {name}" for name in BOUNDS)
    )


def test_exported_features_contain_prediction_and_polygon_ring(spark, small_dir):
    exported_df = export_prediction_map(spark, small_dir)
    assert_matches_sql(
        spark, small_dir, "prediction_rings", exported_df.drop("feature")
    )
    properties = []
    for row in exported_df.collect():
        feature = json.loads(row.feature)
        assert (feature["type"], feature["geometry"]) == (
            "Feature",
            {"type": "Polygon", "coordinates": [row.ring]},
        )
        assert [feature["properties"].pop(name) for name in BOUNDS] == [
            row[name] for name in BOUNDS
        ]
        assert list(feature["properties"]) == list(PREDICTION_COLUMNS)
        properties.append(feature["properties"].values())
    assert_same_rows(
        properties,
        [row.values() for row in expected_rows(small_dir, "predict_next_day")],
    )


def test_export_reads_all_files_drops_ground_truth_and_loads_in_dashboard(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for part in range(2):
        lines = [
            f"{cell_id},1,7.5,0,0,1,1"
            for cell_id in range(part * 6000, (part + 1) * 6000)
        ]
        header = ",".join(["cell_id", "actual_fire_next_day", "score", *BOUNDS])
        (tmp_path / "in" / f"{part}.csv").write_text("\n".join([header, *lines]))
    assert (
        export_job.run(spark, *(str(tmp_path / name) for name in ("in", "map", "copy")))
        == 12000
    )
    documents = [file.read_text() for file in tmp_path.glob("map/*/*.geojson")]
    assert [json.loads(document)["type"] for document in documents] == [
        "FeatureCollection"
    ] and "actual" not in "".join(documents)
    csv_rows = [
        row
        for file in tmp_path.glob("copy/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(csv_rows) == 12000 and list(csv_rows[0]) == ["cell_id", "score", *BOUNDS]
    loaded_df = load_features(read_maps(spark, str(tmp_path / "map"))).select(
        "cell_id", "score"
    )
    assert_same_rows(loaded_df, [(cell_id, 7.5) for cell_id in range(12000)])


def test_export_raises_on_missing_bounds_and_unknown_cells(spark, tmp_path):
    (tmp_path / "in.csv").write_text("cell_id,min_lon,min_lat\n5,0,0")
    paths = [str(tmp_path / name) for name in ("in.csv", "map", "copy", "owners")]
    with pytest.raises(ValueError, match="max_lon, max_lat$"):
        export_job.run(spark, *paths[:3])
    spark.range(2).selectExpr(
        "id AS cell_id", "1D AS max_lon", "1D AS max_lat"
    ).write.parquet(paths[3])
    with pytest.raises(PySparkException, match="Cell 5 is not in the owner map"):
        export_job.run(spark, *paths)
    assert not (tmp_path / "map").exists() and not (tmp_path / "copy").exists()


def test_export_writes_one_document_per_date_with_unique_feature_keys(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "map", "copy")]
    write_csv(make_cells_with_bounds(spark, 12000), paths[0])
    export_job.run(spark, *paths)
    feature_counts = {
        file.parent.name: len(json.loads(file.read_text())["features"])
        for file in tmp_path.glob("map/*/[!.]*")
    }
    assert feature_counts == {"date=2024-10-01": 6000, "date=2024-10-02": 6000}
    assert (
        load_features(read_maps(spark, paths[1]))
        .select("map_id", "feature_index")
        .distinct()
        .count()
        == 12000
    )

    write_csv(make_cells_with_bounds(spark, 0), paths[0])
    assert export_job.run(spark, *paths) == 0
    documents = [json.loads(file.read_text()) for file in tmp_path.glob("map/*/[!.]*")]
    assert documents == [{"type": "FeatureCollection", "features": []}]


@pytest.mark.parametrize("written_since", [None, 3])
def test_failed_in_place_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch, written_since
):
    input_dir = str(tmp_path / "in")
    maps_dir = str(tmp_path / "map")

    def failing_write_csv(df, path):
        return write_csv(
            df.filter("assert_true(cell_id < 0) IS NULL") if path == input_dir else df,
            path,
        )

    write_csv(make_cells_with_bounds(spark, 10), input_dir)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(rewrite, "write_csv", failing_write_csv)
        export_job.run(spark, input_dir, maps_dir, f"{input_dir}/")
    assert not list(tmp_path.glob("in/*.csv"))
    if written_since:
        write_csv(make_cells_with_bounds(spark, written_since), input_dir)
    for _ in range(2):
        assert export_job.publish(spark, input_dir, maps_dir) == (written_since or 10)
        assert_same_rows(
            export_job.read(spark, input_dir),
            make_cells_with_bounds(spark, written_since or 10),
        )


def test_publish_rejects_output_path_overlapping_input(spark, tmp_path):
    write_csv(make_cells_with_bounds(spark, 1), str(tmp_path / "out" / "in"))
    with pytest.raises(ValueError, match="overlap"):
        export_job.publish(spark, str(tmp_path / "out" / "in"), str(tmp_path / "out"))
    assert export_job.read(spark, str(tmp_path / "out" / "in")).count() == 1


def test_published_maps_contain_predictions_for_each_date(spark, small_dir, tmp_path):
    predictions = expected_rows(small_dir, "predict_next_day")
    rows = publish_daily_maps(spark, small_dir).collect()
    assert sorted(row.date for row in rows) == sorted(
        {pred["date"] for pred in predictions}
    )
    for row in rows:
        expected = [pred for pred in predictions if pred["date"] == row.date]
        actual = [
            feature["properties"] for feature in json.loads(row.document)["features"]
        ]
        assert all(
            list(properties) == [*PREDICTION_COLUMNS, *BOUNDS] for properties in actual
        )
        assert_same_rows(
            [list(properties.values())[:-4] for properties in actual],
            [pred.values() for pred in expected],
        )
        positive_count = sum(pred["predicted_fire_next_day"] for pred in expected)
        max_score = max(pred["score"] for pred in expected)
        assert_same_rows(
            [row[1:6]],
            [
                (
                    expected[0]["target_date"],
                    len(expected),
                    positive_count,
                    max_score,
                    len(expected),
                )
            ],
        )
    assert publish_daily_maps(
        spark, write_landing_tables(tmp_path, hotspots=[make_hotspot()])
    ).isEmpty()
