"""Prediction map exports and dashboard queries over published maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions.geo import BOUNDS, box_ring
from embergrid.operators import map_reports, maps, overlay, regions
from embergrid.operators.evaluation import with_outcome
from embergrid.operators.grid import NATIONAL_GRID
from embergrid.operators.scoring import IGNITION_THRESHOLD
from embergrid.plans import export_job
from embergrid.plans.season import FireSeason, regional_weather
from embergrid.plans.settings import Outputs
from embergrid.runtime import run_concurrently, scratch_folder
from embergrid.sources.geojson import read_maps
from embergrid.sources.tables import read_documents, write_csv, write_parquet


def export_prediction_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job and return each prediction with its cell's bounds, ring and GeoJSON feature."""
    exported = export_job.read(
        spark, _predict_and_export(spark, data_dir)["predictions_csv"]
    )
    prediction_cols = (
        "date",
        "cell_id",
        "target_date",
        "region_id",
        "score",
        "predicted_fire_next_day",
    )
    feature = F.to_json(maps.cell_feature(exported.columns))
    return exported.select(
        *prediction_cols, *BOUNDS, box_ring().alias("ring"), feature.alias("feature")
    )


def exported_map_summary(
    spark: SparkSession, data_dir: str, min_score: float = IGNITION_THRESHOLD
) -> DataFrame:
    """Run the export job and compute dashboard summary metrics from each date's GeoJSON map."""
    exported = read_maps(spark, _predict_and_export(spark, data_dir)["predictions_map"])
    return map_reports.summary(map_reports.load_features(exported), min_score)


def publish_daily_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each date's map and return its document, summary metrics and row count in the rewritten predictions."""
    season = FireSeason.load(spark, data_dir)
    predictions = season.predictions(regional_weather(season, data_dir))
    labeled = with_outcome(predictions, season.daily).select(
        *predictions.columns, "actual_fire_next_day"
    )
    outputs = _write_with_owner_map(labeled, season)
    export_job.publish(
        spark, outputs["predictions"], outputs["predictions_map"], outputs["owner_map"]
    )
    records = export_job.read(spark, outputs["predictions"])
    return map_reports.summarize_published_maps(
        read_maps(spark, outputs["predictions_map"]), records
    )


def map_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions into blocks of 2 to 16 cells per side, so a national map need not load every cell."""
    season = FireSeason.load(spark, data_dir)
    return maps.aggregate_zoom_levels(
        season.predictions(regional_weather(season, data_dir)), season.grid
    )


def map_features_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published maps into one typed row per feature."""
    return map_reports.load_features(read_documents(spark, data_dir, "map_files"))


def map_summary(
    spark: SparkSession, data_dir: str, min_score: float = IGNITION_THRESHOLD
) -> DataFrame:
    """Return each map's summary metrics with and without the `min_score` filter, plus the filter's range."""
    return map_reports.summary(map_features_load(spark, data_dir), min_score)


def map_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 highest-scoring cells of each map."""
    return map_reports.top_cells(map_features_load(spark, data_dir))


def map_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual fire cells for maps that include outcomes."""
    return map_reports.actual_vs_predicted(map_features_load(spark, data_dir))


def map_archive_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all published maps by month on the national grid to show areas of recurring risk."""
    return overlay.monthly_atlas(map_features_load(spark, data_dir), NATIONAL_GRID)


def _predict_and_export(spark: SparkSession, data_dir: str) -> Outputs:
    season = FireSeason.load(spark, data_dir)
    outputs = _write_with_owner_map(
        season.predictions(regional_weather(season, data_dir)), season
    )
    paths = [
        outputs[name]
        for name in ("predictions", "predictions_map", "predictions_csv", "owner_map")
    ]
    export_job.run(spark, *paths)
    return outputs


def _write_with_owner_map(predictions: DataFrame, season: FireSeason) -> Outputs:
    spark = predictions.sparkSession
    outputs = Outputs(scratch_folder(spark, "export"))
    run_concurrently(
        spark,
        lambda: write_csv(predictions, outputs["predictions"]),
        lambda: write_parquet(
            regions.owner_map(spark, season.grid), outputs["owner_map"]
        ),
    )
    return outputs
