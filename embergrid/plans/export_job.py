"""Export job: convert saved predictions to GeoJSON cell polygons and a cleaned CSV copy for the dashboard."""

import logging
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions.geo import BOUNDS
from embergrid.operators.maps import cell_feature, prepare_for_publication
from embergrid.operators.scoring import PREDICTION_COLUMNS
from embergrid.runtime import run_concurrently, store
from embergrid.sources import storage
from embergrid.sources.geojson import write_empty_map, write_maps
from embergrid.sources.rewrite import FolderRewriter
from embergrid.sources.tables import read_csv, write_csv

log = logging.getLogger(__name__)

_COLUMN_TYPES = PREDICTION_COLUMNS | dict.fromkeys(BOUNDS, "double")


def run(
    spark: SparkSession,
    predictions_path: str,
    map_path: str,
    csv_path: str,
    owner_map_path: str | None = None,
) -> int:
    """Export all files in the predictions folder as one map per date and as CSV, and return the row count.

    Missing cell bounds are filled from the owner map written with the predictions. Nothing is overwritten unless
    every row has bounds. `csv_path` may be the predictions folder itself. If there are no predictions, a single
    empty map is written.
    """
    row_count = _export(spark, predictions_path, map_path, csv_path, owner_map_path)
    if not row_count:
        write_empty_map(spark, map_path)
    return row_count


def publish(
    spark: SparkSession,
    predictions_path: str,
    map_path: str,
    owner_map_path: str | None = None,
) -> int:
    """Export like `run`, but rewrite the predictions CSV in place and write no map if there are no predictions."""
    return _export(spark, predictions_path, map_path, predictions_path, owner_map_path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions CSV folder using its header, casting known columns and leaving the rest as strings."""
    df = read_csv(spark, path)
    return df.withColumns(
        {
            name: F.col(name).cast(_COLUMN_TYPES[name])
            for name in df.columns
            if name in _COLUMN_TYPES
        }
    )


def _export(
    spark: SparkSession,
    source_path: str,
    map_path: str,
    csv_path: str,
    owner_map_path: str | None,
) -> int:
    in_place = storage.qualify_path(spark, source_path) == storage.qualify_path(
        spark, csv_path
    )
    for path_a, path_b in combinations(
        filter(
            None, [source_path, map_path, not in_place and csv_path, owner_map_path]
        ),
        2,
    ):
        if storage.overlap(spark, path_a, path_b):
            raise ValueError(f"The folders {path_a} and {path_b} overlap")

    rewriter = FolderRewriter(spark, source_path)
    owner_map = spark.read.parquet(owner_map_path) if owner_map_path else None
    predictions = store(
        prepare_for_publication(read(spark, rewriter.source()), owner_map)
    )
    _, row_count = run_concurrently(
        spark,
        lambda: write_maps(predictions, cell_feature(predictions.columns), map_path),
        lambda: (
            rewriter.write(predictions)
            if in_place
            else write_csv(predictions, csv_path)
        ),
    )
    log.info("Export: %d rows", row_count)
    return row_count
