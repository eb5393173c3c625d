"""Queries for cleaning, validating and archiving the hotspot feed."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.functions.geo import NATIONAL_BOX, Box
from embergrid.operators import cleaning, confirmation, feed_files
from embergrid.plans.incremental import HotspotArchive
from embergrid.runtime import scratch_folder
from embergrid.sources.feed_folder import FeedFolder
from embergrid.sources.tables import read_documents, read_table, write_parquet


def hotspots_clean(
    spark: SparkSession, data_dir: str, box: Box | None = NATIONAL_BOX
) -> DataFrame:
    """Parse the feed into typed, timestamped hotspots within a bounding box (national by default)."""
    hotspots = cleaning.clean_hotspots(read_table(spark, data_dir, "hotspots"), box)
    ingestion_columns = ("pull_id", "landed_at", "source_api")
    measurement_columns = (
        "frp",
        "bright_ti4",
        "bright_ti5",
        "scan",
        "track",
        "confidence",
    )
    return hotspots.select(
        *ingestion_columns,
        "latitude",
        "longitude",
        "timestamp",
        "date",
        *measurement_columns
    )


def hotspots_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows with all their raw fields, and return their key fields and rejection reason."""
    rejected = cleaning.get_rejected_hotspots(read_table(spark, data_dir, "hotspots"))
    quarantined = write_parquet(rejected, scratch_folder(spark, "quarantine"))
    return quarantined.select(
        "pull_id", "source_api", *cleaning.REQUIRED_FIELDS, "reason"
    )


def hotspot_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the download folder from its archive and read its data rows, matching columns by name."""
    return FeedFolder.restore(
        read_table(spark, data_dir, "hotspot_files"), scratch_folder(spark, "downloads")
    ).read()


def hotspot_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded file is ingested, its missing columns and its valid row count."""
    return feed_files.audit_files(read_documents(spark, data_dir, "hotspot_files"))


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, rejected rows, missing FRP and late-arriving rows per sensor and arrival date."""
    return cleaning.summarize_feed_quality(read_table(spark, data_dir, "hotspots"))


def hotspot_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all pulls incrementally into the archive and return the latest values for each detection."""
    return HotspotArchive(spark, scratch_folder(spark, "archive")).catch_up(
        read_table(spark, data_dir, "hotspots")
    )


def cross_sensor_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other sensors that detected fire within one kilometre and one hour of each detection."""
    return confirmation.count_confirmations(hotspots_clean(spark, data_dir))
