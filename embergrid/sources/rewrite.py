"""Crash-safe, in-place overwrite of a CSV folder that is also the job's input."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.sources import storage
from embergrid.sources.tables import write_csv


class FolderRewriter:
    """Overwrites a folder in place, keeping a full staging copy in `<folder>_rewrite` until the write completes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._journal = storage.Journal(spark, f"{self._folder}_rewrite")

    def source(self) -> str:
        """Return the path to read: the staging copy if a rewrite was interrupted and no write has completed since."""
        interrupted = self._journal.state
        if interrupted and storage.completed_at(self._spark, self._folder) in (
            None,
            interrupted["completed_at"],
        ):
            return interrupted["copy"]
        return self._folder

    def write(self, rows: DataFrame) -> int:
        """Overwrite the folder with `rows`, which must be materialized elsewhere, and return the row count."""
        with storage.passing_folder(
            self._spark, f"{self._folder}_rewrite"
        ) as staging_path:
            write_csv(rows, staging_path)
            self._journal.record(
                copy=staging_path,
                completed_at=storage.completed_at(self._spark, self._folder),
            )
            row_count = write_csv(rows, self._folder)
            self._journal.record()
        return row_count
