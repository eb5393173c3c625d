"""Run the weather, prediction and export jobs in order on a shared grid, resuming after any interruption."""

import json
import logging
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.operators.grid import Grid
from embergrid.operators.map_reports import load_features
from embergrid.operators.regions import Topology
from embergrid.plans import export_job, prediction_job, weather_job
from embergrid.plans.season import FireSeason
from embergrid.plans.settings import Outputs, Settings
from embergrid.sources import storage
from embergrid.sources.geojson import read_maps
from embergrid.sources.tables import table_path

log = logging.getLogger(__name__)

INPUTS = ("hotspots", "point_lookups", "forecast_responses")
PARQUET_OUTPUTS = ("hotspots_partitioned", *Topology._fields)
CSV_OUTPUTS = ("daily_features", "predictions")


class Refresh:
    """A resumable refresh of the outputs under `root` from the tables in `data_dir`.

    A journal records the input fingerprint, the grid and each completed job. A job is skipped only if it
    completed with the current inputs and settings, its outputs are complete, and no upstream job had to run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str,
        settings: Settings = Settings(),
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._outputs = Outputs(root)
        self._settings = settings
        self._journal = storage.Journal(spark, self._outputs["_progress"])

    def run(self) -> list[str]:
        """Run the unfinished jobs and return their names."""
        vars(self).pop("_season", None)
        fingerprint = self._describe_inputs()
        if self._journal.state.get("inputs") != fingerprint:
            grid = FireSeason.load(self._spark, self._data_dir, self._settings).grid
            self._journal.record(inputs=fingerprint, grid=asdict(grid), finished={})

        finished_jobs, executed_jobs = {}, []
        for name, job in (
            ("weather", self._weather),
            ("prediction", self._prediction),
            ("export", self._export),
        ):
            if not self._is_finished(name):
                # Invalidate this job and all downstream jobs before modifying any output.
                self._record(finished_jobs)
                self._record({**finished_jobs, name: job()})
                executed_jobs.append(name)
            finished_jobs[name] = self._journal.state["finished"][name]
        log.info("Refresh: ran %s", ", ".join(executed_jobs) or "nothing")
        return executed_jobs

    def row_counts(self) -> DataFrame:
        """Read back the nine outputs and return the row count of each."""
        spark, outputs = self._spark, self._outputs
        tables = {
            name: spark.read.schema("cell_id bigint").parquet(outputs[name])
            for name in PARQUET_OUTPUTS
        }
        tables |= {
            name: spark.read.csv(outputs[name], "date string", header=True)
            for name in CSV_OUTPUTS
        }
        tables["weather_region_daily"] = self._written_weather()
        tables["predictions_map"] = load_features(
            read_maps(spark, outputs["predictions_map"])
        )
        records = spark.range(0, 1, 1, 1).select(
            F.explode(F.lit(list(tables))).alias("output"), F.lit(0).alias("n")
        )
        for name, table in tables.items():
            records = records.union(table.select(F.lit(name), F.lit(1)))
        return records.groupBy("output").agg(F.sum("n").alias("row_count"))

    def _weather(self) -> list[str]:
        paths = self._outputs["weather_region_daily"], self._outputs["weather_errors"]
        report = weather_job.run_for_active_regions(
            self._season.placed, self._grid(), self._data_dir, *paths
        )
        return ["weather_region_daily"] if report.rows else []

    def _prediction(self) -> list[str]:
        prediction_job.publish(self._season, self._written_weather(), self._outputs)
        return [*PARQUET_OUTPUTS, *CSV_OUTPUTS]

    def _export(self) -> list[str]:
        output_names = ["predictions_map", "predictions_csv"]
        paths = [
            self._outputs[name] for name in ("predictions", *output_names, "owner_map")
        ]
        export_job.run(self._spark, *paths)
        return output_names

    @cached_property
    def _season(self) -> FireSeason:
        """The gridded hotspots and topology tables, staged by the first job that needs them."""
        return FireSeason.load(
            self._spark, self._data_dir, self._settings, self._grid()
        ).staged(self._outputs)

    def _written_weather(self) -> DataFrame:
        """Read this refresh's weather output, ignoring stale data from a previous grid if the job wrote nothing."""
        weather_outputs = self._journal.state["finished"]["weather"]
        return weather_job.read(
            self._spark,
            self._outputs["weather_region_daily"] if weather_outputs else None,
        )

    def _grid(self) -> Grid:
        return Grid(**self._journal.state["grid"])

    def _is_finished(self, job_name: str) -> bool:
        outputs = self._journal.state["finished"].get(job_name)
        return outputs is not None and all(
            storage.is_complete(self._spark, self._outputs[name]) for name in outputs
        )

    def _record(self, finished_jobs: dict[str, list[str]]) -> None:
        if finished_jobs != self._journal.state["finished"]:
            self._journal.record(
                **{**self._journal.state, "finished": dict(finished_jobs)}
            )

    def _describe_inputs(self) -> str:
        """Fingerprint the settings and the input files' paths, sizes and modification times. No content is read."""
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([table_path(self._data_dir, name) for name in INPUTS])
        [(digest,)] = files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).collect()
        return json.dumps({"files": digest, **asdict(self._settings)})
