"""The command line: `python -m embergrid <job> ...`, or `__main__.py` under `spark-submit`."""

import argparse
import logging
import time
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from embergrid.functions.geo import NATIONAL_BOX, Box
from embergrid.operators.grid import CELL_SIZE, NUM_REGIONS
from embergrid.plans import (
    export_job,
    incremental,
    prediction_job,
    sheet_job,
    weather_job,
)
from embergrid.plans.refresh import Refresh
from embergrid.plans.settings import Outputs, Settings
from embergrid.queries import catalog
from embergrid.runtime import scratch_scope
from embergrid.session import build_session
from embergrid.sources.arrivals import read_parquet_stream
from embergrid.sources.feed_folder import FeedFolder
from embergrid.sources.tables import read_table, table_path
from embergrid.streaming import jobs

_INCREMENTAL_TABLES = {
    "archive": incremental.HotspotArchive,
    "features": incremental.DailyFeatureTable,
    "forecasts": incremental.ForecastTable,
}
_STREAMING_JOBS = {
    "detections": jobs.deduplicate,
    "features": jobs.track_features,
    "predictions": jobs.track_predictions,
    "sessions": jobs.track_sessions,
    "alerts": jobs.raise_alerts,
    "weather": jobs.track_weather,
    "tags": jobs.tag_with_weather,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log = logging.getLogger("embergrid")
    log.setLevel(logging.INFO)
    started = time.monotonic()
    spark = build_session(f"embergrid {args.job}", args.partitions)
    with scratch_scope(spark):
        args.run(spark, args)
    log.info("Finished %s in %.1f seconds", args.job, time.monotonic() - started)


def _weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """write each region's daily weather and the failed requests that affect it"""
    outputs = Outputs(args.output)
    weather_job.run(
        spark,
        args.input,
        outputs["weather_region_daily"],
        _settings(args),
        outputs["weather_errors"],
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """score every burning cell for the next date"""
    outputs = Outputs(
        args.output,
        predictions=args.predictions_path,
        daily_features=args.daily_features_path,
        weather_region_daily=args.weather_path,
    )
    run = prediction_job.run_from_files if args.from_files else prediction_job.run
    options = {"refresh_weather": True} if args.refresh_weather else {}
    run(
        spark,
        args.input,
        outputs,
        _settings(args),
        write_intermediates=args.write_intermediates,
        **options,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """turn a folder of predictions into one GeoJSON map per date and a CSV copy"""
    outputs = Outputs(args.output)
    export_job.run(
        spark,
        args.input,
        outputs["predictions_map"],
        outputs["predictions_csv"],
        args.owner_map,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """write one GeoJSON map per date, and the clean CSV over the predictions"""
    export_job.publish(spark, args.input, args.output, args.owner_map)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """run weather, prediction and export, or what is left of them"""
    refresh = Refresh(spark, args.input, args.output, _settings(args))
    refresh.run()
    refresh.row_counts().orderBy("output").show(truncate=False)


def _sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """build the weekly state sheets"""
    sheet_job.run(spark, args.input, Outputs(args.output)["state_sheets"])


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge what has landed since the last update into a lasting table"""
    landed = read_table(
        spark,
        args.input,
        "forecast_responses" if args.table == "forecasts" else "hotspots",
    )
    _INCREMENTAL_TABLES[args.table](spark, args.output).catch_up(landed, args.loads)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """follow arriving files"""
    if args.kind == "files":
        query = jobs.ingest_files(
            FeedFolder(spark, args.input),
            args.output,
            args.files_per_batch,
            args.interval,
        )
    else:
        name = "forecast_responses" if args.kind == "weather" else "hotspots"
        schema = read_table(spark, args.input, name).schema
        stream = read_parquet_stream(
            spark, table_path(args.input, name), schema, args.files_per_batch
        )
        options = {"data_dir": args.input} if args.kind == "tags" else {}
        query = _STREAMING_JOBS[args.kind](
            stream, path=args.output, interval=args.interval, **options
        )
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the result of a ready-made query to a new Parquet folder"""
    catalog()[args.name](spark, args.input).write.parquet(args.output)


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        args.cell_size,
        args.regions,
        None if args.no_box else Box(*args.box),
        args.source,
        args.day_range,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="embergrid", description="Next-day wildfire risk on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True)

    def command(
        run, *parents: argparse.ArgumentParser, **choices: Iterable
    ) -> argparse.ArgumentParser:
        job = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        job.set_defaults(run=run)
        for name, options in choices.items():
            job.add_argument(name, choices=sorted(options))
        job.add_argument("input", help="the folder to read")
        job.add_argument("output", help="the folder to write")
        job.add_argument("--partitions", type=int, help="shuffle partitions")
        return job

    scope = argparse.ArgumentParser(add_help=False)
    scope.add_argument("--cell-size", type=float, default=CELL_SIZE, help="in degrees")
    scope.add_argument("--regions", type=int, default=NUM_REGIONS)
    scope.add_argument(
        "--box", type=float, nargs=4, default=NATIONAL_BOX, metavar=Box._fields
    )
    scope.add_argument(
        "--no-box", action="store_true", help="keep hotspots wherever they are"
    )
    scope.add_argument("--source", help="only this sensor product")
    scope.add_argument(
        "--day-range", type=int, help="only so many of the newest calendar days"
    )

    command(_weather, scope)
    predict = command(_predict, scope)
    origin = predict.add_mutually_exclusive_group()
    origin.add_argument(
        "--from-files",
        action="store_true",
        help="the input holds downloaded .txt and .csv files",
    )
    origin.add_argument(
        "--refresh-weather",
        action="store_true",
        help="first write the weather for this grid",
    )
    predict.add_argument(
        "--write-intermediates",
        action="store_true",
        help="keep the five Parquet tables",
    )
    for name in ("predictions", "daily-features", "weather"):
        predict.add_argument(
            f"--{name}-path", help="instead of its folder under the output"
        )
    for export in (_export, _publish):
        command(export).add_argument(
            "--owner-map", help="the Parquet table that has the cells' bounds"
        )
    command(_refresh, scope)
    command(_sheets)
    command(_update, table=_INCREMENTAL_TABLES).add_argument(
        "--loads", type=int, default=1, help="in so many steps"
    )
    stream = command(_stream, kind=["files", *_STREAMING_JOBS])
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; without it the stream ends when it has caught up',
    )
    command(_query, name=catalog())
    return parser
