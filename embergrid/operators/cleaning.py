"""Parse and validate raw feed rows into typed, timestamped hotspots, and report rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.functions.geo import NATIONAL_BOX, Box
from embergrid.functions.text import is_not_blank, strip, to_number
from embergrid.runtime import built_once, require_columns, with_pushdown_barrier

REQUIRED_FIELDS = ("latitude", "longitude", "acq_date", "acq_time")
MEASUREMENTS = ("bright_ti4", "bright_ti5", "frp", "scan", "track")
FEED_FIELDS = (*REQUIRED_FIELDS, *MEASUREMENTS, "confidence")

# Detections have no id, so these cleaned columns form their natural key.
DETECTION_KEY = ("latitude", "longitude", "timestamp", "source_api")

# Values the feed uses for each confidence class.
LOW_CONFIDENCE = ("l", "low")
NOMINAL_CONFIDENCE = ("n", "nominal")
HIGH_CONFIDENCE = ("h", "high")

LATE_AFTER_HOURS = 24

_PARSED_COLUMNS = ("_latitude", "_longitude", "_day", "_hhmm")


def clean_hotspots(
    raw: DataFrame, box: Box | None = NATIONAL_BOX, fill_frp: bool = True
) -> DataFrame:
    """Return rows with a valid position, date and time inside `box` (None disables the spatial filter).

    Duplicates are kept. Column names are matched ignoring case and padding, and non-feed columns pass through.
    `acq_date` and `acq_time` are replaced by `timestamp` and `date`. Missing `frp` and `bright_ti4` values are
    filled with 0 and so count towards every mean; `fill_frp=False` leaves `frp` null. `confidence` is
    lower-cased, and set to `nan` if blank or `unknown` if the column is absent.
    """
    typed = (
        validate_hotspots(raw, box)
        .filter(_is_valid_hotspot(box))
        .withColumns(_parse_typed_fields())
    )
    zero_fill_cols = ["bright_ti4", "frp"] if fill_frp else ["bright_ti4"]
    filled = typed.withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in zero_fill_cols}
    )
    return filled.drop("acq_date", "acq_time", "reason", *_PARSED_COLUMNS)


def get_rejected_hotspots(raw: DataFrame, box: Box | None = NATIONAL_BOX) -> DataFrame:
    """Return the rows that `clean_hotspots` drops, with their raw fields and rejection `reason`."""
    return (
        validate_hotspots(raw, box).filter("reason IS NOT NULL").drop(*_PARSED_COLUMNS)
    )


def validate_hotspots(raw: DataFrame, box: Box | None = NATIONAL_BOX) -> DataFrame:
    """Add a `reason` column naming each row's first failed check, or null if the row is valid."""
    reason = (
        F.when(F.expr("_latitude IS NULL OR _longitude IS NULL"), "bad_position")
        .when(F.isnull("_day"), "bad_date")
        .when(F.isnull("_hhmm"), "bad_time")
        .when(~_is_valid_hotspot(box), "outside_box")
    )
    return with_pushdown_barrier(
        _normalize_feed_schema(raw), **_parse_position_and_time()
    ).withColumn("reason", reason)


def get_recent_hotspots(
    raw: DataFrame, days: int, box: Box | None = NATIONAL_BOX
) -> DataFrame:
    """Return cleaned hotspots for the `days` calendar days ending on the latest date with a valid row."""
    if days < 1:
        raise ValueError(f"The day range must be at least 1, not {days}")
    feed = _normalize_feed_schema(raw)
    parsed_dates = (
        feed.select("acq_date")
        .distinct()
        .select(clock.parse_day(F.col("acq_date")).alias("day"))
    )
    [(candidates,)] = parsed_dates.agg(
        F.sort_array(F.collect_set("day"), asc=False)
    ).collect()
    # The latest dates may have no valid rows, so widen the lookback exponentially.
    start_date, num_dates = None, 0
    while start_date is None and num_dates < len(candidates):
        num_dates = min(4 * num_dates + 2, len(candidates))
        start_df = _clean_since(feed, candidates[num_dates - 1], box).agg(
            clock.add_days(F.max("date"), 1 - days)
        )
        [(start_date,)] = start_df.collect()
    return _clean_since(feed, start_date, box)


def summarize_feed_quality(raw: DataFrame, box: Box | None = NATIONAL_BOX) -> DataFrame:
    """Aggregate pull counts, row counts, missing `frp` and late-arrival metrics per source and arrival date."""
    is_valid = F.isnull("reason")
    event_time = _parse_typed_fields()["timestamp"]
    landed_at = F.col("landed_at")
    is_late = landed_at > F.timestamp_add("HOUR", F.lit(LATE_AFTER_HOURS), event_time)
    return (
        validate_hotspots(raw, box)
        .groupBy("source_api", F.to_date(landed_at).alias("landed_date"))
        .agg(
            F.count_distinct("pull_id").alias("pulls"),
            F.count("*").alias("raw_rows"),
            F.count_if(is_valid).alias("clean_rows"),
            F.count_if(is_valid & _parse_typed_fields()["frp"].isNull()).alias(
                "missing_frp_rows"
            ),
            F.count_if(is_valid & is_late).alias("late_rows"),
            F.max(
                F.when(is_valid, clock.whole_periods_between(event_time, landed_at, 1))
            ).alias("max_delay_minutes"),
        )
        .withColumn("landed_date", F.col("landed_date").cast("string"))
    )


def _clean_since(feed: DataFrame, start_date: str | None, box: Box | None) -> DataFrame:
    # Filter on the raw string so the scan can skip older rows without parsing them. This is safe because no date
    # format sorts before the canonical one, except with leading ASCII padding, which sorts before all digits.
    candidates = feed.filter(
        (F.col("acq_date") >= start_date) | (F.col("acq_date") < "0")
    )
    return clean_hotspots(candidates, box).filter(F.col("date") >= start_date)


def _normalize_feed_schema(raw: DataFrame) -> DataFrame:
    """Trim and lower-case column names, and ensure every feed field exists as a string column.

    If column names are duplicated, the first occurrence is kept.
    """
    col_names = [name.strip().lower() for name in raw.columns]
    require_columns(col_names, REQUIRED_FIELDS, "the hotspots")
    feed = raw.toDF(
        *[
            "_repeated" if name in col_names[:i] else name
            for i, name in enumerate(col_names)
        ]
    )
    types = dict(feed.dtypes)
    defaults = {
        name: F.lit("unknown" if name == "confidence" else None) for name in FEED_FIELDS
    }
    return feed.drop("_repeated").withColumns(
        {
            name: (F.col(name) if name in types else defaults[name]).cast("string")
            for name in FEED_FIELDS
            if types.get(name) != "string"
        }
    )


@built_once
def _parse_position_and_time() -> dict[str, Column]:
    return {
        "_latitude": to_number(F.col("latitude")),
        "_longitude": to_number(F.col("longitude")),
        "_day": clock.parse_day(F.col("acq_date")),
        "_hhmm": clock.parse_hhmm(F.col("acq_time")),
    }


@built_once
def _is_valid_hotspot(box: Box | None) -> Column:
    is_parsed = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _PARSED_COLUMNS))
    return (
        is_parsed
        if box is None
        else is_parsed & box.contains(F.col("_longitude"), F.col("_latitude"))
    )


@built_once
def _parse_typed_fields() -> dict[str, Column]:
    """Return the typed column expressions as plain projections, so column pruning skips unused measurements."""
    confidence = F.col("confidence")
    return {
        "latitude": F.col("_latitude"),
        "longitude": F.col("_longitude"),
        "timestamp": clock.combine_date_time(F.col("_day"), F.col("_hhmm")),
        "date": F.col("_day"),
        **{name: to_number(F.col(name)) for name in MEASUREMENTS},
        "confidence": (
            F.when(
                confidence.isin(*NOMINAL_CONFIDENCE, *LOW_CONFIDENCE, *HIGH_CONFIDENCE),
                confidence,
            )
            .when(is_not_blank(confidence), F.lower(strip(confidence)))
            .otherwise("nan")
        ),
    }
