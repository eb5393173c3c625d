"""Date and time helpers for the source feeds. Dates are `yyyy-MM-dd` strings; timestamps are UTC `timestamp_ntz`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from embergrid.functions.text import SPACE

_YEAR = "(?!0000)[0-9]{4}"
_HOUR = "[01]?[0-9]|2[0-3]"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_DATE = rf"\A{SPACE}*+({_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}){SPACE}*+\z"
_DIGIT_TIME = rf"\A(?:(?:{_HOUR})?[0-5])?[0-9]\z"
_COLON_TIME = rf"\A{SPACE}*+({_HOUR}|):([0-5]?[0-9]|)(?::|{SPACE}*+\z)"
_INSTANT = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE})\z"

# Fast path: these patterns match only valid values, so most input skips further validation.
_FAST_PATH_DATE = r"\A[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])\z"
_FAST_PATH_TIME = rf"\A(?:{_HOUR}):?[0-5][0-9]\z"


def parse_day(text: Column) -> Column:
    """Normalize a date to `yyyy-MM-dd`, accepting single-digit months and days. Return null if invalid."""
    fallback = F.regexp_extract(text, _DATE, 1).try_cast("date").cast("string")
    return F.when(text.rlike(_FAST_PATH_DATE), text).when(text.rlike(_DATE), fallback)


def parse_hhmm(text: Column) -> Column:
    """Parse a time of day as an HHmm integer. Return null unless the hour is 0-23 and the minute is 0-59.

    Colon-separated values (`8:30`, `08:30:15`, `7:`) use the first two fields. Other values (`830`, `830.0`,
    `08h30`) use the one to four digits before any decimal point.
    """

    def extract_time_part(group: int) -> Column:
        return F.lpad(F.regexp_extract(text, _COLON_TIME, group), 2, "0").try_cast(
            "int"
        )

    digits = F.regexp_replace(F.substring_index(text, ".", 1), "[^0-9]", "")
    return (
        F.when(text.rlike(_FAST_PATH_TIME), F.replace(text, F.lit(":")).try_cast("int"))
        .when(
            text.rlike(_COLON_TIME), extract_time_part(1) * 100 + extract_time_part(2)
        )
        .when(~text.contains(":") & digits.rlike(_DIGIT_TIME), digits.try_cast("int"))
    )


def combine_date_time(day: Column, hhmm: Column) -> Column:
    """Combine a date and an HHmm integer into a timestamp."""
    return F.timestamp_add(
        "MINUTE",
        F.floor(hhmm / 100) * 60 + hhmm % 100,
        F.to_date(day).cast("timestamp_ntz"),
    )


def parse_instant(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with a `Z`, `+HH:mm` or `-HH:mm` offset into UTC. Return null if invalid."""
    offset_sign = F.substring(text, 20, 1)
    offset_minutes = F.substring(text, 21, 2).try_cast("int") * 60 + F.substring(
        text, 24, 2
    ).try_cast("int")
    minutes_to_utc = (
        F.when(offset_sign == "-", offset_minutes)
        .when(offset_sign == "+", -offset_minutes)
        .otherwise(0)
    )
    local_ts = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(_INSTANT), F.timestamp_add("MINUTE", minutes_to_utc, local_ts)
    )


def whole_periods_between(start: Column, end: Column, minutes: int) -> Column:
    """Count the periods of length `minutes` between two timestamps, rounding toward negative infinity."""
    period_micros = minutes * 60_000_000
    elapsed_micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.call_function(
        "div",
        elapsed_micros - F.pmod(elapsed_micros, period_micros),
        F.lit(period_micros),
    )


def add_days(day: Column | str, days: Column | int) -> Column:
    """Add `days` to a date and return the result as a string."""
    return F.date_add(F.to_date(day), days).cast("string")


def to_epoch_day(day: Column | str) -> Column:
    """Convert a date to the number of days since 1970-01-01."""
    return F.unix_date(F.to_date(day))


def from_epoch_day(epoch_day: Column) -> Column:
    """Convert days since 1970-01-01 to a date string. Inverse of `to_epoch_day`."""
    return F.date_from_unix_date(epoch_day.cast("int")).cast("string")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day` as a date."""
    return F.trunc(F.to_date(day), "week")
