"""Trimming, number parsing and CSV splitting for untrusted text."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
_MAX_DOUBLE_DIGITS = 309
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_QUOTED = r'"(?:[^"]++|"")*+"'


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is referenced multiple times."""
    return F.transform(F.array(value), func)[0]


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def is_not_blank(text: Column) -> Column:
    """Check whether `text` contains a non-whitespace character."""
    return text.rlike(f"[^{SPACE}]")


def is_finite(number: Column) -> Column:
    """Check whether `number` is neither infinite nor NaN."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null, evaluating `number` once: `x % inf` is `x` if finite, else NaN."""
    return F.nanvl(number % math.inf, F.lit(None))


def to_number(text: Column) -> Column:
    """Parse a finite ASCII number with optional sign, decimal point, exponent and padding. Return null if invalid.

    A direct cast would also accept `1.5d`, `NaN` and hexadecimal floats. Appending `e0` restricts the cast to
    plain decimals, so almost all values skip the much more expensive regex match.
    """
    use_fast_path = text.between("+", ":") & (F.octet_length(text) < _MAX_DOUBLE_DIGITS)
    fast_path = F.concat(text, F.lit("e0")).try_cast("double")
    fallback = finite_or_null(strip(text).try_cast("double"))
    return F.coalesce(
        F.when(use_fast_path, fast_path),
        F.when(text.rlike(rf"\A{SPACE}*+{_DECIMAL}{SPACE}*+\z"), fallback),
    )


def to_whole_number(text: Column) -> Column:
    """Parse an integer-valued number (`7`, `7.0`, `7e2`) as a bigint. Return null for anything else."""
    is_integer_literal = text.rlike(rf"\A{SPACE}*+[+-]?+[0-9]++{SPACE}*+\z")
    fallback = let(
        to_number(text),
        lambda number: F.when(number % 1 == 0, number.try_cast("bigint")),
    )
    return F.when(is_integer_literal, strip(text).try_cast("bigint")).otherwise(
        fallback
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields, unquoting them and preserving whitespace."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.rlike(rf"\A{_QUOTED}\z"), F.regexp_replace(inner, '""', '"')
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",({_QUOTED}(?=,|\z)|[^,]*+)")
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
