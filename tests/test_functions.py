"""Test column functions against Python's built-in parsers. All malformed input is synthetic."""

import csv
import io
import json
import math
import random
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from embergrid.functions import clock, documents, text, weather
from tests.support import create_df


def evaluate(spark, function, values) -> dict:
    return dict(
        create_df(spark, [(value,) for value in values], "v string")
        .select("v", function(F.col("v")))
        .collect()
    )


def assert_function_outputs(spark, function, cases: dict) -> None:
    assert evaluate(spark, function, cases) == cases


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    def parse_number(value: str):
        value = value.strip()
        if re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII
        ) and math.isfinite(float(value)):
            return float(value)

    edge_cases = "NaN -Infinity +inf 0x1p3 0x1p 1e999 1e308 −1 １".split() + [
        "9" * 400,
        "0" * 400 + "1",
        "1\0",
        "\x011",
    ]
    assert_function_outputs(
        spark,
        text.to_number,
        {
            value: parse_number(value)
            for value in all_texts("19.-+ed \xa0", 4) + edge_cases
        },
    )


def test_to_whole_number_preserves_precision(spark):
    cases = {
        " 7 ": 7,
        "7.0": 7,
        "7e2": 700,
        "-3": -3,
        "7.5": None,
        "1e30": None,
        "x": None,
        str(2**62 + 1): 2**62 + 1,
    }
    assert_function_outputs(spark, text.to_whole_number, cases)


def test_parse_hhmm_matches_reference_parser(spark):
    def parse_hhmm(value: str):
        if ":" in value:
            parts = value.strip().split(":")[:2]
        else:
            digits = re.sub(r"\D", "", value.split(".")[0])
            parts = [digits[:-2], digits[-2:] or "none"]
        if all(re.fullmatch(r"\d{0,2}", part) for part in parts):
            hour, minute = (int(part or 0) for part in parts)
            return hour * 100 + minute if hour < 24 and minute < 60 else None

    values = all_texts("0246:.h ", 5) + [str(number) for number in range(2500)]
    assert_function_outputs(
        spark, clock.parse_hhmm, {value: parse_hhmm(value) for value in values}
    )


def test_parse_day_accepts_only_valid_dates(spark):
    cases = dict.fromkeys(
        ["2024-10", "2024-10-5T", "24-10-05", "+2024-10-05", "0000-01-01", "", None]
    )
    for year, month, day in product([999, 2023, 2024], range(14), range(33)):
        try:
            expected = date(year, month, day).isoformat()
        except ValueError:
            expected = None
        cases |= dict.fromkeys(
            [f"{year:04}-{month:02}-{day:02}", f" {year:04}-{month}-{day}\xa0"],
            expected,
        )
    assert_function_outputs(spark, clock.parse_day, cases)


def test_parse_instant_converts_to_utc(spark):
    valid = {
        "2024-11-03T01:30:00-06:00": datetime(2024, 11, 3, 7, 30),
        "2024-03-10T02:30:15Z": datetime(2024, 3, 10, 2, 30, 15),
        "2024-01-01T00:00:00+05:30": datetime(2023, 12, 31, 18, 30),
        "2024-01-01T00:00:00-00:45": datetime(2024, 1, 1, 0, 45),
    }
    invalid = [
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-02-30T00:00:00Z",
        "2024-01-01T00:00:60Z",
        "soon",
        None,
    ]
    assert_function_outputs(spark, clock.parse_instant, valid | dict.fromkeys(invalid))


def test_split_csv_line_round_trips_with_csv_writer(spark):
    rng, cases = random.Random(1), {}
    for quoting in [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 200:
        fields = rng.choices(
            [*all_texts('a," ', 3), 'x"' * 20_000], k=rng.randint(1, 5)
        )
        line = io.StringIO()
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        cases[line.getvalue()] = fields
    assert_function_outputs(spark, text.split_csv_line, cases)


def test_is_json_object_accepts_only_well_formed_objects(spark):
    def is_object(value: str) -> bool:
        try:
            return isinstance(json.loads(value), dict)
        except ValueError:
            return False

    valid_json = '\n{"a": [1, {"b": "c"}], "a": null} '
    edits = product(range(len(valid_json) + 1), ",}]x'", (0, 1))
    mutated = [
        valid_json[:pos] + char + valid_json[pos + n_deleted :]
        for pos, char, n_deleted in edits
    ]
    values = [
        *mutated,
        *(valid_json[:pos] for pos in range(len(valid_json) + 1)),
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
    ]
    assert_function_outputs(
        spark,
        documents.is_json_object,
        {None: False} | {value: is_object(value) for value in values},
    )


def test_parses_wind_speed_and_direction(spark):
    speeds = {
        "5 mph": 5,
        "5 to 10 mph": 7.5,
        "5-10": 7.5,
        "2.5 mph": 2.5,
        "1 to 2, gusts 6": 3,
    }
    speeds |= dict.fromkeys(["calm", None])
    assert_function_outputs(spark, weather.wind_speed_mph, speeds)
    assert_function_outputs(
        spark,
        weather.wind_direction_degrees,
        {"N": 0, " nw\xa0": 315, "NNW": 337.5, "VRB": None, None: None},
    )


def test_fosberg_index_is_100_at_zero_humidity_and_30_mph(spark):
    hourly_df = create_df(
        spark,
        [(80, 0, 30), (80, 0, 60), (60, 100, 0), (80, None, 30)],
        "t double, h double, w double",
    )
    indices = [
        row[0]
        for row in hourly_df.select(
            weather.fosberg_index(hourly_df.t, hourly_df.h, hourly_df.w)
        ).collect()
    ]
    assert indices == [
        pytest.approx(100, abs=0.3),
        100,
        pytest.approx(0, abs=0.3),
        None,
    ]
