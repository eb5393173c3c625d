"""Small landing tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from itertools import product

from tests.support import make_hotspot, lookup, period, make_response

NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "inf",
    "1.5d",
    "12,5",
    "0x1p3",
    "1e999",
    "-3.5",
    "+.5",
    "7.",
    "2E1",
    "\xa04\t",
]
TIMES = [
    None,
    "",
    " 23:59 ",
    *"5 830 830.0 08h30 8:30 7: : 7:5:30 2400 0860 25:10 12345".split(),
]
DATES = [
    None,
    "",
    "2024-10-5",
    " 2024-11-03 ",
    "2024-09-31",
    "2024/10/02",
    "2024-10-02T00:00",
    "2024-10",
]
HEADER = "latitude,longitude,acq_date,acq_time,frp,confidence"


def tables(seed: int = 5) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "hotspots": _make_hotspots(rng),
        "hotspot_files": _files(),
        "point_lookups": _make_lookups(rng),
        "forecast_responses": _make_responses(rng),
        "map_files": _make_maps(rng),
        "state_severity": _make_state_severity(rng),
        "state_shapes": _make_state_shapes(),
        "study_grids": _make_study_grids(),
    }


def _make_hotspots(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        day = datetime(2024, 10, rng.choice([1, 2, 3, 6, 7, 8, 9, 10, 11, 12, 20, 21]))
        jitter = rng.choice([0.004, 0.05, 1.5])
        row = make_hotspot(
            round(-120 + rng.uniform(-jitter, jitter), 3),
            round(40 + rng.uniform(-jitter, jitter), 3),
            day.date(),
            rng.choice(["0", "900", "1000", "1001", "2330"]),
            pull_id=rng.randrange(9),
            landed_at=day + timedelta(hours=rng.choice([3, 24, 30, 30.001, 200])),
            source_api=rng.choice(["THERM_K1_NRT", "THERM_K2_NRT", "therm_k1_nrt"]),
            frp=rng.choice([*NUMBERS, 1.25, 4, 80.5]),
            bright_ti4=rng.choice([None, 310.5, 367]),
            scan=rng.choice(NUMBERS),
            confidence=rng.choice(
                [None, " ", "h", " HIGH\xa0", "Nominal", "l", "85", "ÉLEVÉE"]
            ),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [make_hotspot(acq_time=time) for time in TIMES] + [
        make_hotspot(acq_date=day) for day in DATES
    ]
    rows += [make_hotspot(latitude=number) for number in NUMBERS]
    return rows + [
        make_hotspot(*point)
        for point in [(-125, 24), (-66, 50), (-65.999, 40), (179.9, -89), (-999, 40)]
    ]


def _files() -> list[tuple]:
    contents = [
        (
            "plain.csv",
            f"{HEADER}\n40,-120,2024-10-01,830,5,h\n40.3,-120,2024-10-02,830,,\n",
        ),
        (
            "plain.csv",
            f"\ufeff\r\n \n{HEADER}\r\n\r\n40,-120,2024-10-01,830,5,n\r\n{HEADER}\r\n41\r\n,,,",
        ),
        (
            "_odd name+%20/é.txt",
            ' ACQ_TIME ,Longitude,latitude,"acq_date",latitude\n9:5,-119,"41",2024-10-3,1,2,3',
        ),
        (
            ".quoted.csv",
            f'{HEADER}\n"40"," -120 ",2024-10-02,"1,2","a""b",""\n4"0,"-120,2024-10-02,1',
        ),
        ("no_time.csv", "latitude,longitude,acq_date\n40,-120,2024-10-01"),
        ("header_only.csv", HEADER),
        ("page.csv", "<html>\n<body>Try again</body>\n</html>"),
        ("blank.txt", " \n\t\r\n "),
        ("null.csv", None),
        ("upper.CSV", f"{HEADER}\n40,-120,2024-10-01,830,5,h"),
        ("partial.csv.tmp", None),
    ]
    return [
        (file_id, name, datetime(2024, 10, 3), text)
        for file_id, (name, text) in enumerate(contents, -2)
    ]


def _make_lookups(rng: random.Random) -> list[dict]:
    valid = lookup()["body"]
    malformed = [
        None,
        "",
        valid[:-3],
        valid + " x",
        f"[{valid}]",
        valid.replace('"', "'"),
        '{"properties": 5}',
    ]
    mistyped = [
        valid.replace(*change)
        for change in [("3", '"3"'), ("3", "3.5"), ('"ABC"', "7"), ("gridX", "gridx")]
    ]
    rows = [lookup(body=body) for body in malformed + mistyped]
    rows += [lookup(http_status=status) for status in (None, 404, 500)]
    rows += [
        lookup(latitude=math.nan),
        lookup(longitude=-math.inf),
        lookup(latitude=1e6),
    ]
    rows += [lookup(url="site-b"), lookup()]
    for _ in range(150):
        point = (-120 + rng.randint(-12, 12) / 8, 40 + rng.randint(-12, 12) / 8)
        rows.append(
            lookup(
                0,
                *point,
                url=rng.choice(
                    ["site-a", "site-b", "site-c", "site-c", "never-fetched"]
                ),
            )
        )
    return [{**row, "lookup_id": lookup_id} for lookup_id, row in enumerate(rows)]


def _make_responses(rng: random.Random) -> list[dict]:
    def make_random_period() -> dict:
        utc_offset = rng.choice(["Z", "-06:00", "+06:00", "-12:00"])
        return period(
            f"2024-10-{rng.randint(1, 12):02}T{rng.choice([0, 6, 9, 12, 18]):02}:00:00{utc_offset}",
            rng.choice([None, "n/a", "61", " 7.5 ", -4, 55, 90.5, True, {"value": 3}]),
            rng.choice(
                [None, "calm", "8 mph", "5 to 10 mph", "5-10", "2.5 mph, gusts 30", 12]
            ),
            rng.choice([None, "VRB", " nw ", "N", "NNE", "S", "ese"]),
            rng.choice([None, 5, "40", 85]),
        )

    valid = make_response(periods=[period()])["body"]
    rows = [
        make_response(body=body)
        for body in [
            None,
            valid[:-2],
            valid + "}",
            "{}",
            "[]",
            '{"properties": {"periods": 3}}',
        ]
    ]
    rows += [
        make_response(periods=[period()], http_status=status)
        for status in (None, 404, 503)
    ]
    start_times = [
        None,
        "soon",
        "2024-02-30T00:00:00Z",
        "2024-10-02T24:00:00Z",
        "2024-10-02T01:00:00",
    ]
    malformed = [None, 5, period(), [1], {}, {**period(), "relativeHumidity": 9}]
    rows.append(
        make_response(
            periods=[
                *malformed,
                *map(period, start_times),
                period("2024-11-03T01:30:00-06:00"),
            ]
        )
    )
    for _ in range(45):
        fetched_at = datetime(2024, 10, rng.randint(1, 9), rng.choice([6, 7]))
        periods = [make_random_period() for _ in range(25)]
        rows.append(
            make_response(
                0, periods, rng.choice(["site-a", "site-b", "site-c"]), fetched_at
            )
        )
    return [{**row, "fetch_id": fetch_id} for fetch_id, row in enumerate(rows)]


def _make_maps(rng: random.Random) -> list[tuple]:
    def make_feature(property_names: list[str]) -> dict:
        values = [
            None,
            "n/a",
            " 15 ",
            "1",
            1,
            1.0,
            0,
            -0.5,
            15,
            22.25,
            "1e2",
            True,
            [1],
        ]
        return {
            "properties": {
                "date": "2023-07-01",
                **{name: rng.choice(values) for name in property_names},
            }
        }

    property_names = ["cell_id", "score", "max_frp", "predicted_fire_next_day"]
    collections = [
        [make_feature(property_names) for _ in range(30)],
        [make_feature([*property_names, "actual_fire_next_day"]) for _ in range(30)],
        [
            None,
            7,
            {"properties": None},
            {"properties": "x"},
            {"properties": {"score": 3}},
        ],
        [],
    ]
    contents = [json.dumps({"features": features}) for features in collections]
    contents += [contents[1], contents[0][:-1], contents[0] + "]", None, "{}"]
    return [
        (map_id, datetime(2023, 7, 2), content)
        for map_id, content in enumerate(contents)
    ]


def _make_state_severity(rng: random.Random) -> list[tuple]:
    states = [None, "", "AA", "aa", "BB", "É", 'Q"\\,', "two\nlines"]
    classes = [
        None,
        "Low",
        " Low",
        "Low ",
        "high",
        "Moderate",
        "High",
        "Critical",
        "Extreme",
    ]
    metric_values = [None, math.nan, 0.0, 12.5, 80.0]
    rows = [
        (
            date(2024, 9, rng.choice([2, 9])),
            rng.choice(states),
            rng.choice(metric_values),
            rng.choice(classes),
        )
        + (rng.choice([None, 3, 9]), *rng.choices(metric_values, k=3))
        for _ in range(150)
    ]
    return [
        *rows,
        *rows[:9],
        (date(2024, 9, 16), None, None, "Low", None, None, None, None),
    ]


def _make_state_shapes() -> list[tuple]:
    outlines = {
        "BB": [
            (-121, 39),
            (-120, 39),
            (-120, 40),
            (-120.5, 39.5),
            (-121, 40),
            (-121, 39),
        ],
        "AA": [
            (-120.25, 39.75),
            (None, 1),
            (-119, 39.75),
            (math.nan, 2),
            (-119, 41),
            (3, math.inf),
            (-120.25, 41),
        ],
        "CC": [(-121.5, 40), (-120, 41.5), (-120, 40), (-121.5, 41.5)],
        "DD": [(-1e9, 23), (-100, 23), (-100, 30), (-1e9, 30)],
        "EE": [(-120, 40)],
        "FF": [],
    }
    return [
        (code, "Name", [{"lon": x, "lat": y} for x, y in ring])
        for code, ring in outlines.items()
    ]


def _make_study_grids() -> list[tuple]:
    def make_grid(width: float, height: float, exclude=()) -> list[tuple]:
        positions = [
            position
            for position in product(range(9), repeat=2)
            if position not in exclude
        ]
        lons = [-120.5 + x * width for x in range(10)]
        lats = [39.5 + y * height for y in range(10)]
        return [(lons[x], lats[y], lons[x + 1], lats[y + 1]) for x, y in positions]

    shapes = [
        (0, 0, 8, 8),
        (8, 0, 8.01, 0.01),
        (8, 8, 9, 9),
        (4, 4, 12, 6),
        (2, 2, 2, 3),
        (8, 7, 8, 7),
        (9, 0, 8, 8),
    ]
    grids = [
        make_grid(0.5, 0.5, exclude=[(4, y) for y in range(8)])[::-1],
        make_grid(0.1, 0.25),
        make_grid(0.125, 0.125) + make_grid(0.125, 0.125)[:45],
        [
            *shapes,
            *shapes,
            (-2, -0.0, -0.0, 2),
            (-1, 0, 0, math.inf),
            (math.nan, 0, 0, 1),
            (-300, -1, 300, 0),
        ],
        [(-120, 40, -120, 40)],
    ]
    return [
        (study_id, index * 7, *box)
        for study_id, boxes in enumerate(grids)
        for index, box in enumerate(boxes)
    ]
