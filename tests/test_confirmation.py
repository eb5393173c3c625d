import random
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from embergrid import runtime
from embergrid.operators import confirmation
from embergrid.operators.confirmation import ProximityThresholds, count_confirmations
from tests.support import assert_same_rows, create_df, physical_plan

SCHEMA = "source_api string, latitude double, longitude double, timestamp timestamp_ntz"
MIDNIGHT = datetime(2024, 10, 2)


def brute_force_confirmations(rows: list[tuple], thresholds: ProximityThresholds):
    sources, latitudes, longitudes, timestamps = map(np.array, zip(*rows))
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    unit_vectors = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    minutes = timestamps.astype("datetime64[m]").astype(int)
    for i, row in enumerate(rows):
        distances_km = (
            2
            * 6371
            * np.arcsin(np.linalg.norm(unit_vectors - unit_vectors[i], axis=1) / 2)
        )
        yield *row, len(
            set(
                sources[
                    (distances_km <= thresholds.km)
                    & (abs(minutes - minutes[i]) <= thresholds.minutes)
                ]
            )
            - {row[0]}
        )


@pytest.mark.parametrize(
    "close, few",
    [
        (ProximityThresholds(), 256),
        (ProximityThresholds(), 2),
        (ProximityThresholds(3.0, 10), 256),
    ],
)
def test_sparse_detections_and_dense_fires_1km_apart_match_brute_force(
    spark, close, few
):
    rng = random.Random(6)

    def make_detection(
        source: str, lat: float, lon: float, jitter_degrees: float, jitter_minutes: int
    ) -> tuple:
        timestamp = MIDNIGHT + timedelta(
            minutes=rng.randint(-jitter_minutes, jitter_minutes)
        )
        return (
            source,
            lat + rng.uniform(0, jitter_degrees),
            lon + rng.uniform(0, jitter_degrees),
            timestamp,
        )

    rows = [
        make_detection(rng.choice("abc"), lat, -0.04, 0.08, 300)
        for lat in (-0.04, 49.9, 75)
        for _ in range(400)
    ]
    rows += [
        make_detection(source, lat, -120, 0.001, 70)
        for source, lat in (("a", 40), ("b", 40.0096))
        for _ in range(300)
    ]
    assert_same_rows(
        count_confirmations(create_df(spark, rows + rows[:50], SCHEMA), close, few),
        brute_force_confirmations(rows, close),
    )


def test_sixty_minute_threshold_is_inclusive(spark):
    minute_offsets = {"a": -30, "b": 30, "c": 91}
    rows = [
        (source, 40.0, -120.0, MIDNIGHT + timedelta(minutes=offset))
        for source, offset in minute_offsets.items()
    ]
    confirmations_df = count_confirmations(create_df(spark, rows, SCHEMA)).select(
        "source_api", "confirming_sources"
    )
    assert_same_rows(confirmations_df, [("a", 1), ("b", 1), ("c", 0)])


def verify_and_capture_plans(spark, monkeypatch, rows: list[tuple]) -> str:
    """Check confirmations against brute force; return the physical plans of stored intermediates and the result."""
    plans = []
    for module, name in ((confirmation, "store"), (runtime, "materialize")):
        original = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda df, original=original: plans.append(physical_plan(df))
            or original(df),
        )
    with runtime.session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        confirmations_df = count_confirmations(
            create_df(spark, rows + rows[::7], SCHEMA)
        )
        plans.append(physical_plan(confirmations_df))
        assert_same_rows(
            confirmations_df, brute_force_confirmations(rows, ProximityThresholds())
        )
    return "\n".join(plans)


def make_fire_detections(num_detections: int, stddev_degrees: float) -> list[tuple]:
    rng = random.Random(num_detections)
    timestamps = [
        MIDNIGHT + timedelta(minutes=rng.randint(-70, 70))
        for _ in range(num_detections)
    ]
    return [
        (
            rng.choice("abc"),
            rng.gauss(40.02, stddev_degrees),
            rng.gauss(-120.03, stddev_degrees),
            ts,
        )
        for ts in timestamps
    ]


def test_sparse_detections_are_shuffled_only_by_block(spark, monkeypatch):
    plans = verify_and_capture_plans(
        spark, monkeypatch, make_fire_detections(1000, 0.1)
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plans) == ["block", "block"]


def test_skewed_detections_avoid_sort_based_aggregation_per_detection(
    spark, monkeypatch
):
    plans = verify_and_capture_plans(
        spark,
        monkeypatch,
        make_fire_detections(6000, 0.01) + make_fire_detections(1000, 0.1),
    )
    assert "open_boxes" in plans and not re.search(
        r"(ObjectHash|Sort)Aggregate\(keys?=\[id#", plans
    )


@pytest.mark.parametrize("detections", [500, 3000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, detections):
    monkeypatch.setattr(confirmation, "VISITS_PER_TASK", 50)
    rows = make_fire_detections(detections, 0.5)
    actual = (
        count_confirmations(create_df(spark, rows, SCHEMA))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in actual],
        brute_force_confirmations(rows, ProximityThresholds()),
    )
    assert max(Counter(row.task for row in actual).values()) <= 100
