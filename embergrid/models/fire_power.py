"""Impute fire radiative power (FRP) for detections where the feed has no value."""

from pyspark.sql import DataFrame

from embergrid.models.examples import estimate_amount, is_held_out
from embergrid.operators.cleaning import clean_hotspots
from embergrid.runtime import store

# Each reading's valid range, and a normalization expression that maps typical values close to 0.
_READING_SPECS = {
    "bright_ti4": (200, 500, "(bright_ti4 - 330) / 30"),
    "bright_ti5": (200, 500, "(bright_ti5 - 290) / 30"),
    "scan": (0.1, 10, "ln(scan / 0.5)"),
    "track": (0.1, 10, "ln(track / 0.5)"),
}


def impute_frp(raw: DataFrame) -> DataFrame:
    """Predict `estimated_frp` for cleaned hotspots that have no measured FRP or fall in the held-out final week.

    The model is trained on measured rows before that week, so the week's `measured_frp` can be used for evaluation.
    """
    columns = (
        "latitude",
        "longitude",
        "timestamp",
        "date",
        *_READING_SPECS,
        "frp AS measured_frp",
    )
    hotspots = store(clean_hotspots(raw, fill_frp=False).selectExpr(*columns))
    needs_prediction = is_held_out(hotspots) | hotspots.measured_frp.isNull()
    predictions = estimate_amount(
        hotspots.filter(~needs_prediction),
        hotspots.filter(needs_prediction),
        _build_feature_exprs(),
        "measured_frp",
        "estimated_frp",
    )
    return predictions.select(
        "latitude",
        "longitude",
        "timestamp",
        "bright_ti4",
        "measured_frp",
        "estimated_frp",
    )


def _build_feature_exprs() -> list[str]:
    """Build each reading's validity indicator, normalized value and squared term. All are 0 for invalid readings."""
    return [
        f"IF({name} BETWEEN {low} AND {high}, {term}, 0)"
        for name, (low, high, normalized) in _READING_SPECS.items()
        for term in ("1", normalized, f"pow({normalized}, 2)")
    ]
