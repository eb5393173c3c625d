"""Wind speed and direction parsing, and the hourly fire weather index."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from embergrid.functions.geo import clamp
from embergrid.functions.text import finite_or_null, strip

# The sixteen compass points, clockwise from north, 22.5 degrees apart.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()


def wind_speed_mph(text: Column) -> Column:
    """Return the mean of the numbers in a string such as `5 to 10 mph`, or null if there are none."""
    numbers = F.regexp_extract_all(text, F.lit(r"[0-9]++(?:\.[0-9]++)?"), 0)
    total = F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    return finite_or_null(F.try_divide(total, F.size(numbers)))


def wind_direction_degrees(text: Column) -> Column:
    """Convert a case-insensitive compass abbreviation to degrees clockwise from north, or null if unrecognized."""
    degrees = [22.5 * index for index in range(len(COMPASS_POINTS))]
    return F.try_element_at(
        F.map_from_arrays(F.lit(COMPASS_POINTS), F.lit(degrees)), F.upper(strip(text))
    )


def fosberg_index(temp_f: Column, humidity: Column, wind_mph: Column) -> Column:
    """Compute the Fosberg fire weather index (Fosberg 1978), from 0 to 100. Return null if any input is null.

    The index increases with wind speed and decreases with fine fuel equilibrium moisture content (Simard 1968).
    """
    moisture = (
        F.when(
            humidity < 10, 0.03229 + 0.281073 * humidity - 0.000578 * humidity * temp_f
        )
        .when(humidity <= 50, 2.22749 + 0.160107 * humidity - 0.014784 * temp_f)
        .otherwise(
            21.0606 + humidity * (0.005565 * humidity - 0.00035 * temp_f - 0.483199)
        )
    ) / 30
    damping = 1 - 2 * moisture + 1.5 * moisture**2 - 0.5 * moisture**3
    index = damping * F.hypot(F.lit(1.0), wind_mph) / 0.3002
    return F.when(index.isNotNull(), clamp(index, 0.0, 100.0))
