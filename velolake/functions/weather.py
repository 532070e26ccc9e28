"""Classification and plausible ranges of weather readings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Condition labels exactly as the provider writes them.
FAIR_CONDITIONS = ("Clear", "Clouds", "Mist", "Fog", "Haze")
ADVERSE_CONDITIONS = ("Drizzle", "Rain", "Snow", "Thunderstorm")
KNOWN_CONDITIONS = (*FAIR_CONDITIONS, *ADVERSE_CONDITIONS)

# Inclusive bounds; out-of-range values indicate wrong units or sensor error codes.
PLAUSIBLE_RANGES = {
    "temperature_celsius": (-60, 60),
    "humidity_percent": (0, 100),
    "wind_speed_m_s": (0, 75),
}

ADVERSE = "adverse"
FAIR = "fair"
UNKNOWN = "unknown"


def weather_class(
    condition: Column, adverse_conditions: Sequence[str] = ADVERSE_CONDITIONS
) -> Column:
    """Return ``adverse`` on an exact label match, ``unknown`` for null, otherwise ``fair``."""
    return (
        when(condition.isNull(), UNKNOWN)
        .when(condition.isin(*adverse_conditions), ADVERSE)
        .otherwise(FAIR)
    )


def is_plausible(col_name: str) -> Column:
    """Check whether column ``col_name`` is within its plausible range; null for null input."""
    return col(col_name).between(*PLAUSIBLE_RANGES[col_name])


def null_if_implausible(col_name: str) -> Column:
    """Return column ``col_name`` with out-of-range values replaced by null."""
    return when(is_plausible(col_name), col(col_name))
