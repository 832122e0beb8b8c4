"""Daily time series definitions shared by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.series import DailySeries

# The two grains: one row per station and day, and one row per reading.
STATION_DAYS = DailySeries(("station_id",), "observation_date")
SERIES = DailySeries(("station_id", "datatype"), "observation_date")

# Just beyond the lowest and highest air temperatures ever measured, in degrees Celsius.
PLAUSIBLE_TEMPERATURE_RANGE = (-90, 60)
# Gaps of up to this many days are interpolated within the series. Longer ones are imputed from neighbours.
SHORT_GAP_DAYS = 3
# Much smaller than a reading's precision and much larger than floating-point error. Adding it to a
# threshold makes a comparison of temperature differences exact.
ROUNDING_TOLERANCE = 1e-10


def null_if_implausible(temperature_col: str) -> Column:
    """Return the temperature, or null if it is outside the plausible range."""
    return F.when(
        F.col(temperature_col).between(*PLAUSIBLE_TEMPERATURE_RANGE),
        F.col(temperature_col),
    )


def filter_plausible_temperatures(temperatures: DataFrame) -> DataFrame:
    """Filter readings to the plausible range for model fitting, and cast ``value`` to double."""
    return temperatures.filter(
        F.col("value").between(*PLAUSIBLE_TEMPERATURE_RANGE)
    ).withColumn("value", F.col("value").cast("double"))
