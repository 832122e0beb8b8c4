"""Find gaps in a station's record and interpolate the short ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.series import SERIES, SHORT_GAP_DAYS, STATION_DAYS
from skyledger.feed import WEATHER
from skyledger.operators.frames import cast_decimals_to_double


def find_coverage_gaps(station_days: DataFrame) -> DataFrame:
    """Return the date ranges within a station's record in which all four measures are missing."""
    days_with_data = station_days.filter(
        F.coalesce(*WEATHER.measures.values()).isNotNull()
    )
    return STATION_DAYS.gaps(days_with_data).select(
        "station_id",
        F.date_add("before_date", 1).alias("gap_start"),
        F.date_sub("after_date", 1).alias("gap_end"),
        "gap_days",
    )


def interpolate_short_gaps(
    readings: DataFrame, max_gap_days: int = SHORT_GAP_DAYS
) -> DataFrame:
    """Linearly interpolate a value for each day of a short gap from the readings on either side."""
    short_gaps = SERIES.gaps(cast_decimals_to_double(readings), "value").filter(
        F.col("gap_days") <= max_gap_days
    )
    gap_fraction = F.datediff("observation_date", "before_date") / (
        F.col("gap_days") + 1
    )
    interpolated_value = F.col("before_value") + gap_fraction * (
        F.col("after_value") - F.col("before_value")
    )
    return SERIES.missing_days(short_gaps).select(
        *SERIES.keys,
        "observation_date",
        "before_date",
        "after_date",
        interpolated_value.alias("filled_value")
    )
