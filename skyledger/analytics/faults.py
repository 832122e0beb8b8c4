"""Detect faulty readings that are small enough to pass the range check."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.series import (
    PLAUSIBLE_TEMPERATURE_RANGE,
    ROUNDING_TOLERANCE,
    SHORT_GAP_DAYS,
    STATION_DAYS,
)
from skyledger.feed import (
    AMOUNTS,
    READING_KEYS,
    STATION_DAY_KEYS,
    TEMPERATURES,
    WEATHER,
)
from skyledger.functions.arrays import median
from skyledger.operators.frames import cast_decimals_to_double
from skyledger.operators.joins import skew_join, disable_broadcast
from skyledger.operators.regression import fit
from skyledger.scratch import materialize

SPIKE_DEGREES = 15
STUCK_DAYS = 7
# The fault flags that apply to each datatype.
_FLAGS = {
    "TMAX": ["spike", "stuck"],
    "TMIN": ["spike", "stuck", "crossed"],
    "PRCP": ["negative"],
    "SNOW": ["negative"],
}
# A reviewed value is compared with this many days on either side.
_CONTEXT_DAYS = 5
# A daily range between these multiples of the typical range is closer to 10x than to 1x on a log scale.
_SCALE_ERROR_RATIO_RANGE = (3.2, 32)
_MIN_TYPICAL_RANGE = 3.0
# A day's only temperature is compared with the median of a block of this many days. Real weather never deviates this far.
_SEASON_DAYS = 128
_LARGE_DEVIATION_DEGREES = 25


def flag_faulty_readings(station_days: DataFrame) -> DataFrame:
    """Return one row per reading and detected fault, with the fault type in ``flag``.

    * ``crossed``: a low above the high of the same day.
    * ``negative``: a precipitation or snow amount below zero.
    * ``spike``: a temperature far above, or far below, both the day before and the day after.
    * ``stuck``: a temperature that stays exactly the same for a week or more.
    """
    faults = [(datatype, flag) for datatype, flags in _FLAGS.items() for flag in flags]
    fault_structs = [
        F.struct(
            F.lit(datatype).alias("datatype"),
            F.lit(flag).alias("flag"),
            F.when(_has_fault(datatype, flag), F.col(WEATHER.measures[datatype])).alias(
                "value"
            ),
        )
        for datatype, flag in faults
    ]
    return (
        _with_fault_flags(station_days)
        .filter(F.greatest(*[_has_fault(*fault) for fault in faults]))
        .select(*STATION_DAY_KEYS, F.inline(F.array(*fault_structs)))
        .filter(F.col("value").isNotNull())
    )


def validate_temperatures(station_days: DataFrame) -> DataFrame:
    """Return one row per temperature reading, with ``is_sound`` true if it is plausible and has no fault flags."""

    def build_reading_struct(datatype: str) -> Column:
        value = F.col(WEATHER.measures[datatype])
        is_faulty = F.greatest(
            *[_has_fault(datatype, flag) for flag in _FLAGS[datatype]],
            ~value.between(*PLAUSIBLE_TEMPERATURE_RANGE),
        )
        return F.struct(
            F.lit(datatype).alias("datatype"),
            value.alias("value"),
            (~is_faulty).alias("is_sound"),
        )

    readings = _with_fault_flags(station_days).select(
        *STATION_DAY_KEYS, F.inline(F.array(*map(build_reading_struct, TEMPERATURES)))
    )
    return readings.filter(F.col("value").isNotNull())


def find_scale_error_periods(station_days: DataFrame, min_days: int = 3) -> DataFrame:
    """Find periods in which a station appears to have reported tenths of a degree instead of degrees.

    Such values pass the range check. They appear as closely spaced days that are consistent with the station
    only when divided by ten. The indicators are an implausible temperature, a daily range several times the
    station's typical range or, on days with only one temperature, a large deviation from the seasonal median.
    """
    min_plausible, max_plausible = PLAUSIBLE_TEMPERATURE_RANGE
    station_window = Window.partitionBy("station_id")
    season_window = Window.partitionBy(
        "station_id", F.floor(F.unix_date("observation_date") / _SEASON_DAYS)
    )
    daily_range = F.abs(F.col("temp_max_c") - F.col("temp_min_c"))

    def needs_scaling(value: Column) -> Column:
        seasonal_median = F.median(value).over(season_window)
        has_large_deviation = (
            F.abs(value - seasonal_median)
            > _LARGE_DEVIATION_DEGREES + ROUNDING_TOLERANCE
        )
        is_seasonal_outlier = (
            daily_range.isNull()
            & has_large_deviation
            & (F.abs(value / 10 - seasonal_median) < F.abs(value - seasonal_median) / 2)
        )
        return (
            ~value.between(min_plausible, max_plausible) | is_seasonal_outlier
        ) & value.between(10 * min_plausible, 10 * max_plausible)

    typical_range = F.greatest(
        F.median(daily_range).over(station_window), F.lit(_MIN_TYPICAL_RANGE)
    )
    has_inflated_range = (daily_range - ROUNDING_TOLERANCE).between(
        *(factor * typical_range for factor in _SCALE_ERROR_RATIO_RANGE)
    )
    is_suspect = (
        has_inflated_range
        | needs_scaling(F.col("temp_max_c"))
        | needs_scaling(F.col("temp_min_c"))
    )
    suspect_days = (
        station_days.repartition("station_id")
        .withColumn("is_suspect", is_suspect)
        .filter("is_suspect")
    )
    scaled_means = [
        F.avg(F.col(name) / 10).alias(f"scaled_{name}")
        for name in ("temp_max_c", "temp_min_c")
    ]
    return STATION_DAYS.spells(
        suspect_days, min_days, *scaled_means, max_hole_days=SHORT_GAP_DAYS
    )


def score_reviews(
    reviews: DataFrame, station_days: DataFrame, train_before: date
) -> DataFrame:
    """Train on labelled reviews of readings before ``train_before``, and predict a fault probability for the rest.

    The model is a logistic regression on features that compare a reviewed value with the station's
    readings on the surrounding days. Open reviews are scored too, so they can be prioritized by score.
    """
    reviews_with_value = cast_decimals_to_double(
        reviews.filter(F.col("value").isNotNull())
    )
    features = _review_features()
    is_training = F.col("is_faulty").isNotNull() & (
        F.col("observation_date") < train_before
    )
    examples = materialize(
        _with_context(reviews_with_value, station_days).select(
            "review_id",
            "is_faulty",
            is_training.alias("is_training"),
            *[
                F.coalesce(feature.cast("double"), F.lit(0.0)).alias(name)
                for name, feature in features.items()
            ],
        )
    )
    training_data = examples.filter("is_training").withColumn(
        "label", F.col("is_faulty").cast("double")
    )
    model = fit(LogisticRegression(regParam=1e-3), training_data, list(features))
    return examples.filter(~F.col("is_training")).select(
        "review_id", "is_faulty", model.probability().alias("fault_score")
    )


def _with_fault_flags(station_days: DataFrame) -> DataFrame:
    """Add the fault flag columns that ``_has_fault`` reads."""
    fault_flags = {
        f"{datatype}_negative": F.col(WEATHER.measures[datatype]) < 0
        for datatype in AMOUNTS
    }
    fault_flags["TMIN_crossed"] = F.col("temp_min_c") > F.col("temp_max_c")
    deltas = {}
    for datatype in TEMPERATURES:
        value = F.col(WEATHER.measures[datatype])
        rise_col = f"{datatype}_rise"
        fall_col = f"{datatype}_fall"
        deltas |= {
            rise_col: value - STATION_DAYS.day_before(value),
            fall_col: value - STATION_DAYS.day_after(value),
        }
        spike_magnitude = F.greatest(
            F.least(rise_col, fall_col), -F.greatest(rise_col, fall_col)
        )
        has_both_adjacent_days = (
            F.col(rise_col).isNotNull() & F.col(fall_col).isNotNull()
        )
        fault_flags[f"{datatype}_spike"] = has_both_adjacent_days & (
            spike_magnitude > SPIKE_DEGREES + ROUNDING_TOLERANCE
        )
        fault_flags[f"{datatype}_stuck"] = STATION_DAYS.is_in_run(
            F.col(rise_col) == 0, STUCK_DAYS
        )
    return (
        STATION_DAYS.numbered(station_days).withColumns(deltas).withColumns(fault_flags)
    )


def _has_fault(datatype: str, flag: str) -> Column:
    return F.col(f"{datatype}_{flag}")


def _with_context(reviews: DataFrame, station_days: DataFrame) -> DataFrame:
    """Add the reviewed series' values on ``nearby`` and ``adjacent`` days, and the same day's opposite extreme."""
    offsets = F.sequence(F.lit(-_CONTEXT_DAYS), F.lit(_CONTEXT_DAYS))
    lookup_keys = (
        reviews.select(*READING_KEYS)
        .distinct()
        .withColumn("offset", F.explode(offsets))
        .withColumn("day", F.date_add("observation_date", "offset"))
    )
    is_tmax = F.col("datatype") == "TMAX"
    days_apart = F.abs("offset")
    high = F.col("temp_max_c")
    low = F.col("temp_min_c")
    series_value = F.when(is_tmax, high).otherwise(low)
    opposite_value = F.when(is_tmax, low).otherwise(high)
    context = (
        disable_broadcast(lookup_keys)
        .join(
            station_days.withColumnRenamed("observation_date", "day"),
            ["station_id", "day"],
        )
        .groupBy(*READING_KEYS)
        .agg(
            F.collect_list(F.when(days_apart > 0, series_value)).alias("nearby"),
            F.collect_list(F.when(days_apart == 1, series_value)).alias("adjacent"),
            F.max(F.when(days_apart == 0, opposite_value)).alias("opposite"),
            median(F.collect_list(F.when(days_apart > 0, high - low))).alias(
                "usual_range"
            ),
        )
    )
    return skew_join(reviews, context, READING_KEYS, "left")


def _review_features() -> dict[str, Column]:
    value = F.col("value")
    typical_range = F.col("usual_range")
    daily_range = F.when(F.col("datatype") == "TMAX", 1).otherwise(-1) * (
        value - F.col("opposite")
    )

    def fraction_equal(array_col: str) -> Column:
        return F.try_divide(
            F.array_size(F.filter(array_col, lambda x: x == value)),
            F.array_size(array_col),
        )

    def log_excess(deviation: Column, tolerance: float) -> Column:
        return F.log1p(F.greatest(F.abs(deviation) - tolerance, F.lit(0.0)))

    return {
        "is_unearthly": ~value.between(*PLAUSIBLE_TEMPERATURE_RANGE),
        "is_crossed": daily_range < 0,
        "equal_nearby": fraction_equal("nearby"),
        "equal_adjacent": fraction_equal("adjacent"),
        "far_from_nearby": log_excess(value - median(F.col("nearby")), 4),
        "far_from_adjacent": log_excess(value - median(F.col("adjacent")), 3),
        "unusual_range": log_excess(daily_range - typical_range, 3),
        "wide_range": log_excess(typical_range, 20),
    }
