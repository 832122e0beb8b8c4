"""Forecast a station's daily high from the preceding days, as a fallback when the service's data is late."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.series import STATION_DAYS, null_if_implausible
from skyledger.feed import STATION_DAY_KEYS
from skyledger.operators.regression import fit
from skyledger.scratch import materialize

# Day-to-day differences larger than this are far more often faults than weather.
_TYPICAL_DEVIATION_DEGREES = 10.0


def forecast_highs(station_days: DataFrame, start_date: date) -> DataFrame:
    """Predict each daily high from ``start_date`` onwards for which the previous day's high is available.

    A single linear model for all stations, trained on the days before ``start_date``, predicts the change
    from the previous high. Its features compare that high with the station's recent readings.
    To avoid leakage, none of them uses data from the predicted day or later.
    """
    series = station_days.select(
        *STATION_DAY_KEYS,
        null_if_implausible("temp_max_c").alias("actual"),
        null_if_implausible("temp_min_c").alias("low")
    )
    lagged_columns = {
        "previous": STATION_DAYS.day_before("actual"),
        "previous_low": STATION_DAYS.day_before("low"),
        "older": F.avg("actual").over(STATION_DAYS.between(-2, -2)),
        "week": F.avg("actual").over(STATION_DAYS.between(-8, -2)),
        "weeks": F.avg("actual").over(STATION_DAYS.between(-21, -2)),
        "usual_range": F.avg(F.col("actual") - F.col("low")).over(
            STATION_DAYS.between(-21, -2)
        ),
    }
    features = _features()
    examples = materialize(
        STATION_DAYS.numbered(series)
        .withColumns(lagged_columns)
        .filter(F.col("actual").isNotNull() & F.col("previous").isNotNull())
        .select(
            *STATION_DAY_KEYS,
            "actual",
            "previous",
            *[feature.alias(name) for name, feature in features.items()]
        )
    )
    change = F.col("actual") - F.col("previous")
    is_plausible_change = (
        F.abs(change - F.col("beyond_weeks")) <= 1.5 * _TYPICAL_DEVIATION_DEGREES
    )
    training_data = examples.filter(
        (F.col("observation_date") < start_date) & is_plausible_change
    ).withColumn("label", change)
    model = fit(
        LinearRegression(solver="normal", regParam=1e-3), training_data, list(features)
    )
    return examples.filter(F.col("observation_date") >= start_date).select(
        *STATION_DAY_KEYS,
        "actual",
        "previous",
        (F.col("previous") + model.score()).alias("predicted")
    )


def _features() -> dict[str, Column]:
    def diff_from_previous(baseline: Column) -> Column:
        return F.coalesce(baseline - F.col("previous"), F.lit(0.0))

    def clip_deviation(deviation: Column) -> Column:
        return F.greatest(
            F.least(deviation, F.lit(_TYPICAL_DEVIATION_DEGREES)),
            F.lit(-_TYPICAL_DEVIATION_DEGREES),
        )

    three_week_diff = diff_from_previous(F.col("weeks"))
    return {
        "to_older": clip_deviation(diff_from_previous(F.col("older"))),
        "to_week": clip_deviation(diff_from_previous(F.col("week"))),
        "to_weeks": clip_deviation(three_week_diff),
        "beyond_weeks": three_week_diff - clip_deviation(three_week_diff),
        "to_low": clip_deviation(
            diff_from_previous(F.col("previous_low") + F.col("usual_range"))
        ),
    }
