"""Station climatology: monthly baselines, seasonal curves and climate clusters."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.series import (
    SERIES,
    filter_plausible_temperatures,
    null_if_implausible,
)
from skyledger.feed import READING_KEYS
from skyledger.functions.arrays import sigma_clip
from skyledger.operators.kmeans import fit_centroids, nearest_centroid
from skyledger.scratch import materialize

# Estimating a station's climate takes at least about half a year of readings.
MIN_CLIMATE_READINGS = 180
# The seasonal curve's phase is zero on this date.
CURVE_ORIGIN = date(2023, 1, 1)
YEAR_DAYS = 365.25


def compute_clipped_baselines(
    temperatures: DataFrame, n_sigma: float = 3, min_readings: int = 15
) -> DataFrame:
    """Compute each series' mean and standard deviation per calendar month, sigma clipping until no outliers remain.

    A group holds at most 31 values per year of data, so all iterations run within a single row and
    no driver-side loop is needed.
    """
    monthly_readings = temperatures.groupBy(
        *SERIES.keys, F.month("observation_date").cast("long").alias("month")
    ).agg(
        F.count("*").alias("reading_count"),
        F.sort_array(F.collect_list(F.col("value").cast("double"))).alias("readings"),
    )
    return (
        monthly_readings.filter(F.col("reading_count") >= min_readings)
        .withColumn("clipped", sigma_clip(F.col("readings"), n_sigma))
        .select(
            *SERIES.keys,
            "month",
            "reading_count",
            F.size("clipped.kept").cast("long").alias("kept_count"),
            F.col("clipped.passes").cast("long").alias("rounds"),
            F.col("clipped.mean").alias("mean_value"),
            F.col("clipped.stddev").alias("stddev_value"),
        )
    )


def with_seasonal_normal(temperatures: DataFrame) -> DataFrame:
    """Fit ``level + cos_weight * cos(x) + sin_weight * sin(x)`` to each series by least squares.

    ``x`` is the time of year as an angle. All rows are preserved. ``status`` is ``fitted`` if the row has
    the three coefficients and that day's fitted value, ``normal``. Otherwise it is ``unearthly``
    (implausible value) or ``short_series``. The normal equations are solved in closed form from
    centred moments for numerical stability.
    """
    is_usable = F.col("usable").isNotNull()
    angle = F.when(
        is_usable,
        2 * math.pi * F.datediff("observation_date", F.lit(CURVE_ORIGIN)) / YEAR_DAYS,
    )
    status = F.when(~is_usable, "unearthly").when(
        F.col("reading_count") < MIN_CLIMATE_READINGS, "short_series"
    )
    series_window = Window.partitionBy(*SERIES.keys)
    moments = {
        "reading_count": F.count("usable"),
        **{f"mean_{name}": F.avg(name) for name in ("cos", "sin", "usable")},
        "cc": F.var_pop("cos"),
        "ss": F.var_pop("sin"),
        "cs": F.covar_pop("cos", "sin"),
        "cv": F.covar_pop("cos", "usable"),
        "sv": F.covar_pop("sin", "usable"),
    }
    return (
        temperatures.withColumn("value", F.col("value").cast("double"))
        .repartition(*SERIES.keys)
        .withColumn("usable", null_if_implausible("value"))
        .withColumns({"cos": F.cos(angle), "sin": F.sin(angle)})
        .withColumns(
            {name: moment.over(series_window) for name, moment in moments.items()}
        )
        .withColumn("status", status.otherwise("fitted"))
        .withColumn(
            "determinant", F.expr("if(status = 'fitted', cc * ss - cs * cs, NULL)")
        )
        .withColumn("cos_weight", F.expr("try_divide(cv * ss - sv * cs, determinant)"))
        .withColumn("sin_weight", F.expr("try_divide(sv * cc - cv * cs, determinant)"))
        .withColumn(
            "level",
            F.expr("mean_usable - cos_weight * mean_cos - sin_weight * mean_sin"),
        )
        .withColumn("normal", F.expr("level + cos_weight * cos + sin_weight * sin"))
        .select(
            *temperatures.columns,
            "level",
            "cos_weight",
            "sin_weight",
            "normal",
            "status",
        )
    )


def fit_seasonal_curves(temperatures: DataFrame) -> DataFrame:
    """Return each series' seasonal curve coefficients and the RMSE of the fit."""
    return (
        with_seasonal_normal(temperatures)
        .filter(F.col("status") == "fitted")
        .groupBy(*SERIES.keys)
        .agg(
            F.count("*").alias("reading_count"),
            *[
                F.first(name).alias(name)
                for name in ("level", "cos_weight", "sin_weight")
            ],
            F.sqrt(F.avg(F.pow(F.col("value") - F.col("normal"), 2))).alias("rmse"),
        )
    )


def compute_anomalies(temperatures: DataFrame) -> DataFrame:
    """Subtract the seasonal normal from each reading. Where the anomaly is null, ``status`` gives the reason."""
    anomaly = F.col("value") - F.col("normal")
    return with_seasonal_normal(temperatures).select(
        *READING_KEYS, "value", "normal", anomaly.alias("anomaly"), "status"
    )


def cluster_stations_by_climate(
    temperatures: DataFrame, n_clusters: int = 4
) -> DataFrame:
    """Cluster stations by their mean high, mean low and the standard deviation of their highs.

    K-means is initialized from quantile buckets of the mean high, so it can only improve on that baseline.
    """
    high, low = (
        F.when(F.col("datatype") == datatype, F.col("value"))
        for datatype in ("TMAX", "TMIN")
    )
    features = {
        "mean_temp_max_c": F.avg(high),
        "mean_temp_min_c": F.avg(low),
        "stddev_temp_max_c": F.stddev(high),
    }
    stations = materialize(
        filter_plausible_temperatures(temperatures)
        .groupBy("station_id")
        .agg(
            F.least(F.count(high), F.count(low)).alias("readings"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter(F.col("readings") >= MIN_CLIMATE_READINGS)
        .drop("readings")
    )
    # Rounding to two decimals leaves at most 15,001 distinct means, which bounds the memory for exact percentiles.
    mean_high = F.round("mean_temp_max_c", 2)
    quantiles = stations.agg(
        F.percentile(
            mean_high, [bucket / n_clusters for bucket in range(1, n_clusters + 1)]
        )
    ).first()[0]
    if quantiles is None:
        return stations.withColumn("cluster_no", F.lit(None).cast("long"))
    bucket = sum((mean_high > quantile).cast("long") for quantile in quantiles)
    centroids = fit_centroids(stations, list(features), bucket, n_clusters)
    return stations.withColumn(
        "cluster_no", nearest_centroid(list(features), centroids)["cluster_no"]
    )
