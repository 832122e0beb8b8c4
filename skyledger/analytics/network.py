"""Analyses that compare stations with their neighbours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.analytics.faults import validate_temperatures
from skyledger.analytics.series import ROUNDING_TOLERANCE, SERIES, SHORT_GAP_DAYS
from skyledger.feed import READING_KEYS, STATION_DAY_KEYS
from skyledger.functions.arrays import median
from skyledger.models.stations import get_geolocated_stations
from skyledger.operators.frames import cast_decimals_to_double
from skyledger.operators.joins import skew_join, disable_broadcast
from skyledger.operators.linkage import cluster_by_distance
from skyledger.operators.neighbours import (
    daily_neighbour_values,
    nearest_neighbours,
    pair_neighbour_blocks,
)
from skyledger.scratch import materialize
from skyledger.sizing import bounded_tasks

NEIGHBOUR_COUNT = 8
PAIR_KEYS = [*SERIES.keys, "neighbour_id"]

# A neighbour that differs by more than this, after allowing for its typical offset, is treated as faulty that day.
_MAX_RESIDUAL_DEGREES = 6.0


def find_station_neighbours(
    metadata: DataFrame, n_neighbours: int = NEIGHBOUR_COUNT, radius_km: float = 50
) -> DataFrame:
    """Find each geolocated station's nearest neighbours, using the current metadata records."""
    return nearest_neighbours(
        get_geolocated_stations(metadata), "station_id", n_neighbours, radius_km
    )


def build_reporting_network(
    station_days: DataFrame, metadata: DataFrame, radius_km: float = 150
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the ``validate_temperatures`` output and the neighbours among the stations in it.

    Many stations measure only precipitation and would otherwise displace the useful neighbours.
    The radius is large because downstream models correct for each pair's typical offset.
    """
    with bounded_tasks(station_days):
        temperatures = materialize(validate_temperatures(station_days))
    reporting_stations = materialize(
        get_geolocated_stations(metadata).join(
            temperatures.select("station_id").distinct(), "station_id"
        )
    )
    return temperatures, materialize(
        nearest_neighbours(reporting_stations, "station_id", NEIGHBOUR_COUNT, radius_km)
    )


def cluster_stations_by_site(metadata: DataFrame, radius_km: float = 10) -> DataFrame:
    """Group nearby stations by single-linkage clustering. A station without coordinates forms its own cluster."""
    clusters = cluster_by_distance(
        get_geolocated_stations(metadata), "station_id", radius_km
    )
    clusters_with_size = skew_join(
        clusters, clusters.groupBy("group_id").count(), "group_id"
    )
    return (
        metadata.select("station_id")
        .distinct()
        .join(clusters_with_size, "station_id", "left")
        .select(
            "station_id",
            F.coalesce("group_id", "station_id").alias("group_id"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
        )
    )


def find_outlier_highs(
    highs: DataFrame,
    neighbours: DataFrame,
    threshold_degrees: int = 10,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return the daily highs that differ from the same day's neighbour median by more than ``threshold_degrees``."""
    pairs = pair_neighbour_blocks(
        cast_decimals_to_double(highs), neighbours, "station_id", [], "observation_date"
    )
    return (
        daily_neighbour_values(pairs, ["station_id"], "observation_date")
        .filter(F.size("neighbour_values") >= min_neighbours)
        .withColumn("neighbour_median", median(F.col("neighbour_values")))
        .filter(
            F.abs(F.col("value") - F.col("neighbour_median"))
            > threshold_degrees + ROUNDING_TOLERANCE
        )
        .select(
            *STATION_DAY_KEYS,
            F.col("value").alias("temp_max_c"),
            F.size("neighbour_values").cast("long").alias("neighbour_count"),
            "neighbour_median",
        )
    )


def pairs_with_offset(temperatures: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Pair temperature series with ``pair_neighbour_blocks`` and add ``offset``, the typical station-minus-neighbour difference.

    The result is partitioned by series, so downstream per-series operations need no shuffle.
    """
    pairs = pair_neighbour_blocks(
        temperatures, neighbours, "station_id", ["datatype"], "observation_date"
    )
    block_offset = median(
        F.array_compact(
            F.zip_with(
                "own",
                "other",
                lambda station_value, neighbour_value: station_value - neighbour_value,
            )
        )
    )
    return pairs.repartition(*SERIES.keys).withColumn(
        "offset", F.median(block_offset).over(Window.partitionBy(*PAIR_KEYS))
    )


def impute_long_gaps(
    temperatures: DataFrame, neighbours: DataFrame, min_overlap_days: int = 30
) -> DataFrame:
    """Impute each day of the gaps that are too long to interpolate.

    Each series is regressed on the same series at each neighbour, using their overlapping fault-free
    days. A missing day's ``estimate`` is the inverse-variance weighted mean of the predictions from
    the neighbours that reported that day, excluding outliers from the median prediction.
    ``typical_error`` is the residual standard deviation of the best model used.

    Every missing day has a row. Its ``status`` is ``estimated``, or the reason there is no estimate:
    ``no_model`` if no neighbour has a usable fit, ``neighbours_silent`` if none of those that do reported.
    """
    valid_readings = temperatures.filter("is_sound").select(*READING_KEYS, "value")
    long_gaps = materialize(
        SERIES.gaps(temperatures).filter(F.col("gap_days") > SHORT_GAP_DAYS)
    )
    models = materialize(
        _fit_pair_regressions(
            valid_readings,
            neighbours.join(long_gaps, "station_id", "left_semi"),
            min_overlap_days,
        )
    )

    prediction = F.struct(
        (F.col("intercept") + F.col("slope") * F.col("value")).alias("value"),
        "variance",
    )
    predictions = (
        disable_broadcast(
            SERIES.missing_days(long_gaps.join(models, list(SERIES.keys)))
        )
        .join(
            valid_readings.withColumnRenamed("station_id", "neighbour_id"),
            ["neighbour_id", "datatype", "observation_date"],
        )
        .groupBy(*SERIES.keys, "observation_date")
        .agg(F.sort_array(F.collect_list(prediction)).alias("all"))
    )
    median_prediction = F.col("all")[F.shiftright(F.size("all"), 1)]["value"]
    inliers = F.filter(
        "all", lambda x: F.abs(x["value"] - median_prediction) <= _MAX_RESIDUAL_DEGREES
    )
    weighted_sum = F.aggregate(
        "used", F.lit(0.0), lambda acc, x: acc + x["value"] / x["variance"]
    )
    total_weight = F.aggregate(
        "used", F.lit(0.0), lambda acc, x: acc + 1 / x["variance"]
    )
    estimates = predictions.withColumn("used", inliers).select(
        *SERIES.keys,
        "observation_date",
        (weighted_sum / total_weight).alias("estimate"),
        F.sqrt(F.array_min("used.variance")).alias("typical_error"),
        F.size("used").cast("long").alias("neighbour_count"),
    )

    gaps_with_model_count = long_gaps.join(
        models.groupBy(*SERIES.keys).count(), list(SERIES.keys), "left"
    )
    status = F.when(F.col("count").isNull(), "no_model").when(
        F.col("estimate").isNull(), "neighbours_silent"
    )
    return (
        disable_broadcast(SERIES.missing_days(gaps_with_model_count))
        .join(estimates, [*SERIES.keys, "observation_date"], "left")
        .select(
            *SERIES.keys,
            "observation_date",
            "gap_days",
            "estimate",
            "typical_error",
            F.coalesce("neighbour_count", F.lit(0)).alias("neighbour_count"),
            status.otherwise("estimated").alias("status"),
        )
    )


def _fit_pair_regressions(
    temperatures: DataFrame, neighbours: DataFrame, min_overlap_days: int
) -> DataFrame:
    station_value = F.col("own")
    neighbour_value = F.col("other")
    slope = F.regr_slope(station_value, neighbour_value)
    # Floor the residual variance: readings have one decimal place, so no fit can be more precise than that.
    variance = F.greatest(
        F.var_samp(station_value)
        - slope * F.covar_samp(station_value, neighbour_value),
        F.lit(0.01),
    )
    return (
        pairs_with_offset(temperatures, neighbours)
        .select(*PAIR_KEYS, "offset", F.inline(F.arrays_zip("own", "other")))
        .filter(
            F.abs(station_value - neighbour_value - F.col("offset"))
            <= _MAX_RESIDUAL_DEGREES
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("overlap_days"),
            slope.alias("slope"),
            F.regr_intercept(station_value, neighbour_value).alias("intercept"),
            variance.alias("variance"),
        )
        .filter((F.col("overlap_days") >= min_overlap_days) & (F.col("slope") > 0))
    )
