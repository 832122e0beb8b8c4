"""Detect and correct level shifts in temperature series, such as those from a station move or a new sensor.

Weather affects neighbouring stations too, but a shift does not, so shifts appear in a series' residuals
against its neighbours' estimates. Each iteration finds the best split of every segment of those
residuals using a two-sample t statistic, as in Alexandersson's homogeneity test (1986), and adjusts
earlier segments to the level of the latest. A shift also leaks weakly into the neighbours' residuals,
so a split is deferred to a later iteration while a neighbour has a stronger one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.analytics.network import pairs_with_offset
from skyledger.analytics.series import SERIES
from skyledger.feed import READING_KEYS
from skyledger.functions.arrays import median
from skyledger.operators.frames import (
    cast_decimals_to_double,
    create_small_dataframe,
    union_all,
)
from skyledger.operators.neighbours import daily_neighbour_values
from skyledger.scratch import IterationCheckpointer, materialize
from skyledger.shipping import ship_package
from skyledger.sizing import bounded_tasks

_KEYS = list(SERIES.keys)
_BREAK_SCHEMA = (
    "station_id string, datatype string, break_date date, shift double, strength double"
)
_SPLIT_SCHEMA = "days bigint, split_date int, strength double, level double, level_before double, level_after double"
# Residuals are clipped to this magnitude during the search so that a few outliers cannot cause a false positive.
_SEARCH_LIMIT_DEGREES = 3.0


@dataclass(frozen=True)
class BreakDetectionConfig:
    """Thresholds for detecting a level shift.

    Attributes:
        min_shift: Minimum shift magnitude in degrees.
        max_shift: Maximum shift magnitude. Anything larger is a fault or a unit change, not a site change.
        min_strength: Minimum t statistic.
        min_days: Minimum number of compared days on each side of the break.
        min_neighbours: Minimum number of neighbours required to compare a day.
    """

    min_shift: float = 1.0
    max_shift: float = 10.0
    min_strength: float = 6.0
    min_days: int = 30
    min_neighbours: int = 2


@dataclass(frozen=True)
class BreakDetectionResult:
    """The detected breaks and the series that had enough data to be tested.

    Attributes:
        breaks: One row per shift: from ``break_date`` on, the series reads ``shift`` degrees warmer.
        examined: The series that overlap their neighbours on enough days for a shift to be detectable.
    """

    breaks: DataFrame
    examined: DataFrame

    def adjust(self, temperatures: DataFrame) -> DataFrame:
        """Return every reading with its ``adjustment`` (the sum of all later shifts) and ``adjusted_value``.

        An adjustment of 0 confirms that no correction is needed only if ``is_examined`` is true.
        """
        examined = self.examined.withColumn("is_examined", F.lit(True))
        return (
            _adjust_for_breaks(temperatures, self.breaks)
            .join(examined, _KEYS, "left")
            .fillna(False, "is_examined")
        )


def find_breaks(
    temperatures: DataFrame,
    neighbours: DataFrame,
    config: BreakDetectionConfig = BreakDetectionConfig(),
) -> BreakDetectionResult:
    """Detect level shifts in every series.

    Iterates until no candidates remain, which is guaranteed because breaks are at least ``min_days`` apart.
    After the first iteration, only stations that had a candidate and those next to them are rechecked.
    Both inputs come from ``build_reporting_network``. Readings with a sensor fault are excluded.
    """
    breaks = create_small_dataframe(temperatures.sparkSession, [], _BREAK_SCHEMA)
    examined = None
    valid_readings = temperatures.where("is_sound")
    readings = valid_readings
    active_pairs = neighbours
    segment_checkpointer = IterationCheckpointer()
    break_checkpointer = IterationCheckpointer()
    pair_checkpointer = IterationCheckpointer()
    while True:
        with bounded_tasks(readings):
            segments = segment_checkpointer.materialize(
                _find_best_splits(
                    _compute_neighbour_residuals(
                        readings, breaks, active_pairs, config
                    ),
                    config,
                )
            )
        if examined is None:
            examined = materialize(
                segments.where(F.col("days") >= 2 * config.min_days).select(*_KEYS)
            )
        candidates = segments.where("is_candidate")
        breaks = break_checkpointer.materialize(
            _update_breaks(breaks, _with_acceptance(segments, candidates, neighbours))
        )
        if candidates.isEmpty():
            return BreakDetectionResult(breaks, examined)
        active_pairs = pair_checkpointer.materialize(
            _get_affected_neighbour_pairs(candidates.select("station_id"), neighbours)
        )
        active_stations = active_pairs.select(
            F.explode(F.array("station_id", "neighbour_id")).alias("station_id")
        )
        readings = valid_readings.join(active_stations, "station_id", "left_semi")


def _adjust_for_breaks(temperatures: DataFrame, breaks: DataFrame) -> DataFrame:
    adjustment = F.aggregate(
        "later_breaks", F.lit(0.0), lambda acc, x: acc + x["shift"]
    )
    return (
        _with_later_breaks(cast_decimals_to_double(temperatures), breaks)
        .select(
            *_KEYS,
            "observation_date",
            "value",
            F.get("later_breaks", 0)["break_date"].alias("next_break_date"),
            adjustment.alias("adjustment"),
        )
        .withColumn("adjusted_value", F.col("value") + F.col("adjustment"))
    )


def _get_affected_neighbour_pairs(
    stations: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return the ``neighbours`` rows for the given stations and for any station that has one as a neighbour."""
    dependent_stations = neighbours.join(
        stations.toDF("neighbour_id"), "neighbour_id", "left_semi"
    ).select("station_id")
    return neighbours.join(
        stations.union(dependent_stations), "station_id", "left_semi"
    )


def _with_later_breaks(readings: DataFrame, breaks: DataFrame) -> DataFrame:
    breaks_by_series = breaks.groupBy(*_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("break_date", "shift"))).alias("all")
    )
    later_breaks = F.filter(
        "all", lambda x: x["break_date"] > F.col("observation_date")
    )
    return readings.join(breaks_by_series, _KEYS, "left").withColumn(
        "later_breaks", F.coalesce(later_breaks, F.array())
    )


def _compute_neighbour_residuals(
    temperatures: DataFrame,
    breaks: DataFrame,
    neighbours: DataFrame,
    config: BreakDetectionConfig,
) -> DataFrame:
    """Subtract the median neighbour estimate from each adjusted reading. ``stretch_end`` identifies its segment."""
    # Only the first iteration scans all readings, and it has no breaks yet, so it can skip the joins.
    has_breaks = not breaks.isEmpty()
    adjusted = cast_decimals_to_double(temperatures.select(*READING_KEYS, "value"))
    if has_breaks:
        adjusted = _adjust_for_breaks(temperatures, breaks).select(
            *READING_KEYS, F.col("adjusted_value").alias("value")
        )
    neighbour_estimates = pairs_with_offset(adjusted, neighbours).withColumn(
        "other", F.transform("other", lambda value: value + F.col("offset"))
    )
    residuals = (
        daily_neighbour_values(neighbour_estimates, _KEYS, "observation_date")
        .where(F.size("neighbour_values") >= config.min_neighbours)
        .select(
            *READING_KEYS,
            (F.col("value") - median(F.col("neighbour_values"))).alias("departure"),
        )
    )
    if not has_breaks:
        return residuals.withColumn("stretch_end", F.lit(None).cast("date"))
    segment_end = F.get("later_breaks", 0)["break_date"].alias("stretch_end")
    return _with_later_breaks(residuals, breaks).select(
        *READING_KEYS, "departure", segment_end
    )


def _find_best_splits(residuals: DataFrame, config: BreakDetectionConfig) -> DataFrame:
    """For each segment between known breaks, return its ``level``, best split and the levels on either side.

    Days more than ``max_shift`` from the segment median are excluded, or the step they create would mask real shifts.
    """
    ship_package(residuals.sparkSession)
    schema = StructType.fromDDL(_SPLIT_SCHEMA)

    @F.arrow_udf(schema)
    def best_split_udf(dates: pa.Array, values: pa.Array) -> pa.Array:
        splits = [
            _find_best_split(
                segment_dates.values.to_numpy(),
                segment_values.values.to_numpy(),
                config,
            )
            for segment_dates, segment_values in zip(dates, values)
        ]
        return pa.array(splits, to_arrow_type(schema))

    # A segment has one residual per day, so its date range bounds the size of these lists.
    dates = F.collect_list(F.unix_date("observation_date"))
    values = F.collect_list("departure")
    is_shift_in_range = F.abs(F.col("level_after") - F.col("level_before")).between(
        config.min_shift, config.max_shift
    )
    return (
        residuals.groupBy(*_KEYS, "stretch_end")
        .agg(dates.alias("dates"), values.alias("departures"))
        .select(
            *_KEYS,
            "stretch_end",
            F.inline(F.array(best_split_udf("dates", "departures"))),
        )
        .where(F.col("days") > 0)
        .withColumn("split_date", F.date_from_unix_date("split_date"))
        .withColumn(
            "is_candidate",
            (F.col("strength") >= config.min_strength) & is_shift_in_range,
        )
    )


def _find_best_split(
    dates: np.ndarray, residuals: np.ndarray, config: BreakDetectionConfig
) -> dict:
    """Return the ``_SPLIT_SCHEMA`` fields for one segment, breaking ties in favour of the latest split."""
    centred = residuals - _median(residuals)
    date_order = np.argsort(dates)
    inlier_indices = date_order[np.abs(centred[date_order]) <= config.max_shift]
    if not inlier_indices.size:
        return {"days": 0}
    t_stats = _t_statistics(
        centred[inlier_indices].clip(-_SEARCH_LIMIT_DEGREES, _SEARCH_LIMIT_DEGREES),
        config,
    ).round(6)
    split_index = inlier_indices.size - 1 - t_stats[::-1].argmax()
    return {
        "days": inlier_indices.size,
        "split_date": int(dates[inlier_indices[split_index]]),
        "strength": t_stats[split_index],
        "level": _median(residuals[inlier_indices]),
        "level_before": _median(residuals[inlier_indices[:split_index]]),
        "level_after": _median(residuals[inlier_indices[split_index:]]),
    }


def _t_statistics(values: np.ndarray, config: BreakDetectionConfig) -> np.ndarray:
    """Return the t statistic for a split just before each value, or 0 where either side has too few days."""
    n_days = values.size
    n_before = np.arange(1, values.size)
    cumulative_sums = values.cumsum()
    explained_ss = (
        (cumulative_sums[:-1] / n_before - cumulative_sums[-1] / n_days) ** 2
        * n_before
        * n_days
        / (n_days - n_before)
    )
    pooled_variance = np.maximum((n_days * values.var() - explained_ss) / n_days, 0.01)
    has_enough_days = np.minimum(n_before, n_days - n_before) >= config.min_days
    return np.append(
        0.0, np.where(has_enough_days, np.sqrt(explained_ss / pooled_variance), 0.0)
    )


def _median(values: np.ndarray) -> float | None:
    sorted_values = np.sort(values)
    return (
        (sorted_values[(values.size - 1) // 2] + sorted_values[values.size // 2]) / 2
        if values.size
        else None
    )


def _with_acceptance(
    segments: DataFrame, candidates: DataFrame, neighbours: DataFrame
) -> DataFrame:
    neighbour_candidates = candidates.select(
        F.col("station_id").alias("neighbour_id"), "datatype", "strength"
    )
    max_neighbour_strengths = (
        neighbours.join(neighbour_candidates, "neighbour_id")
        .groupBy(*_KEYS)
        .agg(F.max("strength").alias("rival_strength"))
    )
    is_strongest = F.col("strength") >= F.coalesce("rival_strength", F.lit(0.0))
    return segments.join(max_neighbour_strengths, _KEYS, "left").withColumn(
        "is_accepted", F.col("is_candidate") & is_strongest
    )


def _update_breaks(breaks: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the accepted splits, and correct each known break by the level difference that remains across it."""
    is_accepted = F.col("is_accepted")
    level = F.col("level")
    start_level = F.when(is_accepted, F.col("level_before")).otherwise(level)
    end_level = F.when(is_accepted, F.col("level_after")).otherwise(level)
    series_window = Window.partitionBy(*_KEYS).orderBy(
        F.col("stretch_end").asc_nulls_last()
    )
    new_breaks = segments.where(is_accepted).select(
        *_KEYS,
        F.col("split_date").alias("break_date"),
        (end_level - start_level).alias("shift"),
        "strength",
    )
    corrections = segments.select(
        *_KEYS,
        F.col("stretch_end").alias("break_date"),
        (F.lead(start_level).over(series_window) - end_level).alias("shift"),
    )
    return (
        union_all([breaks, new_breaks, corrections.where(F.col("shift").isNotNull())])
        .groupBy(*_KEYS, "break_date")
        .agg(
            F.round(F.sum("shift"), 2).alias("shift"),
            F.max("strength").alias("strength"),
        )
    )
