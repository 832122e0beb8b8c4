"""Analytical queries over the cleaned readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    breaks,
    climate,
    faults,
    forecast,
    gaps,
    network,
    summaries,
)
from skyledger.feed import TEMPERATURES, WEATHER
from skyledger.models.staging import clean_days, clean_readings
from skyledger.queries.snapshot import read_raw_table, station_metadata
from skyledger.sources.tables import read_table


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completeness, temperatures, precipitation and snowfall per station and month."""
    return summaries.summarize_station_months(
        clean_days(read_raw_table(spark, data_dir))
    )


def country_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings by country, year and month, with subtotals and a grand total."""
    return summaries.country_rollup(
        clean_days(read_raw_table(spark, data_dir)), station_metadata(spark, data_dir)
    )


def rolling_station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 7-day mean high, 30-day precipitation and change in the high per station day."""
    return summaries.rolling_metrics(clean_days(read_raw_table(spark, data_dir)))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of ten or more consecutive dry days per station, with their high temperatures."""
    return summaries.find_dry_spells(
        clean_days(read_raw_table(spark, data_dir), "PRCP", "TMAX")
    )


def daily_extreme_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest, coldest, wettest and snowiest stations for each day."""
    return summaries.daily_extremes(
        clean_readings(read_raw_table(spark, data_dir), *WEATHER.measures)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a station has no readings, as backfill candidates."""
    return gaps.find_coverage_gaps(
        clean_days(read_raw_table(spark, data_dir), *WEATHER.measures)
    )


def short_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for gaps of up to three days from the adjacent days."""
    return gaps.interpolate_short_gaps(_load_temperatures(spark, data_dir))


def sensor_fault_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inverted min/max temperatures, negative amounts, spikes and stuck sensors."""
    return faults.flag_faulty_readings(
        clean_days(read_raw_table(spark, data_dir), *WEATHER.measures)
    )


def tenths_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station reported in tenths of a degree, with their means in degrees."""
    return faults.find_scale_error_periods(
        clean_days(read_raw_table(spark, data_dir), *TEMPERATURES)
    )


def faulty_reading_classifier(
    spark: SparkSession, data_dir: str, train_before: date = date(2023, 10, 1)
) -> DataFrame:
    """Train a fault classifier on earlier labelled reviews, and score the later and unlabelled ones."""
    days = clean_days(read_raw_table(spark, data_dir), *TEMPERATURES)
    return faults.score_reviews(
        read_table(spark, data_dir, "reading_reviews"), days, train_before
    )


def next_day_high_forecast(
    spark: SparkSession, data_dir: str, start_date: date = date(2023, 11, 1)
) -> DataFrame:
    """Return each daily high from ``start_date`` onward, with its forecast from the preceding days."""
    return forecast.forecast_highs(
        clean_days(read_raw_table(spark, data_dir), *TEMPERATURES), start_date
    )


def clipped_temperature_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature baselines per station, excluding outliers."""
    return climate.compute_clipped_baselines(_load_temperatures(spark, data_dir))


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal temperature curves for each station."""
    return climate.fit_seasonal_curves(_load_temperatures(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each temperature's deviation from its station's seasonal curve."""
    return climate.compute_anomalies(_load_temperatures(spark, data_dir))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four climate clusters."""
    return climate.cluster_stations_by_climate(_load_temperatures(spark, data_dir))


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stations linked within 10 km, so a dense site can be counted once."""
    return network.cluster_stations_by_site(station_metadata(spark, data_dir))


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's eight nearest neighbours within 50 km."""
    return network.find_station_neighbours(station_metadata(spark, data_dir))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily highs that are outliers relative to neighbouring stations."""
    highs = clean_readings(read_raw_table(spark, data_dir), "TMAX")
    return network.find_outlier_highs(highs, station_neighbours(spark, data_dir))


def long_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperatures for gaps longer than three days, using models fitted on neighbouring stations."""
    return network.impute_long_gaps(*_load_temperature_network(spark, data_dir))


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date and size of each level shift in a station's temperatures relative to its neighbours."""
    return breaks.find_breaks(*_load_temperature_network(spark, data_dir)).breaks


def station_break_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each temperature for subsequent level shifts in its series."""
    temperatures, neighbours = _load_temperature_network(spark, data_dir)
    return breaks.find_breaks(temperatures, neighbours).adjust(temperatures)


def _load_temperature_network(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    days = clean_days(read_raw_table(spark, data_dir), *TEMPERATURES)
    return network.build_reporting_network(days, station_metadata(spark, data_dir))


def _load_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(read_raw_table(spark, data_dir), *TEMPERATURES)
