"""Station models built from the metadata feed, which has late, duplicate and out-of-order records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import STATION_DAY_KEYS
from skyledger.functions.geo import is_located
from skyledger.functions.keys import surrogate_key
from skyledger.operators.joins import look_up
from skyledger.operators.revisions import (
    as_of_join,
    get_latest_records,
    build_version_periods,
)

SITE_COLUMNS = ["country", "latitude", "longitude", "elevation_m"]
DETAIL_COLUMNS = ["name", *SITE_COLUMNS]


def get_current_records(metadata: DataFrame, *attributes: str) -> DataFrame:
    """Return the given attributes of each station's latest record by ``valid_from``, then by delivery order."""
    records = metadata.select("station_id", "valid_from", "record_id", *attributes)
    return get_latest_records(records, ["station_id"], ["valid_from", "record_id"])


def get_geolocated_stations(metadata: DataFrame) -> DataFrame:
    """Return the stations whose current record has valid coordinates."""
    current = get_current_records(metadata, "latitude", "longitude")
    geolocated = current.filter(is_located(F.col("latitude"), F.col("longitude")))
    return geolocated.select("station_id", "latitude", "longitude")


def build_enriched_dimension(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build one row per station with readings: its surrogate key, current attributes and period of record."""
    periods = readings.groupBy("station_id").agg(
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        F.count("*").alias("reading_count"),
    )
    return look_up(
        periods,
        get_current_records(metadata, *DETAIL_COLUMNS),
        "station_id",
        "record_id",
        *DETAIL_COLUMNS,
    ).select(
        surrogate_key("station_id").alias("station_key"),
        "station_id",
        F.col("record_id").isNotNull().alias("has_metadata"),
        *DETAIL_COLUMNS,
        "first_date",
        "last_date",
        "reading_count",
    )


def build_station_history(metadata: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station, with contiguous, non-overlapping validity periods."""
    versions = build_version_periods(
        _get_latest_daily_records(metadata, DETAIL_COLUMNS),
        ["station_id"],
        "valid_from",
        DETAIL_COLUMNS,
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    return versions.select(
        "station_id",
        "version_no",
        "valid_from",
        "valid_to",
        is_current,
        *DETAIL_COLUMNS,
    )


def join_highs_to_sites(station_days: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join each station's daily high to the site attributes in effect on that date."""
    highs = station_days.select(*STATION_DAY_KEYS, "temp_max_c")
    return as_of_join(
        highs,
        _get_latest_daily_records(metadata, SITE_COLUMNS),
        "station_id",
        "observation_date",
        "valid_from",
    )


def _get_latest_daily_records(metadata: DataFrame, attributes: list[str]) -> DataFrame:
    records = metadata.select("station_id", "valid_from", "record_id", *attributes)
    return get_latest_records(records, ["station_id", "valid_from"], ["record_id"])
