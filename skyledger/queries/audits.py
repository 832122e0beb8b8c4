"""Audit reports for the source API, the lake and the raw table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.audits import deliveries, history, lake, profiles
from skyledger.feed import WEATHER
from skyledger.models.staging import clean_readings
from skyledger.operators.frames import cast_decimals_to_double
from skyledger.queries.snapshot import (
    RUN_DATE,
    read_lake_documents,
    read_raw_table,
    request_log,
    station_list,
)


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lake's objects, bytes and dates per station."""
    return lake.inventory(read_lake_documents(spark, data_dir))


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed document and report its defects."""
    return lake.find_document_defects(read_lake_documents(spark, data_dir))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the record fields and JSON types in the lake with the declared schema."""
    return lake.schema_drift(read_lake_documents(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed and loaded data per date, reporting missing data and mismatched slices."""
    return lake.reconcile_loads(
        read_lake_documents(spark, data_dir),
        station_list(spark, data_dir),
        read_raw_table(spark, data_dir),
    )


def lake_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the raw table and the lake's documents."""
    return cast_decimals_to_double(
        lake.diff_lake_and_warehouse(
            read_lake_documents(spark, data_dir), read_raw_table(spark, data_dir)
        )
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries, failures, timeouts and p95 response time per run."""
    return deliveries.service_reliability(request_log(spark, data_dir))


def lookback_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often refetching an earlier date changed its document, by age in days."""
    return deliveries.refetch_outcomes(request_log(spark, data_dir))


def station_freshness(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report which configured stations are stale or have never delivered data."""
    return deliveries.freshness(
        station_list(spark, data_dir), read_raw_table(spark, data_dir), as_of
    )


def load_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily load volumes, flagging those far above or below recent loads."""
    return deliveries.volume_alerts(read_raw_table(spark, data_dir))


def readings_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 9, 30)
) -> DataFrame:
    """Compare each reading's value as of a past date with its current value."""
    return cast_decimals_to_double(
        history.compare_as_of_to_current(read_raw_table(spark, data_dir), as_of)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's value history, with the validity period of each value."""
    return cast_decimals_to_double(
        history.value_history(read_raw_table(spark, data_dir))
    )


def withdrawn_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings invalidated by an out-of-range revision, with their last valid value."""
    return cast_decimals_to_double(
        history.find_invalidated_readings(read_raw_table(spark, data_dir))
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of readings and revisions, to check that the lookback window is long enough."""
    return history.lag_profile(read_raw_table(spark, data_dir))


def staging_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows retained in staging and those dropped by each rule, per load."""
    return history.count_staging_outcomes(read_raw_table(spark, data_dir))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and reading counts, per month and overall."""
    return profiles.estimate_distinct_counts(read_raw_table(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of each measure, for choosing thresholds and detecting unit changes."""
    return profiles.value_quantiles(
        clean_readings(read_raw_table(spark, data_dir), *WEATHER.measures)
    )


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter stations in the raw table for each month."""
    return profiles.find_heavy_hitter_stations(read_raw_table(spark, data_dir))
