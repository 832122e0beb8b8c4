"""Audits of revisions and late-arriving data in the raw table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.feed import LOOKBACK_DAYS, READING_KEYS, WEATHER
from skyledger.functions.aggregates import sum_or_zero
from skyledger.models.staging import is_plausible, revision_struct, deduplicate_readings
from skyledger.operators.frames import union_all, drop_null_rows
from skyledger.operators.revisions import build_version_periods


def compare_as_of_to_current(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Compare each reading's staged value as of a past date with its current value."""
    latest_df = (
        drop_null_rows(raw_df)
        .groupBy(*READING_KEYS)
        .agg(
            F.max(F.when(F.col("ingestion_date") <= as_of, revision_struct())).alias(
                "past"
            ),
            F.max(revision_struct()).alias("present"),
        )
    )
    return latest_df.filter(
        F.col("past").isNotNull() & is_plausible(WEATHER, "past.value")
    ).select(
        *READING_KEYS,
        F.col("past.value").alias("value_then"),
        F.col("past.version").alias("loaded_on"),
        F.when(is_plausible(WEATHER, "present.value"), F.col("present.value")).alias(
            "value_now"
        ),
    )


def find_invalidated_readings(raw_df: DataFrame) -> DataFrame:
    """Return the readings that staging drops as out of range, with their latest in-range version.

    Staging never falls back to that version, so use this report to restore values manually.
    """
    latest_df = (
        drop_null_rows(raw_df, ["value"])
        .groupBy(*READING_KEYS)
        .agg(
            F.max(revision_struct()).alias("winner"),
            F.max(F.when(is_plausible(WEATHER, "value"), revision_struct())).alias(
                "fallback"
            ),
        )
    )
    return latest_df.filter(
        ~is_plausible(WEATHER, "winner.value").eqNullSafe(True)
    ).select(
        *READING_KEYS,
        F.col("winner.value").alias("rejected_value"),
        F.col("winner.version").alias("rejected_on"),
        F.col("fallback.value").alias("last_plausible_value"),
        F.col("fallback.version").alias("last_plausible_on"),
    )


def value_history(raw_df: DataFrame) -> DataFrame:
    """Return each reading's successive values with their validity periods."""
    return build_version_periods(
        _deduplicate_per_load(raw_df), READING_KEYS, "ingestion_date", ["value"]
    )


def lag_profile(raw_df: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count first values, revisions and unchanged resends by ingestion lag in days.

    ``cumulative_share`` is the fraction of new and revised values that a lookback of that length would capture.
    """
    previous_value = F.lag("value").over(
        Window.partitionBy(*READING_KEYS).orderBy("ingestion_date")
    )
    lag_counts_df = (
        _deduplicate_per_load(raw_df)
        .withColumn("previous", previous_value)
        .groupBy(
            F.datediff("ingestion_date", "observation_date")
            .cast("long")
            .alias("lag_days")
        )
        .agg(
            F.count_if(F.col("previous").isNull()).alias("first_count"),
            F.count_if(F.col("previous") != F.col("value")).alias("revision_count"),
            F.count_if(F.col("previous") == F.col("value")).alias("resend_count"),
        )
    )
    # This unpartitioned window stays small because there is only one row per distinct lag in days.
    lag_window = Window.orderBy("lag_days")
    unbounded_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_count = F.sum(F.col("first_count") + F.col("revision_count"))
    return lag_counts_df.withColumns(
        {
            "cumulative_share": change_count.over(lag_window)
            / change_count.over(unbounded_window),
            "in_lookback": F.col("lag_days").between(0, lookback_days),
        }
    )


def count_staging_outcomes(raw_df: DataFrame) -> DataFrame:
    """Count the raw rows kept by staging and dropped by each staging rule, per load."""
    load_counts_df = raw_df.groupBy("ingestion_date").agg(
        F.count("*").alias("rows"), F.count("value").alias("valued")
    )
    deduped_counts_df = (
        deduplicate_readings(raw_df)
        .groupBy("ingestion_date")
        .agg(F.count("*").alias("winners"), F.count_if("is_plausible").alias("kept"))
    )
    raw_count, non_null_count, deduped_count, kept_count = map(
        sum_or_zero, ["rows", "valued", "winners", "kept"]
    )
    return (
        union_all([load_counts_df, deduped_counts_df])
        .groupBy("ingestion_date")
        .agg(
            raw_count.alias("raw_count"),
            (raw_count - non_null_count).alias("null_value_count"),
            (non_null_count - deduped_count).alias("superseded_count"),
            (deduped_count - kept_count).alias("out_of_range_count"),
            kept_count.alias("kept_count"),
        )
    )


def _deduplicate_per_load(raw_df: DataFrame) -> DataFrame:
    """Keep the maximum value per reading and load, limiting per-reading windows to one row per ingestion date."""
    return (
        drop_null_rows(raw_df)
        .groupBy(*READING_KEYS, "ingestion_date")
        .agg(F.max("value").alias("value"))
    )
