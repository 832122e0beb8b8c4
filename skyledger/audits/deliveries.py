"""Audits of service reliability, station data freshness and load volumes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.feed import FETCH_KEYS, LOOKBACK_DAYS
from skyledger.models.documents import (
    response_precedence,
    filter_well_formed,
    parse_responses,
)
from skyledger.operators.joins import look_up
from skyledger.operators.revisions import get_latest_records


def service_reliability(responses_df: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Report first-try, recovered and failed fetches, timeouts and p95 request latency per run."""
    request = F.struct(
        "attempt", "elapsed_ms", F.col("status").isNull().alias("timed_out")
    )
    # Repeated log rows are exact duplicates, so the set has at most one entry per attempt.
    fetches_df = (
        parse_responses(responses_df.filter(F.col("attempt").between(1, max_attempts)))
        .groupBy(*FETCH_KEYS)
        .agg(
            F.collect_set(request).alias("requests"),
            F.min(F.when(F.col("records").isNotNull(), F.col("attempt"))).alias(
                "first_success"
            ),
        )
    )
    is_first_row = F.col("position") == 0
    first_success = F.col("first_success")
    count_aggs = {
        "fetch_count": F.count_if(is_first_row),
        "first_try_count": F.count_if(is_first_row & (first_success == 1)),
        "recovered_count": F.count_if(is_first_row & (first_success > 1)),
        "failed_count": F.count_if(is_first_row & first_success.isNull()),
        "request_count": F.count("*"),
        "timeout_count": F.count_if("request.timed_out"),
    }
    histogram_df = (
        fetches_df.select(
            "run_date",
            "first_success",
            F.posexplode("requests").alias("position", "request"),
        )
        .groupBy("run_date", "request.elapsed_ms")
        .agg(*[expr.alias(name) for name, expr in count_aggs.items()])
    )
    # The exact percentile needs one row per distinct latency in ms, so the request timeout bounds the window size.
    run_window = Window.partitionBy("run_date")
    request_count = F.sum("request_count")
    reaches_p95 = 100 * request_count.over(
        run_window.orderBy("elapsed_ms")
    ) >= 95 * request_count.over(run_window)
    return (
        histogram_df.withColumn(
            "slow_ms", F.when(reaches_p95, F.col("elapsed_ms").cast("long"))
        )
        .groupBy("run_date")
        .agg(
            *[F.sum(name).alias(name) for name in count_aggs],
            F.min("slow_ms").alias("p95_elapsed_ms"),
        )
    )


def refetch_outcomes(responses_df: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Compare each response with the document's previous successful fetch, and count outcomes by lookback offset.

    The outcomes are ``first`` (no earlier response), ``unchanged`` (same records), ``filled``
    (previously empty), ``emptied`` (now empty) and ``revised`` (different records). Attempts
    beyond ``max_attempts`` are ignored.
    """
    successful_df = filter_well_formed(
        parse_responses(responses_df.filter(F.col("attempt").between(1, max_attempts)))
    ).select(
        *FETCH_KEYS,
        "attempt",
        (F.size("records") == 0).alias("is_empty"),
        F.md5(F.to_json(F.sort_array("records"))).alias("content"),
    )
    document_window = Window.partitionBy("station_id", "target_date").orderBy(
        "run_date"
    )
    previous_hash = F.lag("content").over(document_window)
    outcome = (
        F.when(previous_hash.isNull(), "first")
        .when(previous_hash == F.col("content"), "unchanged")
        .when(F.lag("is_empty").over(document_window), "filled")
        .when(F.col("is_empty"), "emptied")
        .otherwise("revised")
    )
    count_aggs = [
        F.count_if(F.col("outcome") == name).alias(f"{name}_count")
        for name in ("first", "unchanged", "filled", "emptied", "revised")
    ]
    return (
        get_latest_records(successful_df, FETCH_KEYS, [response_precedence()])
        .withColumn("outcome", outcome)
        .groupBy(F.datediff("run_date", "target_date").cast("long").alias("days_back"))
        .agg(F.count("*").alias("answer_count"), *count_aggs)
    )


def freshness(
    stations_df: DataFrame,
    raw_df: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Classify each configured station as ``fresh``, ``stale`` or ``never`` (no value received)."""
    is_within_cutoff = (F.col("observation_date") <= as_of) & (
        F.col("ingestion_date") <= as_of
    )
    latest_df = (
        raw_df.filter(is_within_cutoff & F.col("value").isNotNull())
        .groupBy("station_id")
        .agg(
            F.max("observation_date").alias("last_observation_date"),
            F.max("ingestion_date").alias("last_ingestion_date"),
        )
    )
    days_behind = F.datediff(F.lit(as_of), "last_observation_date").cast("long")
    status = (
        F.when(days_behind <= lookback_days, "fresh")
        .when(days_behind > lookback_days, "stale")
        .otherwise("never")
    )
    station_ids_df = stations_df.select("station_id").distinct()
    joined_df = look_up(
        station_ids_df,
        latest_df,
        "station_id",
        "last_observation_date",
        "last_ingestion_date",
    )
    return joined_df.withColumns({"days_behind": days_behind, "status": status})


def volume_alerts(
    raw_df: DataFrame, low_ratio: float = 0.75, high_ratio: float = 1.5
) -> DataFrame:
    """Flag volume anomalies by comparing each calendar day's row count with the median of the previous seven days."""
    # These unpartitioned windows stay small because the aggregation leaves only one row per day.
    date_window = Window.orderBy("ingestion_date")
    load_counts_df = (
        raw_df.filter(F.col("ingestion_date").isNotNull())
        .groupBy("ingestion_date")
        .count()
    )
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("ingestion_date").over(date_window), 1), "ingestion_date"
    )
    daily_counts_df = (
        load_counts_df.withColumn("quiet_until", gap_end_date)
        .select(
            "count",
            F.posexplode(F.sequence("ingestion_date", "quiet_until")).alias(
                "offset", "ingestion_date"
            ),
        )
        .select(
            "ingestion_date",
            F.when(F.col("offset") == 0, F.col("count"))
            .otherwise(0)
            .alias("row_count"),
        )
    )
    prior_counts = F.sort_array(
        F.collect_list("row_count").over(date_window.rowsBetween(-7, -1))
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(row_count < low_ratio * baseline, "low")
        .when(row_count > high_ratio * baseline, "high")
        .otherwise("ok")
    )
    return daily_counts_df.withColumn(
        "baseline", F.when(F.size(prior_counts) == 7, F.get(prior_counts, 3))
    ).withColumn("status", status)
