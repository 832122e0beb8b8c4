"""Exact and approximate profiles of the raw table's values and volumes."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.feed import READING_KEYS, SLICE_KEYS
from skyledger.operators.frames import union_all, drop_null_rows
from skyledger.operators.joins import look_up

# A theta sketch keeps the 2**14 smallest hashes, for a standard error of 0.8 percent. Unlike that
# of a HyperLogLog sketch, its estimate does not depend on row order or duplicates.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# With this many counters, the error in an estimated count is well under 0.1 percent of all rows.
_MAX_TRACKED_STATIONS = 5_000


def find_duplicate_readings(raw_df: DataFrame) -> DataFrame:
    """Return readings with more than one row, with their counts of distinct values and loads.

    Grouping sets aggregate each row once by value and once by load, which combines duplicates map-side
    and spreads hot keys across tasks. Two ``count_distinct`` calls would add a third grouping.
    """
    grouping_sets = [[*READING_KEYS, "value"], [*READING_KEYS, "ingestion_date"]]
    count_by_value = F.when(F.grouping("value") == 0, F.count("*"))
    return (
        _find_duplicate_rows(raw_df.select(*READING_KEYS, "value", "ingestion_date"))
        .groupingSets(grouping_sets, *READING_KEYS, "value", "ingestion_date")
        .agg(count_by_value.alias("rows"))
        .groupBy(*READING_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("value").alias("value_count"),
            F.count("ingestion_date").alias("load_count"),
        )
        .filter(F.col("row_count") > 1)
    )


def _find_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows with a duplicate reading key. Most keys are unique and are dropped after this shuffle.

    Rows between a key's first and last occurrence in a batch are known duplicates. They are salted
    with their partition id, so the rows of a hot key are not all shuffled to one task.
    """

    def flag_known_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            row_bounds = indexed_table.group_by(
                READING_KEYS, use_threads=False
            ).aggregate([("row", "min"), ("row", "max")])
            is_inner = np.ones(batch.num_rows, bool)
            is_inner[row_bounds["row_min"].to_numpy()] = is_inner[
                row_bounds["row_max"].to_numpy()
            ] = False
            yield batch.append_column("is_inner", pa.array(is_inner))

    return (
        raw_df.mapInArrow(
            flag_known_duplicates, raw_df.withColumn("is_inner", F.lit(True)).schema
        )
        .withColumn("lane", F.when(F.col("is_inner"), F.spark_partition_id()))
        .drop("is_inner")
        .withColumn(
            "rows_met", F.count("*").over(Window.partitionBy(*READING_KEYS, "lane"))
        )
        .filter(F.col("lane").isNotNull() | (F.col("rows_met") > 1))
        .select(*raw_df.columns)
    )


def value_ranges(raw_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Report the minimum, maximum and out-of-range counts for each datatype in the raw table or the catalog."""
    value = F.col("value")
    is_raw = F.col("is_entry").isNull()
    catalog_entries_df = catalog_df.select("datatype", F.lit(True).alias("is_entry"))
    return (
        union_all(
            [
                look_up(raw_df, catalog_df, "datatype", "lowest", "highest"),
                catalog_entries_df,
            ]
        )
        .groupBy("datatype")
        .agg(
            F.bool_or(~is_raw).alias("in_catalog"),
            F.count_if(is_raw).alias("row_count"),
            F.count_if(is_raw & value.isNull()).alias("null_count"),
            F.count_if(value < F.col("lowest")).alias("below_count"),
            F.count_if(value > F.col("highest")).alias("above_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct stations and readings per month, and merge the sketches for an ``all`` total."""
    # Sketches ignore empty strings, so hash the ids first.
    monthly_sketches_df = (
        drop_null_rows(raw_df, [*READING_KEYS, "value"])
        .groupBy(F.trunc("observation_date", "month").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("station_id"), _SKETCH_BITS).alias(
                "stations"
            ),
            F.theta_sketch_agg(F.xxhash64(*READING_KEYS), _SKETCH_BITS).alias(
                "readings"
            ),
        )
    )
    return (
        monthly_sketches_df.withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("stations", _SKETCH_BITS)).alias(
                "station_estimate"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("readings", _SKETCH_BITS)).alias(
                "reading_estimate"
            ),
        )
    )


def value_quantiles(readings_df: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per datatype and month, across all stations."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = F.percentile_approx(
        F.col("value").cast("double"), list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return readings_df.groupBy(
        "datatype", F.trunc("observation_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("reading_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def find_heavy_hitter_stations(
    raw_df: DataFrame, min_share: float = 0.02, error_margin: float = 0.0025
) -> DataFrame:
    """Find stations with at least ``min_share`` of a month's loaded rows, using a frequent-items sketch.

    Estimates up to ``error_margin`` below that share are included to avoid false negatives.
    """
    threshold = min_share - error_margin
    monthly_df = (
        drop_null_rows(raw_df, SLICE_KEYS)
        .groupBy(F.trunc("ingestion_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("total_rows"),
            F.expr(
                f"approx_top_k(station_id, {math.ceil(1 / threshold)}, {_MAX_TRACKED_STATIONS})"
            ).alias("leaders"),
        )
    )
    top_stations_df = monthly_df.select(
        "month_start",
        F.inline("leaders").alias("station_id", "row_estimate"),
        "total_rows",
    )
    return top_stations_df.filter(
        F.col("row_estimate") >= threshold * F.col("total_rows")
    )
