"""Commonly used summary reports over the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.series import STATION_DAYS
from skyledger.feed import AMOUNTS, STATION_DAY_KEYS, TEMPERATURES
from skyledger.models.stations import get_current_records
from skyledger.operators.frames import top_n_per_group
from skyledger.operators.joins import look_up

WET_DAY_MM = 1


def summarize_station_months(daily_df: DataFrame) -> DataFrame:
    """Aggregate completeness, temperatures, precipitation and snowfall by station and month."""
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    return (
        daily_df.withColumn("month_start", F.trunc("observation_date", "month"))
        .groupBy("station_id", "month_start")
        .agg(
            F.count("*").alias("days_reported"),
            (F.count("*") / days_in_month).alias("completeness"),
            F.avg("temp_max_c").alias("mean_temp_max_c"),
            F.max("temp_max_c").alias("highest_temp_c"),
            F.avg("temp_min_c").alias("mean_temp_min_c"),
            F.min("temp_min_c").alias("lowest_temp_c"),
            F.sum("precipitation_mm").alias("precipitation_mm"),
            F.sum("snowfall_mm").alias("snowfall_mm"),
            F.count_if(F.col("precipitation_mm") >= WET_DAY_MM).alias("wet_days"),
        )
    )


def country_rollup(daily_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Roll up station counts, station days and means by country, year and month, with subtotals and a grand total.

    Pre-aggregating by station leaves one row per station and group. This avoids a distinct count
    and reduces the number of rows in the country join.
    """
    mean_columns = {
        "mean_temp_max_c": "temp_max_c",
        "mean_precipitation_mm": "precipitation_mm",
    }
    partial_aggs = {"station_days": F.count("*")}
    for measure in mean_columns.values():
        partial_aggs |= {
            f"{measure}_sum": F.sum(measure),
            f"{measure}_count": F.count(measure),
        }
    date_parts = {
        "year": F.year("observation_date").cast("long"),
        "month": F.month("observation_date").cast("long"),
    }
    keys = ["station_id", *date_parts]

    monthly_df = (
        daily_df.withColumns(date_parts)
        .groupBy(*keys)
        .agg(*[expr.alias(name) for name, expr in partial_aggs.items()])
    )
    rollup_df = monthly_df.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        *[F.sum(name).alias(name) for name in partial_aggs]
    )
    levels = (
        F.when(F.col("month").isNotNull(), F.lit(["month"]))
        .when(F.col("year").isNotNull(), F.lit(["year"]))
        .otherwise(F.lit(["country", "total"]))
    )
    country = F.when(F.col("level") != "total", F.coalesce("country", F.lit("unknown")))
    return (
        look_up(
            rollup_df,
            get_current_records(metadata_df, "country"),
            "station_id",
            "country",
        )
        .withColumn("level", F.explode(levels))
        .groupBy("level", country.alias("country"), *date_parts)
        .agg(
            F.count("*").alias("station_count"),
            F.sum("station_days").alias("station_days"),
            *[
                F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count")).alias(
                    name
                )
                for name, column in mean_columns.items()
            ],
        )
    )


def rolling_metrics(daily_df: DataFrame) -> DataFrame:
    """Compute each station's trailing 7-day mean high, 30-day precipitation and day-over-day change in the high."""
    window_7d = STATION_DAYS.between(-6, 0)
    window_30d = STATION_DAYS.between(-29, 0)
    return STATION_DAYS.numbered(daily_df).select(
        *STATION_DAY_KEYS,
        F.avg("temp_max_c").over(window_7d).alias("mean_temp_max_7d"),
        F.sum("precipitation_mm").over(window_30d).alias("precipitation_30d"),
        F.count("precipitation_mm").over(window_30d).alias("precipitation_days_30d"),
        (F.col("temp_max_c") - STATION_DAYS.day_before("temp_max_c")).alias(
            "temp_max_change"
        ),
    )


def find_dry_spells(daily_df: DataFrame, min_days: int = 10) -> DataFrame:
    """Find spells of consecutive dry days and their peak temperature. Missing or invalid precipitation ends a spell."""
    precipitation = F.col("precipitation_mm")
    dry_days_df = daily_df.filter((precipitation >= 0) & (precipitation < WET_DAY_MM))
    return STATION_DAYS.spells(
        dry_days_df, min_days, F.max("temp_max_c").alias("highest_temp_c")
    )


def daily_extremes(readings_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the hottest, coldest, wettest and snowiest stations per day, breaking ties by lowest station id."""
    datatype = F.col("datatype")
    value = F.col("value")
    candidates_df = readings_df.filter(
        datatype.isin(*TEMPERATURES) | (datatype.isin(*AMOUNTS) & (value > 0))
    )
    order_by = [F.when(datatype == "TMIN", value), value.desc(), "station_id"]
    ranked_df = top_n_per_group(
        candidates_df, ["observation_date", "datatype"], order_by, top_n
    )
    rank_no = F.col("rank_no").cast("long")
    return ranked_df.select(
        "observation_date", "datatype", rank_no, "station_id", value.cast("double")
    )
