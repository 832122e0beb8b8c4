"""Builders for dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import surrogate_key

# The length of "Wednesday" and "September", the longest day and month names.
_PADDED_NAME_LENGTH = 9


def entity_dimension(df: DataFrame, entity_col: str, key_col: str) -> DataFrame:
    """Return one row per distinct entity, with a surrogate key. Null counts as one entity."""
    return (
        df.select(entity_col)
        .distinct()
        .select(surrogate_key(entity_col).alias(key_col), entity_col)
    )


def date_spine(df: DataFrame, date_col: str, days_after: int = 0) -> DataFrame:
    """Return every date from the earliest in ``df`` to ``days_after`` past the latest. Empty input yields no rows."""
    bounds = df.agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )
    return bounds.select(
        F.explode(F.sequence("first_day", F.date_add("last_day", days_after))).alias(
            date_col
        )
    )


def date_dimension(
    df: DataFrame, date_col: str, padded_names: bool = False
) -> DataFrame:
    """Build a gap-free date dimension ending one day after the latest date in ``df``. Sunday is day 0 of the week."""
    names = {
        "day_name": F.date_format("date_day", "EEEE"),
        "month_name": F.date_format("date_day", "MMMM"),
    }
    if padded_names:
        names = {
            column: F.rpad(name, _PADDED_NAME_LENGTH, " ")
            for column, name in names.items()
        }
    return (
        date_spine(df, date_col, days_after=1)
        .toDF("date_day")
        .select(
            surrogate_key("date_day").alias("date_key"),
            "date_day",
            F.year("date_day").cast("long").alias("year"),
            F.month("date_day").cast("long").alias("month"),
            F.dayofmonth("date_day").cast("long").alias("day_of_month"),
            (F.dayofweek("date_day") - 1).cast("long").alias("day_of_week"),
        )
        .withColumns(names)
    )
