"""Operators for versioned records: deduplication, SCD Type 2 history and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import union_all


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values. Null keys are treated as equal.

    Partial aggregation runs before the shuffle, so hot keys are cheap.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def build_version_periods(
    df: DataFrame, keys: Sequence[str], date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert one row per key and date into numbered SCD Type 2 versions with validity periods.

    A new version starts whenever a tracked column changes, using null-safe comparison.
    ``valid_to`` is exclusive, and null for the current version.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    attributes = F.struct(*tracked_cols)
    flagged = df.withColumn(
        "is_start", ~attributes.eqNullSafe(F.lag(attributes).over(window))
    )
    return flagged.filter("is_start").select(
        *keys,
        F.row_number().over(window).cast("long").alias("version_no"),
        *tracked_cols,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(window).alias("valid_to"),
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from_col: str
) -> DataFrame:
    """Join each row to the latest version of its key that took effect on or before its date.

    Both sides must have at most one row per key and date. They are unioned and forward-filled per
    key, which avoids join fan-out and bounds each window partition by the date range.
    """
    attributes = [
        name for name in versions.columns if name not in (key, valid_from_col)
    ]
    changes = versions.select(
        key,
        F.col(valid_from_col).alias(date_col),
        F.struct(*attributes).alias("change"),
    )
    is_left_row = F.col("change").isNull()
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([df, changes.filter(F.col(key).isNotNull())])
        .withColumn("in_force", F.last("change", ignorenulls=True).over(window))
        .filter(is_left_row)
        .select(*df.columns, "in_force.*")
    )
