"""Join helpers for cases where the left side may be skewed on the join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame with few rows per key, without sending all rows of a hot key to one task.

    Spark broadcasts ``right`` if it is small enough. Otherwise it shuffles both sides and splits
    skewed partitions, but only if each side reaches the join through its own shuffle. A side
    that was just aggregated on the join key does not, unless it is rebalanced first.
    """
    return left.join(right.hint("rebalance"), on, how)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid a broadcast. Spark estimates exploded data at its pre-explode size."""
    return df.hint("merge")


def look_up(
    df: DataFrame, dimension: DataFrame, on: str, *attributes: str
) -> DataFrame:
    """Left join a dimension's attributes. Rows with a null or unmatched key get null attributes."""
    return skew_join(df, dimension.select(on, *attributes), on, "left")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``, using null-safe equality on all columns of ``keys``."""
    return df.alias("rows").join(
        keys.alias("keys"),
        null_safe_join_condition("rows", "keys", keys.columns),
        "left_semi",
    )


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, using null-safe equality on all columns of ``keys``."""
    return df.alias("rows").join(
        keys.alias("keys"),
        null_safe_join_condition("rows", "keys", keys.columns),
        "left_anti",
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, columns: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition on ``columns`` between two aliased DataFrames."""
    return [
        F.col(f"{left_alias}.{name}").eqNullSafe(F.col(f"{right_alias}.{name}"))
        for name in columns
    ]
