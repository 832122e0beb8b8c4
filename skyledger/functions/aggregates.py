"""Aggregate expressions for decimal readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: str) -> Column:
    """Return the exact decimal sum cast to double, falling back to a floating-point sum on overflow."""
    return F.coalesce(
        F.try_sum(column).cast("double"), F.sum(F.col(column).cast("double"))
    )


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
