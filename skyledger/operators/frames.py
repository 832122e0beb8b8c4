"""General-purpose DataFrame helpers."""

import operator
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so the query needs no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this supports predicate pushdown."""
    return df.where(
        reduce(operator.and_, [F.col(c).isNotNull() for c in columns or df.columns])
    )


def distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result stays small."""
    return {day for (day,) in df.select(column).distinct().collect()}


def isin_null_safe(column: str, values: Collection) -> Column:
    """Return an ``isin`` predicate that is never null. ``None`` in ``values`` matches nulls."""
    is_null = F.col(column).isNull()
    is_listed = ~is_null & F.col(column).isin(
        [value for value in values if value is not None]
    )
    return is_listed | is_null if None in values else is_listed


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all comparisons and rounding."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies the limit before the shuffle, so even a large group shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def count_differences(
    left: DataFrame, right: DataFrame, count_cols: tuple[str, str]
) -> DataFrame:
    """Return the rows whose counts differ between ``left`` and ``right``. Nulls are treated as equal."""
    tagged = union_all(
        [
            left.withColumn("is_left", F.lit(True)),
            right.withColumn("is_left", F.lit(False)),
        ]
    )
    return (
        tagged.groupBy(*left.columns)
        .agg(
            F.count_if("is_left").alias(count_cols[0]),
            F.count_if(~F.col("is_left")).alias(count_cols[1]),
        )
        .where(F.col(count_cols[0]) != F.col(count_cols[1]))
    )
