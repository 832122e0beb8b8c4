"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.shipping import ship_package
from skyledger.sources.files import resolve_hadoop_path

Batches = Iterator[pa.RecordBatch]

_SMALL_TABLE_BYTES = 64 << 20
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores, since each Parquet row group is read by one task."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    resolved_paths = (resolve_hadoop_path(spark, unquote(file)) for file in files)
    file_sizes = (
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )
    return (
        df.repartition(num_cores)
        if len(files) < num_cores and sum(file_sizes) < _SMALL_TABLE_BYTES
        else df
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty(), *extra_columns
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names may contain special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", prefer: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``prefer`` values.

    Checks the id column alone for duplicates first, so full rows are not shuffled when ids are unique.
    """
    non_null_df = df.filter(F.col(id_column).isNotNull())
    grouped = non_null_df.groupBy(F.col(id_column).alias("id"))
    if grouped.count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    return grouped.agg(F.max_by(F.struct("*"), F.struct(*prefer)).alias("row")).select(
        "row.*"
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function from this package to each partition's Arrow batches.

    Several copies of each text batch are held outside the JVM heap, so this caps the session's Arrow
    batch size unless a limit is already set. The setting does not affect results.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, "4m")
    return df.mapInArrow(partial(_run_with_memory_release, func), schema)


def _run_with_memory_release(
    func: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Release unused memory after each batch. Python workers are reused and would otherwise stay at peak usage."""
    for batch in func(batches):
        yield batch
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left-join to a lookup table with one row per key, salting the join key to spread skew across all partitions.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(4 * num_partitions))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")


def with_preceding_total(
    df: DataFrame,
    output_column: str,
    value: Column,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add an exclusive prefix sum of ``value`` per key, ordered by ``bucket`` and then ``order_by``.

    To avoid sending all rows of a key to one task, one window runs within each bucket and another over the
    bucket totals. The keys must not be null.
    """

    def prefix_sum(
        amount: Column,
        partition_by: Sequence[str],
        sort_columns: Sequence[Column | str],
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    bucket_keys = [*keys, "_section"]
    bucketed_df = df.withColumn("_section", bucket)
    bucket_totals = bucketed_df.groupBy(*bucket_keys).agg(F.sum(value).alias("_sum"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys, prefix_sum(F.col("_sum"), keys, ["_section"]).alias("_base")
    )
    total = F.col("_base") + prefix_sum(value, bucket_keys, order_by)
    return (
        bucketed_df.join(bucket_offsets, bucket_keys)
        .withColumn(output_column, total)
        .drop("_section", "_base")
    )


def hash_range_bucket(hash_value: Column, row_count: int) -> Column:
    """Map a 64-bit hash to one of about ``sqrt(row_count)`` order-preserving range buckets."""
    return F.shiftright(hash_value, 64 - max(1, row_count.bit_length() // 2))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect a small DataFrame. Raises ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows
