"""Task sizing that keeps the data volume per task constant as the input grows."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from skyledger.session import with_settings
from skyledger.sources.files import estimate_input_bytes

# About one million readings per task. Each takes 3-4 bytes compressed and roughly 200 bytes in a sort.
TASK_BYTES = 3 * 2**20
# The shuffle partition size that holds about the same number of readings.
_SHUFFLED_TASK_BYTES = "16m"


def estimate_task_count(source: DataFrame) -> int:
    """Estimate the number of tasks needed from the size of the input files of ``source``."""
    return estimate_input_bytes(source) // TASK_BYTES


def bounded_tasks(source: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that scales scan and shuffle parallelism with the input size of ``source``.

    Spark sizes tasks by compressed bytes, which gives each task so many readings that sorts and aggregations spill.
    Only actions inside the block are affected, and settings explicitly set on the session are not overridden.
    """
    spark = source.sparkSession
    task_count = estimate_task_count(source)
    settings = {}
    if task_count > spark.sparkContext.defaultParallelism:
        settings["spark.sql.files.minPartitionNum"] = str(task_count)
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = (
            _SHUFFLED_TASK_BYTES
        )
    if task_count > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            task_count
        )
    return with_settings(spark, settings)
