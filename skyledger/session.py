"""SparkSession creation and default job configuration."""

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_PREFERRED_SETTINGS = {
    # Readings compress to a few bytes per row, so even a megabyte is expensive to process. These two
    # settings let a daily incremental load use every core; they have no effect on large inputs.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split skewed join partitions at a lower threshold, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Number of active ``with_settings`` contexts using each temporary setting.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_preferred_settings(builder.getOrCreate())


def apply_preferred_settings(spark: SparkSession) -> SparkSession:
    """Apply defaults for any task-sizing settings that are unset. These never affect results."""
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    defaults = {
        **_PREFERRED_SETTINGS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session.

    Overlapping contexts (e.g. in different threads) share the first one's value until the last one exits.
    A write that Spark planned under a setting can fail if the setting is unset before it runs.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            if _acquire_setting(spark, key, value):
                stack.callback(_release_setting, spark, key)
        yield


def runs_on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def runs_in_one_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _acquire_setting(spark: SparkSession, key: str, value: str) -> bool:
    with _setting_ref_counts_lock:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
        elif (spark, key) not in _setting_ref_counts:
            return False
        _setting_ref_counts[spark, key] += 1
        return True


def _release_setting(spark: SparkSession, key: str) -> None:
    with _setting_ref_counts_lock:
        _setting_ref_counts[spark, key] -= 1
        if not _setting_ref_counts[spark, key]:
            del _setting_ref_counts[spark, key]
            spark.conf.unset(key)
