"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import atexit
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from skyledger.session import runs_on_one_machine
from skyledger.sources.files import qualify_path, resolve_hadoop_path

# Maps each shared root to this process's scratch directory under it.
_scratch_roots: dict[str, str] = {}


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    It lasts until the process ends. Where that setting is unset, the session's warehouse folder
    serves instead, unless on a cluster that is a folder of one machine.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        root = qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
        if root.startswith("file:") and not runs_on_one_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
    if root not in _scratch_roots:
        process_dir = _scratch_roots[root] = _unique_path(root.rstrip("/"), "skyledger")
        atexit.register(_make_cleanup_callback(spark, process_dir))
    return _unique_path(_scratch_roots[root], prefix)


@contextmanager
def passing_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary scratch directory that is deleted when the context exits."""
    path = scratch_folder(spark, prefix)
    cleanup = _make_cleanup_callback(spark, path)
    try:
        yield path
    finally:
        cleanup()


def materialize(df: DataFrame, rows_per_group: int | None = None) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. A task decodes
    thousands of rows of a row group at once, so very large rows need a small ``rows_per_group``.
    """
    return _round_trip_parquet(
        scratch_folder(df.sparkSession, "rows"), df, rows_per_group
    )


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    with passing_folder(df.sparkSession, "rows") as path:
        yield _round_trip_parquet(path, df)


class IterationCheckpointer:
    """Checkpoints a loop's state on each iteration, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._remove_latest: Callable[[], None] | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint, which ``df`` may be derived from."""
        path = scratch_folder(df.sparkSession, "rows")
        checkpointed = _round_trip_parquet(path, df)
        if self._remove_latest:
            self._remove_latest()
        self._remove_latest = _make_cleanup_callback(df.sparkSession, path)
        return checkpointed


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from their lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def _round_trip_parquet(
    path: str, df: DataFrame, rows_per_group: int | None = None
) -> DataFrame:
    options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _make_cleanup_callback(
    spark: SparkSession, scratch_path: str
) -> Callable[[], None]:
    """Return a callback that deletes a directory named by ``_unique_path``, even after the session has stopped."""
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_path)

    def cleanup() -> None:
        # If the JVM has died, leave the files rather than mask the original error.
        with suppress(Py4JError, ConnectionError):
            file_system.delete(hadoop_path, True)

    return cleanup
