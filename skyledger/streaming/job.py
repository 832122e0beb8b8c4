"""Base class for streaming jobs, and a helper that replays a stored table through a job."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.workspace import Workspace
from skyledger.scratch import passing_folder
from skyledger.session import with_settings
from skyledger.sizing import bounded_tasks
from skyledger.sources import files

# Late data is never dropped, so state is never evicted. RocksDB lets it grow beyond the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Tasks read whole row groups, so small row groups let even a single-file micro-batch use every core.
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": 50_000}


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that process a stream with the declared ``schema`` and store the result.

    Checkpoints are kept in the workspace under ``name``. Spark may reprocess the last micro-batch
    after a restart, so ``store`` must be idempotent. ``arrival`` names the arrival time column;
    results do not depend on rows being processed in that order.
    """

    workspace: Workspace
    name: ClassVar[str]
    schema: ClassVar[str]
    arrival: ClassVar[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``store``. Aggregations run in update mode."""
        return df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch of transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def watch(
        self, input_dir: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files that arrive in ``input_dir``."""
        reader = self.workspace.spark.readStream.schema(self.schema)
        df = reader.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        ).parquet(input_dir)
        return self.start(df, interval)

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval such as ``"1 minute"``, stop when caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.transform(df).writeStream.outputMode("update").trigger(**trigger)
        with with_settings(df.sparkSession, _STATE_SETTINGS):
            return writer.foreachBatch(self.store).start(
                checkpointLocation=self.progress_path("checkpoint")
            )

    def progress_path(self, subpath: str) -> str:
        return self.workspace.progress_path(f"{self.name}/{subpath}")


def replay(
    job: StreamJob,
    df: DataFrame,
    batches_per_run: Sequence[int] = (2, 1),
    order_by: Column | None = None,
) -> DataFrame:
    """Replay a stored table through a streaming job, for example when the job takes over from a batch build.

    Rows are split into micro-batches of roughly equal size, ordered by ``order_by`` or, by default,
    arrival time. The job stops after each run and resumes from its checkpoint for the next.
    Return the job's result.
    """
    spark = df.sparkSession
    batch_count = sum(batches_per_run)
    batched_df = _assign_micro_batches(
        df, F.col(job.arrival) if order_by is None else order_by, batch_count
    )
    with bounded_tasks(df), passing_folder(spark, "replay") as replay_dir:
        # One concurrent file writer per micro-batch avoids sorting each task's rows by the partition column.
        with with_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(batch_count + 1)}
        ):
            batched_df.write.options(**_SMALL_ROW_GROUPS).parquet(
                f"{replay_dir}/waiting", partitionBy="delivery"
            )
        batch_indices = iter(range(batch_count))
        for run_batch_count in batches_per_run:
            _run_micro_batches(job, replay_dir, islice(batch_indices, run_batch_count))
    return job.result()


def _run_micro_batches(
    job: StreamJob, replay_dir: str, batch_indices: Iterable[int]
) -> None:
    spark = job.workspace.spark
    input_dir = f"{replay_dir}/inbox"
    files.make_folder(spark, input_dir)
    query = job.watch(input_dir, interval="0 seconds")
    try:
        for batch_index in batch_indices:
            if files.exists(
                spark, staged_dir := f"{replay_dir}/waiting/delivery={batch_index}"
            ):
                files.move(spark, staged_dir, f"{input_dir}/{batch_index}")
                query.processAllAvailable()
    finally:
        query.stop()


def _assign_micro_batches(
    df: DataFrame, order_by: Column, batch_count: int
) -> DataFrame:
    quantiles = [i / batch_count for i in range(1, batch_count + 1)]
    (upper_bounds,) = df.agg(
        F.percentile_approx(order_by, quantiles, accuracy=100)
    ).first()
    above_bound_flags = [
        F.when(order_by > F.lit(str(bound)), 1).otherwise(0)
        for bound in upper_bounds or []
    ]
    return df.withColumn("delivery", sum(above_bound_flags[:-1], F.lit(0)))
