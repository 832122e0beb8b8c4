"""Tables that streaming jobs write per micro-batch. Rewriting a batch overwrites it, so retries are idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import union_all
from skyledger.sources import files


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.parquet(self._folder(batch_id), mode="overwrite")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        directory = self.path if batch_id is None else self._folder(batch_id)
        return files.read_parquet(self.spark, self.schema, self.path, [directory]).drop(
            "batch_id"
        )

    def carry_forward(self, batch_id: int, key: str, counts_df: DataFrame) -> DataFrame:
        """Add ``counts_df`` to the previous batch's running totals, then store and return the new totals.

        Only the latest batch is ever retried, so it is enough to alternate between two partitions.
        """
        combined_df = union_all([self.read((batch_id - 1) % 2), counts_df])
        slot = batch_id % 2
        sum_exprs = [
            F.sum(name).alias(name) for name in combined_df.columns if name != key
        ]
        self.write(slot, combined_df.groupBy(key).agg(*sum_exprs))
        return self.read(slot)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"
