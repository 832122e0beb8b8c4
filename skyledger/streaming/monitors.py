"""Streaming jobs that publish running counts to the reports store after every micro-batch."""

from abc import abstractmethod
from collections.abc import Iterator
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import READING_KEYS, REQUEST_KEYS, WEATHER
from skyledger.operators.frames import union_all
from skyledger.sources.tables import RAW_SCHEMA, RESPONSE_SCHEMA
from skyledger.streaming.job import StreamJob
from skyledger.streaming.ledgers import BatchLog


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late the duplicates arrive.

    Spark's state store tracks the rows already seen, so a micro-batch's cost depends only on its size.
    Rows are first deduplicated within each task, so heavily duplicated rows do not skew the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


class _RunningCounts(StreamJob):
    """Accumulates counts by ``key`` across micro-batches. Late data is never dropped."""

    key: ClassVar[str]
    counts_schema: ClassVar[str]

    @abstractmethod
    def count(self, batch_df: DataFrame) -> DataFrame:
        """Return the counts that one micro-batch adds to the running totals."""

    def present(self, totals_df: DataFrame) -> DataFrame:
        return totals_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_log = BatchLog(
            self.workspace.spark, self.progress_path("totals"), self.counts_schema
        )
        totals_df = batch_log.carry_forward(batch_id, self.key, self.count(batch_df))
        self.workspace.reports.publish(self.name, self.present(totals_df))

    def result(self) -> DataFrame:
        return self.present(
            self.workspace.reports.read_or_empty(self.name, self.counts_schema)
        )


class QualityCounts(_RunningCounts):
    """Counts data quality violations per ingestion date as raw rows arrive."""

    name = "quality_counts"
    schema = RAW_SCHEMA
    arrival = "ingestion_date"
    key = "ingestion_date"
    counts_schema = (
        "ingestion_date date, row_count bigint, null_key_count bigint, null_value_count bigint, "
        "unaccepted_count bigint, out_of_range_count bigint, repeat_count bigint"
    )

    def transform(self, df: DataFrame) -> DataFrame:
        return union_all(
            [
                df,
                _deduplicate_stream(df).select(
                    self.key, F.lit(True).alias("is_sighting")
                ),
            ]
        )

    def count(self, batch_df: DataFrame) -> DataFrame:
        datatype = F.col("datatype")
        value = F.col("value")
        is_raw = F.col("is_sighting").isNull()
        return batch_df.groupBy(self.key).agg(
            F.count_if(is_raw).alias("row_count"),
            F.count_if(
                is_raw & F.greatest(*[F.col(name).isNull() for name in READING_KEYS])
            ).alias("null_key_count"),
            F.count_if(is_raw & value.isNull()).alias("null_value_count"),
            F.count_if(~datatype.isin(*WEATHER.measures)).alias("unaccepted_count"),
            F.count_if(
                datatype.isin(*WEATHER.limited) & (F.abs(value) > WEATHER.limit)
            ).alias("out_of_range_count"),
            (F.count_if(is_raw) - F.count("is_sighting")).alias("repeat_count"),
        )


class FetchErrorWindows(_RunningCounts):
    """Monitors the request log for error rate spikes in tumbling windows. Duplicate log entries count once."""

    name = "fetch_error_windows"
    schema = RESPONSE_SCHEMA
    arrival = "requested_at"
    key = "window_start"
    counts_schema = "window_start timestamp_ntz, request_count bigint, error_count bigint, throttled_count bigint"
    window = "10 minutes"
    alert_share = 0.25

    def transform(self, df: DataFrame) -> DataFrame:
        return _deduplicate_stream(df.select(*REQUEST_KEYS, "requested_at", "status"))

    def count(self, batch_df: DataFrame) -> DataFrame:
        status = F.col("status")
        return batch_df.groupBy(
            F.window("requested_at", self.window)["start"].alias(self.key)
        ).agg(
            F.count("*").alias("request_count"),
            F.count_if(status.isNull() | (status >= 400)).alias("error_count"),
            F.count_if(status == 429).alias("throttled_count"),
        )

    def present(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "is_alert", F.col("error_count") > self.alert_share * F.col("request_count")
        )
