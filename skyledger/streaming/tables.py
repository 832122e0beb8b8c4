"""Streaming jobs that maintain the raw table and the long and wide fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import SLICE_KEYS
from skyledger.models import documents, star
from skyledger.models.staging import stage_days
from skyledger.plans.merge import IncrementalFact
from skyledger.scratch import cached, materialized
from skyledger.sources.tables import DOCUMENT_SCHEMA, RAW_SCHEMA, RESPONSE_SCHEMA
from skyledger.streaming.job import StreamJob
from skyledger.streaming.ledgers import BatchLog

_SLICE_VERSION_SCHEMA = (
    "station_id string, run_date date, attempt int, ingestion_date date"
)
_LONG_FACT_SCHEMA = (
    "observation_key string, date_key string, station_key string, datatype string, "
    f"value {documents.LAKE_FEED.value_type}"
)
_UNREADABLE_SCHEMA = (
    "station_id string, ingestion_date date, is_malformed boolean, "
    "no_observation_date bigint, no_datatype bigint, no_value bigint"
)


class ResponsesToRaw(StreamJob):
    """Overwrites each slice of the raw table with its latest API response.

    A version table tracks the response behind each slice, including empty slices, so a stale,
    late-arriving response never repopulates one. It is written after the raw table, so a batch
    that fails between the two writes is reprocessed in full.
    """

    name = "responses_to_raw"
    schema = RESPONSE_SCHEMA
    arrival = "requested_at"

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version_table = self.workspace.table(
            f"progress/{self.name}/deciders",
            _SLICE_VERSION_SCHEMA,
            "ingestion_date",
            SLICE_KEYS,
        )
        with materialized(
            documents.select_latest_responses(batch_df, "records")
        ) as responses_df:
            partition_dates = version_table.dates_of(responses_df)
            precedence = documents.response_precedence()
            current_df = version_table.read(partition_dates).select(
                *SLICE_KEYS, precedence.alias("standing")
            )
            is_newer = F.col("standing").isNull() | (precedence > F.col("standing"))
            updates_df = (
                responses_df.join(current_df, SLICE_KEYS, "left")
                .filter(is_newer)
                .drop("standing")
            )
            self.workspace.raw.replace(
                updates_df.select(*SLICE_KEYS),
                documents.to_raw_rows(updates_df),
                partition_dates,
            )
            version_table.upsert(updates_df, SLICE_KEYS, partition_dates)

    def result(self) -> DataFrame:
        return self.workspace.raw.read()


class DocumentsToLongFact(StreamJob):
    """Appends readings from newly landed documents to a long fact table without rescanning the lake."""

    name = "documents_to_long_fact"
    schema = DOCUMENT_SCHEMA
    arrival = "last_modified"

    @property
    def fact(self) -> BatchLog:
        return BatchLog(
            self.workspace.spark,
            self.workspace.gold.folder(f"{star.FACT}_streamed"),
            _LONG_FACT_SCHEMA,
        )

    @property
    def unreadable(self) -> BatchLog:
        """Log of documents that were malformed or had unparseable fields."""
        return BatchLog(
            self.workspace.spark,
            self.workspace.reports.folder(self.name),
            _UNREADABLE_SCHEMA,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return documents.flatten_documents(df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.fact.write(
                batch_id, star.build_lake_fact(documents.to_lake_readings(batch_df))
            )
            self.unreadable.write(batch_id, documents.unreadable_documents(batch_df))

    def result(self) -> DataFrame:
        return self.fact.read()


class RawToWideFact(StreamJob):
    """Maintains a wide fact table from raw rows in any order, applying revisions as updates and deletes.

    The state keeps the highest-precedence version of each reading, even an implausible one, so that
    an older, late-arriving version cannot restore a deleted reading.
    """

    name = "raw_to_wide_fact"
    schema = RAW_SCHEMA
    arrival = "ingestion_date"

    @property
    def fact(self) -> IncrementalFact:
        return IncrementalFact(self.workspace, f"{star.FACT}_streamed")

    def transform(self, df: DataFrame) -> DataFrame:
        return stage_days(df).drop("reported")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that each action does not rerun the stateful aggregation.
        with materialized(batch_df) as daily_df:
            self.fact.apply(daily_df)
        if batch_id == 0:
            self.fact.publish_view()

    def result(self) -> DataFrame:
        return self.fact.read()
