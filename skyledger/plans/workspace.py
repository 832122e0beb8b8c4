"""Storage layout for a deployment's lake, warehouse, reports and job checkpoints."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from skyledger.feed import READING_KEYS
from skyledger.scratch import scratch_folder
from skyledger.sources import files
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.stores import CatalogStore, FolderStore
from skyledger.sources.tables import DOCUMENT_SCHEMA, RAW_SCHEMA

FETCH_LOG_SCHEMA = (
    "station_id string, target_date date, outcome string, attempts bigint, "
    "object_key string, record_count bigint, run_date date"
)


@dataclass(frozen=True)
class Workspace:
    """A root directory on shared storage, and the catalog database that holds the named tables."""

    spark: SparkSession
    root: str
    database: str = "skyledger"

    def __post_init__(self) -> None:
        # The catalog would resolve a relative path against its own directory, not where the files are written.
        object.__setattr__(self, "root", files.qualify_path(self.spark, self.root))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the shared scratch directory."""
        return cls(
            spark, scratch_folder(spark, "workspace"), f"skyledger_{uuid.uuid4().hex}"
        )

    @property
    def lake(self) -> PartitionedTable:
        """The landed JSON documents, unmodified, one row per station and date.

        Documents are compacted into files partitioned by date and sorted by station. One file per document
        would make every scan open billions of small files, and not every station id is a valid directory name.
        """
        return self.document_table("raw")

    @property
    def raw(self) -> PartitionedTable:
        """The warehouse's raw table, one row per loaded version of a reading."""
        return self.table(
            "warehouse/raw_observations", RAW_SCHEMA, "ingestion_date", READING_KEYS
        )

    @property
    def fetch_log(self) -> PartitionedTable:
        """The outcome of every fetch, partitioned by run date."""
        return self.table(
            "reports/fetches", FETCH_LOG_SCHEMA, "run_date", ["station_id"]
        )

    @property
    def warehouse(self) -> CatalogStore:
        return CatalogStore(
            self.spark, self.database, FolderStore(self.spark, f"{self.root}/warehouse")
        )

    @property
    def gold(self) -> FolderStore:
        return FolderStore(self.spark, f"{self.root}/gold")

    @property
    def reports(self) -> FolderStore:
        return FolderStore(self.spark, f"{self.root}/reports")

    def document_table(self, relative_path: str) -> PartitionedTable:
        return self.table(
            relative_path, DOCUMENT_SCHEMA, "ingestion_date", ["station_id"]
        )

    def table(
        self, relative_path: str, schema: str, partition_col: str, sort_cols: list[str]
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/{relative_path}", schema, partition_col, sort_cols
        )

    def progress_path(self, name: str) -> str:
        """Return the path of a job's checkpoint, which persists across runs."""
        return f"{self.root}/progress/{name}"
