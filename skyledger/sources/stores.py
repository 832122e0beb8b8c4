"""Stores for named result tables that are fully overwritten on each publish."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.scratch import passing_folder
from skyledger.sources.files import (
    qualify_path,
    overwrite_partitions,
    parquet_codec,
    read_parquet,
)


class Store(Protocol):
    spark: SparkSession

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return it read back from storage. A failed write changes nothing."""

    def read(self, name: str) -> DataFrame: ...


def publish_all(store: Store, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish independent tables concurrently and return them read back from storage."""
    writes = [partial(store.publish, name, df) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(store.spark, *writes), strict=True))


@dataclass(frozen=True)
class FolderStore:
    """A store with one Parquet directory per table, at ``<path>/table=<name>``.

    A static overwrite deletes the directory first, which makes the table unavailable during the
    write and loses it if the write fails. Each table is therefore a partition of the store, so
    that dynamic partition overwrite can stage the output before committing it.
    """

    spark: SparkSession
    path: str

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        overwrite_partitions(
            df.withColumn("table", F.lit(name)), self.path, "table", [self.folder(name)]
        )
        return self.spark.read.schema(df.schema).parquet(self.folder(name))

    def publish_with_totals(
        self, name: str, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Like ``publish``, but also return aggregate metrics observed during the write."""
        observation = Observation()
        published_df = self.publish(
            name,
            df.observe(
                observation, *[expr.alias(key) for key, expr in metrics.items()]
            ),
        )
        return published_df, {key: value or 0 for key, value in observation.get.items()}

    def append(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self.folder(name), mode="append")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table was never published."""
        return read_parquet(self.spark, schema, self.folder(name), [self.folder(name)])

    def folder(self, name: str) -> str:
        return f"{self.path}/table={name}"


@dataclass(frozen=True)
class CatalogStore:
    """A store for tables and views in one database of the session catalog. Table data is stored in ``files``."""

    spark: SparkSession
    database: str
    files: FolderStore

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        schema = self.files.publish(name, df).schema
        catalog = self.spark.catalog
        table = self.qualified(name)
        self._create_database()
        if catalog.tableExists(table) and self.read(name).schema == schema:
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :path",
                args={"path": self.files.folder(name)},
            )
        else:
            # The table is external, so dropping it removes the old schema but keeps the data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            catalog.createTable(table, self.files.folder(name), "parquet", schema)
        return self.read(name)

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. Its query is evaluated on every read."""
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    @contextmanager
    def bucketed(
        self, df: DataFrame, bucket_count: int, key: str, sort_columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield ``df`` as a temporary bucketed table in the scratch directory, so grouping by ``key`` needs no shuffle.

        To get one file per bucket, ``df`` should already have ``bucket_count`` partitions by ``key``.
        """
        name = f"scratch_{uuid.uuid4().hex}"
        self._create_database()
        with passing_folder(self.spark, "buckets") as temp_dir:
            writer = df.write.options(
                path=qualify_path(self.spark, temp_dir),
                compression=parquet_codec(self.spark),
            )
            writer.bucketBy(bucket_count, key).sortBy(*sort_columns).saveAsTable(
                self.qualified(name), "parquet"
            )
            try:
                yield self.read(name)
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _create_database(self) -> None:
        sql_args = {"path": self.files.path}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :path",
            args=sql_args,
        )
