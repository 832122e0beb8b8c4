"""A date-partitioned Parquet table that supports upserts by key."""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.frames import (
    distinct_dates,
    isin_null_safe,
    create_small_dataframe,
)
from skyledger.operators.joins import anti_join
from skyledger.sources import files

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ORIGIN_MARKER = "_origin"
_UNFINISHED_MARKER = "_unfinished"

Days = Collection[date | None]


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the date column ``partition``, which must be last in ``schema``.

    Files are sorted by ``order``, so Parquet statistics allow data skipping on those columns.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str
    order: Sequence[str]

    def start_from(self, origin: str) -> None:
        """Initialize a new table as a shallow clone of an existing Parquet table.

        Each partition is read from the origin until it is first rewritten and gets its own directory here.
        The origin is never written to, and must not change afterwards.
        """
        if files.exists(self.spark, self.path):
            raise FileExistsError(f"There is already a table in {self.path}.")
        files.write_marker(self.spark, f"{self.path}/{_ORIGIN_MARKER}", origin)

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of the others."""
        directories = [self.path] if days is None else map(self._folder, days)
        df = files.read_parquet(self.spark, self.schema, self.path, directories)
        if not (origin := self._origin()):
            return df
        own_dates = set(self.dates())
        is_inherited = (
            ~isin_null_safe(self.partition, own_dates)
            if days is None
            else isin_null_safe(self.partition, set(days) - own_dates)
        )
        return df.unionByName(
            self.spark.read.schema(self.schema).parquet(origin).filter(is_inherited)
        )

    def read_existing(self) -> DataFrame:
        """Like ``read``, but raise if the table is missing or its last overwrite did not finish."""
        if not self.is_written() and not self._origin():
            raise FileNotFoundError(f"There is no table in {self.path}.")
        if self.is_unfinished():
            raise OSError(
                f"The replacement of the table in {self.path} did not finish. Run it again."
            )
        return self.read()

    def dates_of(self, df: DataFrame) -> set[date | None]:
        """Return the distinct partition dates in ``df``."""
        return distinct_dates(df, self.partition)

    def dates(self) -> Iterator[date | None]:
        """Yield the dates that have a partition directory in this table, including empty partitions."""
        for name in files.list_name_suffixes(
            self.spark, self.path, f"{self.partition}="
        ):
            yield None if name == _NULL_PARTITION else date.fromisoformat(name)

    def is_written(self) -> bool:
        """Return whether any write to the table has completed."""
        return any(True for _ in self.dates())

    def relation(self) -> str:
        """Return the SQL equivalent of ``read`` for a persistent view. Files are resolved at query time."""
        self.create_if_absent()
        own_relation = f"parquet.`{self.path}`"
        if not (origin := self._origin()):
            return own_relation
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self._no_rows().dtypes
        )
        # Listing files rather than rows also finds empty partitions. With one row per date, the broadcast stays small.
        return f"""(
            WITH own_dates AS (SELECT DISTINCT CAST({self.partition} AS date) AS day FROM binaryFile.`{self.path}`)
            SELECT {columns} FROM {own_relation}
            UNION ALL
            SELECT /*+ BROADCAST(own_dates) */ {columns}
            FROM parquet.`{origin}` ANTI JOIN own_dates ON {self.partition} <=> day
        )"""

    def create_if_absent(self) -> None:
        """Ensure that the table can be queried by path, even when it is empty."""
        if not self.is_written():
            self.overwrite_dates([None], self.read([None]))

    def is_unfinished(self) -> bool:
        """Return whether an ``overwrite`` is in progress, or was interrupted and may be only partially applied."""
        return bool(files.read_marker(self.spark, f"{self.path}/{_UNFINISHED_MARKER}"))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, including inherited rows. Output is staged, so a failed write changes nothing."""
        files_before = self._first_files()
        was_unfinished = self.is_unfinished()
        self._mark_unfinished(True)
        try:
            files.overwrite_partitions(
                self._clustered(df), self.path, self.partition, files_before
            )
        except Exception:
            self._mark_unfinished(was_unfinished or self._first_files() != files_before)
            raise
        if self._origin():
            files.write_marker(self.spark, f"{self.path}/{_ORIGIN_MARKER}")
        self.create_if_absent()
        self._mark_unfinished(False)

    def overwrite_dates(self, days: Days, df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``. A failed write changes nothing."""
        if not days:
            return
        output_df = self._clustered(self._confined(df, days))
        files.overwrite_partitions(
            output_df, self.path, self.partition, map(self._folder, days)
        )

    def clear(self, days: Days) -> None:
        self.overwrite_dates(days, self._no_rows())

    def upsert(
        self, df: DataFrame, keys: Sequence[str], days: Days | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""
        self.replace(df.select(*keys), df, days)

    def replace(
        self, keys_df: DataFrame, df: DataFrame, days: Days | None = None
    ) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``df``. Key comparison is null-safe.

        ``keys_df`` must include the partition column. Keys without new rows are simply deleted. Only
        the partitions in ``keys_df`` are rewritten. If they are already known, pass them as ``days``
        to avoid an extra scan.
        """
        days = self.dates_of(keys_df) if days is None else days
        unchanged_df = anti_join(self.read(days), keys_df)
        self.overwrite_dates(
            days, unchanged_df.unionByName(df.select(*unchanged_df.columns))
        )

    def merge(self, changes_df: DataFrame, is_delete: Column, days: Days) -> None:
        """Apply upserts and deletes, which must fall within ``days``, matching on the partition and ``order`` columns.

        One shuffle both matches rows and clusters the output, whereas ``replace`` needs two once its keys
        are too large to broadcast. Best for tables with few rows per key. ``changes_df`` is evaluated twice.
        """
        if not days:
            return
        keys = [self.partition, *self.order]
        is_change = F.col("is_change")
        target_df = self.read(days).withColumn("is_change", F.lit(False))
        source_df = (
            self._confined(changes_df, days)
            .to(self._no_rows().schema)
            .withColumn("is_change", F.lit(True))
        )
        merged_df = (
            target_df.unionByName(source_df)
            .repartitionByRange(*keys)
            .withColumn("is_changed", F.max(is_change).over(Window.partitionBy(*keys)))
            .filter(F.when(is_change, ~is_delete).otherwise(~F.col("is_changed")))
            .drop("is_change", "is_changed")
            .sortWithinPartitions(*keys)
        )
        files.overwrite_partitions(
            merged_df, self.path, self.partition, map(self._folder, days)
        )

    def _confined(self, df: DataFrame, days: Days) -> DataFrame:
        # Fail on any row outside the target dates, because it would overwrite its entire partition.
        partition_error = F.raise_error(
            f"A row's {self.partition} is not among those being written."
        )
        validated_date = F.when(
            isin_null_safe(self.partition, days), F.col(self.partition)
        ).otherwise(partition_error)
        return df.withColumn(self.partition, validated_date)

    def _origin(self) -> str:
        return files.read_marker(self.spark, f"{self.path}/{_ORIGIN_MARKER}")

    def _mark_unfinished(self, is_unfinished: bool) -> None:
        files.write_marker(
            self.spark,
            f"{self.path}/{_UNFINISHED_MARKER}",
            "yes" if is_unfinished else "",
        )

    def _first_files(self) -> dict[str, str | None]:
        return {
            path: files.first_data_file(self.spark, path)
            for path in map(self._folder, self.dates())
        }

    def _clustered(self, df: DataFrame) -> DataFrame:
        # Rebalancing splits a skewed partition across many tasks and writes a small one as a single file.
        typed_df = df.to(self._no_rows().schema)
        return typed_df.hint("rebalance", self.partition).sortWithinPartitions(
            self.partition, *self.order
        )

    def _no_rows(self) -> DataFrame:
        return create_small_dataframe(self.spark, [], self.schema)

    def _folder(self, day: date | None) -> str:
        return f"{self.path}/{self.partition}={day or _NULL_PARTITION}"
