"""Load raw rows into a relational database table over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from skyledger.feed import SLICE_KEYS
from skyledger.functions.keys import surrogate_key
from skyledger.operators.frames import union_all
from skyledger.session import runs_in_one_process

URL_SETTING = "spark.skyledger.database.url"
VALUE_TYPE = "DECIMAL(18,3)"

# Derby's maximum VARCHAR length, which is also valid in PostgreSQL.
_TEXT = "VARCHAR(32672)"

_CREATE_TABLE = f"""
    CREATE TABLE {{table}} (
        "station_id" {_TEXT}, "observation_date" DATE, "datatype" {_TEXT},
        "value" {VALUE_TYPE}, "ingestion_date" DATE
    )
"""
_CREATE_STAGING_INDEX = (
    'CREATE INDEX {delivery}_slices ON {delivery} ("station_id", "ingestion_date")'
)
# Compare lengths too, because some databases ignore trailing spaces in string comparisons.
_DELETE_SLICES = """
    DELETE FROM {table} WHERE EXISTS (
        SELECT 1 FROM {delivery} d
        WHERE d."station_id" = {table}."station_id" AND d."ingestion_date" = {table}."ingestion_date"
          AND LENGTH(d."station_id") = LENGTH({table}."station_id")
    )
"""
# A task that Spark runs twice stages its rows twice. The duplicates share row keys, so DISTINCT removes them.
_INSERT_ROWS = """
    INSERT INTO {table} ("station_id", "observation_date", "datatype", "value", "ingestion_date")
    SELECT "station_id", "observation_date", CASE WHEN "has_datatype" THEN "datatype" END,
           "value", "ingestion_date"
    FROM (SELECT DISTINCT * FROM {delivery} WHERE "is_record") d
"""


@dataclass(frozen=True)
class Database:
    """A database used by up to ``connections`` concurrent tasks. ``properties`` are passed to the JDBC driver."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database configured in ``spark.skyledger.database.url``."""
        if not (url := spark.conf.get(URL_SETTING, None)):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        return cls(spark, url)

    @classmethod
    def configured_or_embedded(cls, spark: SparkSession) -> "Database":
        """Return the configured database, falling back to a new in-memory Derby database in local mode.

        Executors in other processes cannot connect to an embedded database.
        """
        if spark.conf.get(URL_SETTING, None) or not runs_in_one_process(spark):
            return cls.configured(spark)
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark,
            f"jdbc:derby:memory:skyledger_{uuid.uuid4().hex};create=true",
            connections=2,
        )

    def create_if_absent(self, table: str) -> bool:
        """Create an empty raw table if it does not exist, and return whether it was created."""
        with self._connection() as connection:
            if is_absent := not _has_table(connection, table):
                _execute_transaction(connection, _CREATE_TABLE.format(table=table))
        return is_absent

    def replace_slices(
        self, table: str, df: DataFrame, empty_slices_df: DataFrame
    ) -> None:
        """Replace the slices in ``df`` (rows numbered by ``record_no``) and delete those in ``empty_slices_df``.

        Tasks load a staging table in parallel. A single transaction then replaces the slices, so the
        load is atomic for readers.
        """
        staging_table = f"delivery_{uuid.uuid4().hex}"
        with self._connection() as connection:
            try:
                self._write_delivery(staging_table, union_all([df, empty_slices_df]))
                statements = (
                    [_CREATE_STAGING_INDEX, _DELETE_SLICES]
                    if _has_rows(connection, table)
                    else []
                )
                statements.append(_INSERT_ROWS)
                _execute_transaction(
                    connection,
                    *[
                        sql.format(table=table, delivery=staging_table)
                        for sql in statements
                    ],
                )
            finally:
                if _has_table(connection, staging_table):
                    _execute_transaction(connection, f"DROP TABLE {staging_table}")

    def read(
        self, table: str, date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read a raw table in parallel by ingestion date, optionally filtered to an inclusive ``date_range``."""
        bounds_query = f'SELECT MIN("ingestion_date") AS earliest, MAX("ingestion_date") AS latest FROM {table}'
        start, end = (
            date_range or self._reader().option("query", bounds_query).load().first()
        )
        reader = self._reader().option("dbtable", table)
        if start is None:
            return reader.load()
        partition_count = min(self.connections, (end - start).days + 1)
        df = reader.load(
            partitionColumn="ingestion_date",
            lowerBound=start,
            upperBound=end + timedelta(1),
            numPartitions=partition_count,
        )
        return (
            df.filter(F.col("ingestion_date").between(*date_range))
            if date_range
            else df
        )

    def _write_delivery(self, staging_table: str, df: DataFrame) -> None:
        # Spark binds null strings as CLOBs, which some databases reject for a VARCHAR column.
        staging_df = df.select(
            surrogate_key(*SLICE_KEYS, "record_no").alias("row_key"),
            F.col("record_no").isNotNull().alias("is_record"),
            *SLICE_KEYS,
            "observation_date",
            F.coalesce("datatype", F.lit("")).alias("datatype"),
            F.col("datatype").isNotNull().alias("has_datatype"),
            "value",
        )
        staging_df.write.options(
            numPartitions=self.connections,
            batchsize=10_000,
            createTableColumnTypes=f"row_key CHAR(32), station_id {_TEXT}, datatype {_TEXT}",
        ).jdbc(self.url, staging_table, properties=dict(self.properties))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=10_000, **self.properties
        )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _has_table(connection: JavaObject, table: str) -> bool:
    metadata = connection.getMetaData()
    identifier = (
        table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
    )
    schema, _, name = identifier.rpartition(".")
    with closing(
        metadata.getTables(None, schema or connection.getSchema(), name, None)
    ) as result_set:
        while result_set.next():
            if result_set.getString("TABLE_NAME") == name:
                return True
    return False


def _has_rows(connection: JavaObject, table: str) -> bool:
    with closing(connection.createStatement()) as jdbc_statement:
        jdbc_statement.setMaxRows(1)
        return jdbc_statement.executeQuery(f"SELECT 1 FROM {table}").next()


def _execute_transaction(connection: JavaObject, *statements: str) -> None:
    connection.setAutoCommit(False)
    try:
        with closing(connection.createStatement()) as jdbc_statement:
            for sql in statements:
                jdbc_statement.execute(sql)
        connection.commit()
    finally:
        connection.rollback()
        connection.setAutoCommit(True)
