"""Helpers for Parquet directories and marker files on any file system that Spark supports."""

from collections.abc import Iterable, Iterator
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.operators.frames import create_small_dataframe

_MAX_SAMPLED_FILES = 1000


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified path (see ``qualify_path``), for use in Python tasks.

    An object store URI may end with Arrow options, as in ``s3://bucket?endpoint_override=host:port``.
    """
    scheme, _, rest = path.partition(":")
    safe_chars = "/" if scheme == "file" else "/:@?=&"
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe=safe_chars)}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files, extrapolating from an evenly spaced sample if there are many."""
    spark = rows.sparkSession
    uris = sorted(rows.inputFiles())
    uri_class = spark._jvm.java.net.URI
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsc.hadoopConfiguration()
    sampled_paths = [
        path_class(uri_class(uri))
        for uri in uris[:: len(uris) // _MAX_SAMPLED_FILES + 1]
    ]
    sampled_bytes = sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for path in sampled_paths
    )
    return sampled_bytes * len(uris) // max(len(sampled_paths), 1)


def list_name_suffixes(
    spark: SparkSession, directory: str, prefix: str
) -> Iterator[str]:
    """Yield the names of directory entries that start with ``prefix``, with the prefix removed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if file_system.exists(hadoop_path):
        names = (
            entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
        )
        yield from (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    file_system, destination = resolve_hadoop_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], destination
    ):
        raise OSError(f"Could not move {source} to {target}.")


def read_parquet(
    spark: SparkSession, schema: StructType | str, root: str, directories: Iterable[str]
) -> DataFrame:
    """Read the given table directories, skipping missing ones. Return an empty DataFrame if none exist."""
    existing_dirs = [directory for directory in directories if exists(spark, directory)]
    if not existing_dirs:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*existing_dirs)


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's codec, or zstd if unset. Snappy, Spark's default, cannot compress hexadecimal keys."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def overwrite_partitions(
    rows: DataFrame, root: str, column: str, partition_dirs: Iterable[str]
) -> None:
    """Overwrite the given partition directories of a Parquet table with ``rows``.

    Spark stages the output and commits it only after every task has succeeded. A failed write
    therefore changes nothing, and ``rows`` can safely read from the partitions being overwritten.
    """
    spark = rows.sparkSession
    files_before = {
        directory: first_data_file(spark, directory) for directory in partition_dirs
    }
    writer = rows.write.options(
        partitionOverwriteMode="dynamic", compression=parquet_codec(spark)
    )
    writer.parquet(root, mode="overwrite", partitionBy=column)

    # Dynamic partition overwrite skips partitions that receive no rows, so empty them explicitly.
    for directory, first_file in files_before.items():
        if first_data_file(spark, directory) == first_file:
            create_small_dataframe(spark, [], rows.drop(column).schema).write.parquet(
                directory, mode="overwrite"
            )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a progress marker, overwriting it if it exists."""
    write_bytes(spark, path, text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text written by ``write_marker``, or an empty string if the file does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def first_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the name suffix of the first part file, if any. Names are unique per write, so this detects rewrites."""
    return min(list_name_suffixes(spark, directory, "part-"), default=None)
