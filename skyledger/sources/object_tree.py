"""Distributed I/O for large directory trees, such as a data lake that stores each document under its object key.

Tasks list, read and write the files directly. A Spark scan would collect the whole listing on the
driver and skip empty and hidden files, and a Spark write cannot control file names. ``root`` is a
path or a URI supported by ``pyarrow.fs``, such as ``s3://bucket?endpoint_override=host:port``.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feed import SLICE_KEYS
from skyledger.functions.keys import OBJECT_KEY_FORMAT, object_key
from skyledger.functions.parsing import iso_day
from skyledger.operators.frames import create_small_dataframe
from skyledger.shipping import ship_package
from skyledger.sources.files import qualify_path, resolve_arrow_path

_OBJECT_KEY_PATTERN = rf"\A{re.escape(OBJECT_KEY_FORMAT)}\z" % ("([^/]*)", "([^/]*)")
# The usual 255-byte limit on a directory name, minus the "station_id=" prefix.
_MAX_ID_BYTES = 244
# Directory entries have a null size.
_ENTRY_SCHEMA = "path string, size_bytes bigint, last_modified timestamp_ntz"
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 100

Batches = Iterator[pa.RecordBatch]


def list_files(spark: SparkSession, root: str, spread_levels: int = 2) -> DataFrame:
    """List the relative ``path``, ``size_bytes`` and ``last_modified`` (UTC) of all files under ``root``, if it exists.

    The top ``spread_levels`` levels are listed one at a time, repartitioning the entries after each.
    A task therefore only holds the listing of one directory, or of the directories assigned to it.
    """
    ship_package(spark)
    entries_df = create_small_dataframe(spark, [("", None, None)], _ENTRY_SCHEMA)
    for level in range(spread_levels + 1):
        expand_dirs = partial(
            _expand_folders, _qualify_root(spark, root), level == spread_levels
        )
        entries_df = (
            _repartition_by_path(entries_df) if level else entries_df
        ).mapInArrow(expand_dirs, _ENTRY_SCHEMA)
    return entries_df


def read_object_tree(
    spark: SparkSession, root: str, inventory: DataFrame | None = None
) -> DataFrame:
    """Return the file listing with contents in ``body``, plus station and date for paths that are object keys.

    Pass an ``inventory`` with the columns of ``list_files``, such as an object store inventory, to skip listing.
    """
    ship_package(spark)
    files_df = (
        list_files(spark, root)
        if inventory is None
        else inventory.select("path", "size_bytes", "last_modified")
    )
    contents_df = _repartition_by_path(files_df).mapInArrow(
        partial(_read_files, _qualify_root(spark, root)),
        f"{_ENTRY_SCHEMA}, body binary",
    )
    ingestion_date = iso_day(F.regexp_extract("path", _OBJECT_KEY_PATTERN, 2))
    return contents_df.withColumns(
        {
            "body": F.col("body").cast("string"),
            "station_id": F.when(
                ingestion_date.isNotNull(),
                F.regexp_extract("path", _OBJECT_KEY_PATTERN, 1),
            ),
            "ingestion_date": ingestion_date,
        }
    )


def write_object_tree(documents_df: DataFrame, root: str) -> DataFrame:
    """Write each document to its object key under ``root``, overwriting existing files so retries are idempotent.

    Return the documents that were skipped because their station ID is not valid in a directory name.
    """
    spark = documents_df.sparkSession
    ship_package(spark)
    is_valid_id = (F.octet_length("station_id") <= _MAX_ID_BYTES) & ~F.col(
        "station_id"
    ).rlike(r"[/\x00]")
    objects_df = documents_df.filter(is_valid_id).select(
        object_key(*SLICE_KEYS).alias("key"), F.col("body").cast("binary")
    )
    written_df = objects_df.mapInArrow(
        partial(_write_files, _qualify_root(spark, root)), "key string"
    )
    written_df.write.save(format="noop", mode="append")
    return documents_df.filter(~is_valid_id)


def _qualify_root(spark: SparkSession, root: str) -> str:
    return root if "://" in root else qualify_path(spark, root)


def _repartition_by_path(entries_df: DataFrame) -> DataFrame:
    # Entries are tiny but expensive to process, so fix the partition count to stop AQE from coalescing by size.
    return entries_df.repartition(
        entries_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _expand_folders(root: str, recursive: bool, batches: Batches) -> Batches:
    file_system, base_path = resolve_arrow_path(root)

    def list_entries(directories: Iterable[str]) -> Iterator[dict]:
        for directory in directories:
            selector = fs.FileSelector(
                posixpath.join(base_path, directory),
                allow_not_found=True,
                recursive=recursive,
            )
            for entry in file_system.get_file_info(selector):
                path = entry.path.removeprefix(base_path).lstrip("/")
                if entry.is_file:
                    yield {
                        "path": path,
                        "size_bytes": entry.size,
                        "last_modified": entry.mtime_ns // 1000,
                    }
                elif entry.type == fs.FileType.Directory and not recursive:
                    yield {"path": path}

    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        entries = list_entries(
            batch["path"].filter(batch["size_bytes"].is_null()).to_pylist()
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, batch.schema)


def _read_files(root: str, batches: Batches) -> Batches:
    file_system, base_path = resolve_arrow_path(root)

    def read_bytes(path: str) -> bytes:
        with file_system.open_input_stream(
            posixpath.join(base_path, path), compression=None
        ) as file:
            return file.read()

    for batch in batches:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            yield chunk.append_column(
                "body",
                pa.array(map(read_bytes, chunk["path"].to_pylist()), pa.binary()),
            )


def _write_files(root: str, batches: Batches) -> Batches:
    file_system, base_path = resolve_arrow_path(root)
    for batch in batches:
        for key, body in zip(batch["key"].to_pylist(), batch["body"].to_pylist()):
            path = posixpath.join(base_path, key)
            if isinstance(file_system, fs.LocalFileSystem):
                file_system.create_dir(posixpath.dirname(path))
            with file_system.open_output_stream(path) as file:
                file.write(body)
        yield batch.select(["key"])
