"""Tests for partitioned tables, result stores, compaction, object trees, database export and scratch directories."""

import hashlib
import os
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger import scratch
from skyledger.feed import SLICE_KEYS
from skyledger.models.documents import to_raw_rows, parse_documents
from skyledger.plans.compaction import compact_documents, get_current_copy
from skyledger.plans.errors import JobFailed
from skyledger.plans.takeover import import_object_tree
from skyledger.sources import files
from skyledger.sources.database import VALUE_TYPE, Database
from skyledger.sources.object_tree import (
    list_files,
    read_object_tree,
    write_object_tree,
)
from skyledger.sources.partitioned import PartitionedTable
from tests.builders import multiset, make_body, day, documents, raw, collect_rows

STORED_ROWS = [
    ("007", 1, "TMAX", 1, 1),
    ("007", 1, "TMAX", 1, 1),
    ("7", 1, "TMAX", 2, 1),
    (None, 1, "TMAX", 3, 1),
    ("007", 2, "TMAX", 4, 2),
    ("007", 2, "TMAX", 5, None),
]


@pytest.fixture(params=["written", "started from an origin"])
def table(request, spark, workspace, tmp_path):
    if request.param == "written":
        workspace.raw.overwrite(raw(spark, *STORED_ROWS))
        yield workspace.raw
    else:
        origin_path = str(tmp_path / "origin")
        raw(spark, *STORED_ROWS).write.parquet(origin_path)
        workspace.raw.start_from(origin_path)
        yield workspace.raw
        assert collect_rows(spark.read.parquet(origin_path)) == collect_rows(
            raw(spark, *STORED_ROWS)
        )


def make_failing_df(spark):
    return (
        raw(spark, STORED_ROWS[0])
        .repartition(1)
        .withColumn("datatype", F.raise_error("disk full").cast("string"))
    )


def test_upsert_is_idempotent_and_replaces_only_matching_slice(spark, table):
    unaffected_files = set(table.read([day(2), None]).inputFiles())
    new_row = ("007", 1, "TMIN", 9, 1)
    for _ in range(2):
        table.upsert(raw(spark, new_row), SLICE_KEYS)
        assert collect_rows(table.read()) == collect_rows(
            raw(spark, new_row, *STORED_ROWS[2:])
        )
    assert unaffected_files <= set(table.read().inputFiles())


def test_removing_last_slice_empties_partition(spark, table):
    table.replace(raw(spark, *STORED_ROWS[4:]).select(*SLICE_KEYS), raw(spark))
    assert collect_rows(table.read()) == collect_rows(raw(spark, *STORED_ROWS[:4]))


def test_failed_write_preserves_existing_rows(spark, table):
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            raw(spark, *STORED_ROWS).select(*SLICE_KEYS), make_failing_df(spark)
        )
    assert collect_rows(table.read()) == collect_rows(raw(spark, *STORED_ROWS))


def test_overwrite_failure_after_shuffle_preserves_existing_rows(
    spark, table, monkeypatch
):
    original = PartitionedTable._clustered
    error_col = F.raise_error("disk full").cast("string")
    monkeypatch.setattr(
        PartitionedTable,
        "_clustered",
        lambda *args: original(*args).withColumn("datatype", error_col),
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        table.overwrite(raw(spark, STORED_ROWS[4]))
    assert collect_rows(table.read_existing()) == collect_rows(raw(spark, *STORED_ROWS))


def test_interrupted_overwrite_blocks_reads_until_retried(spark, table, monkeypatch):
    def overwrite_then_fail(df, root, partition_column, _):
        original_overwrite(df, root, partition_column, [])
        raise InterruptedError

    original_overwrite = files.overwrite_partitions
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "overwrite_partitions", overwrite_then_fail)
        table.overwrite(raw(spark, STORED_ROWS[4]))
    with pytest.raises(OSError, match="did not finish"):
        table.read_existing()
    table.overwrite(raw(spark, STORED_ROWS[4]))
    assert collect_rows(table.read_existing()) == collect_rows(
        raw(spark, STORED_ROWS[4])
    )


def test_overwrite_drops_partitions_missing_from_input(spark, table):
    table.overwrite(raw(spark, STORED_ROWS[4]))
    assert collect_rows(table.read()) == collect_rows(raw(spark, STORED_ROWS[4]))
    table.overwrite(raw(spark))
    assert table.read().isEmpty()


def test_upsert_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(PySparkException, match="not among those being written"):
        table.upsert(raw(spark, ("B", 1, "TMAX", 1, 1)), SLICE_KEYS, days=[day(2)])
    assert collect_rows(table.read()) == collect_rows(raw(spark, *STORED_ROWS))


def test_read_returns_only_requested_partitions(spark, table):
    table.upsert(raw(spark, STORED_ROWS[4]), SLICE_KEYS)
    assert collect_rows(table.read([day(2), day(3), None])) == collect_rows(
        raw(spark, *STORED_ROWS[4:])
    )
    assert table.read([]).isEmpty()


def test_sql_relation_reflects_replaced_and_emptied_partitions(spark, table):
    query = f"SELECT * FROM {table.relation()}"
    assert collect_rows(spark.sql(query)) == collect_rows(raw(spark, *STORED_ROWS))

    new_row = ("007", 1, "TMIN", 9, 1)
    table.replace(
        raw(spark, new_row, *STORED_ROWS[4:]).select(*SLICE_KEYS), raw(spark, new_row)
    )
    assert collect_rows(spark.sql(query)) == collect_rows(
        raw(spark, new_row, *STORED_ROWS[2:4])
    )


def test_start_from_rejects_existing_table(table):
    with pytest.raises(FileExistsError):
        table.start_from("elsewhere")


@pytest.fixture(params=["gold", "warehouse"])
def store(request, workspace):
    return getattr(workspace, request.param)


def test_publish_overwrites_rows_and_schema_of_target_only(spark, store):
    store.publish("other", raw(spark, STORED_ROWS[0]))
    for df in (
        raw(spark, *STORED_ROWS),
        raw(spark, STORED_ROWS[4]),
        raw(spark),
        spark.range(2),
    ):
        assert (
            collect_rows(store.publish("result", df))
            == collect_rows(store.read("result"))
            == collect_rows(df)
        )
        assert store.read("result").columns == df.columns
    assert collect_rows(store.read("other")) == collect_rows(raw(spark, STORED_ROWS[0]))


def test_failed_publish_preserves_previous_result(spark, store):
    store.publish("result", raw(spark, *STORED_ROWS))
    with pytest.raises(PySparkException, match="disk full"):
        store.publish("result", make_failing_df(spark))
    assert collect_rows(store.read("result")) == collect_rows(raw(spark, *STORED_ROWS))


def test_compaction_writes_one_file_per_date(spark, workspace):
    source_df = documents(
        spark, *[(f"S{i}", date, "{\r\n}") for i in range(50) for date in (1, 2)]
    )
    compacted_table = compact_documents(workspace, source_df.repartition(20))

    assert collect_rows(get_current_copy(workspace).read()) == collect_rows(source_df)
    assert len(compacted_table.read([day(1)]).inputFiles()) == 1


def test_compaction_alternates_between_two_copies(spark, workspace):
    first, second, third = (
        compact_documents(workspace, documents(spark, ("A", i, "{}")))
        for i in (1, 2, 3)
    )
    assert first == third != second
    assert collect_rows(
        get_current_copy(workspace).read(), "ingestion_date"
    ) == multiset((day(3),))


def test_compaction_does_not_promote_mismatched_copy(spark, workspace, monkeypatch):
    source_df = documents(spark, ("A", 1, "{} "))
    valid_copy = compact_documents(workspace, source_df)
    overwrite = PartitionedTable.overwrite
    monkeypatch.setattr(
        PartitionedTable,
        "overwrite",
        lambda table, df: overwrite(table, df.withColumn("body", F.trim("body"))),
    )
    with pytest.raises(JobFailed, match="differs"):
        compact_documents(workspace, source_df)
    assert get_current_copy(workspace) == valid_copy


def test_object_tree_round_trip_preserves_documents(spark, tmp_path):
    assert read_object_tree(spark, str(tmp_path)).isEmpty()
    valid_key_docs = [
        ("007", 1, make_body((1, "TMAX", 1))),
        ("007", 2, ""),
        ("DAILY:A ", 1, '{"a":\r\n"☃"}\n'),
        ("", 1, "{}"),
    ]
    invalid_key_docs = [("../escape", 1, "{}"), ("L" * 245, 1, "{}")]

    skipped_df = write_object_tree(
        documents(spark, *valid_key_docs, *invalid_key_docs), str(tmp_path)
    )

    assert collect_rows(skipped_df) == collect_rows(documents(spark, *invalid_key_docs))
    assert (
        tmp_path / "raw/station_id=007/ingestion_date=2024-01-01/observations.json"
    ).read_text() == valid_key_docs[0][2]
    actual_rows = collect_rows(
        read_object_tree(spark, tmp_path.as_uri()), "path", *SLICE_KEYS, "body"
    )
    assert actual_rows == collect_rows(
        documents(spark, *valid_key_docs), "object_key", *SLICE_KEYS, "body"
    )


def test_import_preserves_bytes_and_reports_every_file(spark, workspace, tmp_path):
    make_key = "raw/station_id={}/ingestion_date={}/observations.json".format
    contents = {
        make_key("A%3A ", day(1)): b'{"results": [1]}\r\n',
        make_key("007", day(1)): b"",
        make_key("007", day(2)): b"\xff{",
    }
    skipped_paths = [
        make_key("A", "2024-02-30"),
        make_key("A", "2024-1-1"),
        f"old/{make_key('A', day(1))}",
        "raw/_SUCCESS",
        ".a",
        "b.gz",
    ]
    for path, content in (contents | dict.fromkeys(skipped_paths, b"{}")).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
        os.utime(tmp_path / path, (60.75, 60.75))

    for inventory in (None, list_files(spark, str(tmp_path), spread_levels=0)):
        result = import_object_tree(workspace, str(tmp_path), inventory)
        assert (result.imported, result.skipped, result.malformed) == (
            3,
            len(skipped_paths),
            2,
        )
        stored_rows = (
            workspace.lake.read()
            .select("object_key", F.col("body").cast("binary"))
            .collect()
        )
        assert sorted(map(tuple, stored_rows)) == sorted(contents.items())
    expected_imported = [
        (path, "imported", hashlib.md5(content).hexdigest())
        for path, content in contents.items()
    ]
    expected_skipped = [
        (path, "skipped", hashlib.md5(b"{}").hexdigest()) for path in skipped_paths
    ]
    assert collect_rows(result.report, "path", "status", "body_md5") == multiset(
        *expected_imported, *expected_skipped
    )
    assert set(collect_rows(result.report, "last_modified")) == {
        (datetime(1970, 1, 1, 0, 1),)
    }


def test_import_parallelizes_single_date_across_all_cores(spark, workspace, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    single_date_docs = [
        (str(station), 1, make_body((1, "TMAX", 1)))
        for station in range(20 * num_cores)
    ]
    write_object_tree(documents(spark, *single_date_docs), str(tmp_path))

    report_df = import_object_tree(workspace, str(tmp_path)).report

    assert collect_rows(report_df, "status", "record_count") == {
        ("imported", 1): len(single_date_docs)
    }
    assert report_df.select(F.input_file_name()).distinct().count() == num_cores


@pytest.fixture
def database(spark):
    return Database.configured_or_embedded(spark)


def test_replace_slices_deduplicates_rows_from_task_retries(spark, database):
    raw_df = to_raw_rows(
        parse_documents(
            documents(spark, ("A", 1, make_body((1, "TMAX", 1), (1, "TMAX", 1))))
        ),
        VALUE_TYPE,
    )
    database.create_if_absent("readings")
    database.replace_slices(
        "readings", raw_df.union(raw_df), raw_df.select(*SLICE_KEYS).limit(0)
    )
    assert database.read("readings").count() == 2


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_removes_only_scratch_data_on_context_or_process_exit(
    spark, tmp_path, monkeypatch
):
    exit_handlers, session = [], spark.newSession()
    monkeypatch.setattr(scratch.atexit, "register", exit_handlers.append)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone else's").mkdir()

    scratch.materialize(session.range(3))
    with scratch.materialized(session.range(3)):
        assert len(list(tmp_path.glob("*/rows-*"))) == 2
    assert len(list(tmp_path.glob("*/rows-*"))) == 1

    for handler in exit_handlers:
        handler()
    assert [entry.name for entry in tmp_path.iterdir()] == ["someone else's"]


def test_scratch_falls_back_to_warehouse_dir_but_rejects_local_path_on_cluster(
    spark, tmp_path, monkeypatch
):
    settings = {"spark.sql.warehouse.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: settings.get(key)
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.scratch_folder(spark, "rows").startswith(f"file:{tmp_path}/")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "rows")
