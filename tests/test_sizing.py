"""Tests that jobs bound the input size per task and minimize data movement."""

from contextlib import contextmanager
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger import scratch, sizing
from skyledger.analytics import breaks, network
from skyledger.models import star
from skyledger.models.staging import by_entity, clean_days, stage_readings, stage_days
from skyledger.operators.frames import create_small_dataframe
from skyledger.plans import build
from skyledger.plans.errors import JobFailed
from skyledger.plans.gate import Checks
from skyledger.plans.merge import IncrementalFact
from skyledger.plans.refresh import StaleDays
from skyledger.plans.runs import run_warehouse
from skyledger.plans.workspace import Workspace
from skyledger.queries import marts, quality, snapshot, streams
from skyledger.sources import files
from tests.builders import (
    multiset,
    day,
    make_metadata,
    raw,
    responses,
    collect_rows,
    stations,
)
from tests.comparison import get_query_plan

NUM_FILES = 40


def read_parquet_footers(df):
    return [pq.read_metadata(unquote(urlparse(file).path)) for file in df.inputFiles()]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many_files")
    spark.range(0, 4 * NUM_FILES, numPartitions=NUM_FILES).select(
        (F.col("id") % 100).cast("string").alias("station_id"),
        F.lit(day(0)).alias("observation_date"),
        F.lit("TMAX").alias("datatype"),
        F.col("id").cast("decimal(38,9)").alias("value"),
        F.lit(day(0)).alias("ingestion_date"),
    ).write.parquet(f"{data_dir}/raw_observations.parquet")
    return str(data_dir)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a new session, with ``TASK_BYTES`` lowered so that each small file fills one task."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 1000)
    return spark.newSession()


@contextmanager
def stage_widths(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts += [
        info.numTasks
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]


def test_bounded_tasks_scales_with_input_and_restores_config(session, tables):
    original_conf = session.conf.getAll
    with sizing.bounded_tasks(snapshot.read_raw_table(session, tables)), stage_widths(
        session
    ) as task_counts:
        assert snapshot.read_raw_table(session, tables).count() == 4 * NUM_FILES
    assert NUM_FILES in task_counts
    assert session.conf.getAll == original_conf


def test_stream_replay_uses_bounded_tasks(session, tables):
    with stage_widths(session) as task_counts:
        assert streams.stream_fact_wide_upsert(session, tables).count() == 100
    assert NUM_FILES in task_counts


def test_fact_upsert_uses_one_shuffle_without_surrogate_keys(session, monkeypatch):
    def write_spy(df, *args):
        plans.append(get_query_plan(df))
        original_write(df, *args)

    rows = [
        ("A", 1, "TMAX", 1, 1),
        (None, 1, "TMAX", 2, 1),
        ("B", None, "TMAX", 3, 1),
        ("C", 2, "TMAX", 4, 1),
    ]
    revisions = [
        ("A", 1, "TMAX", 9999, 2),
        (None, 1, "TMAX", 5, 2),
        ("B", None, "TMAX", 6, 2),
        ("D", 2, "TMAX", 7, 2),
    ]
    fact = IncrementalFact(Workspace.scratch(session))
    plans = []
    original_write = files.overwrite_partitions
    fact.rebuild(raw(session, *rows))
    monkeypatch.setattr(files, "overwrite_partitions", write_spy)
    fact.apply(scratch.materialize(stage_days(raw(session, *revisions))))

    assert [(plan.count("Exchange "), "md5" in plan) for plan in plans] == [(1, False)]
    expected = collect_rows(star.fact(raw(session, *rows, *revisions)))
    assert (
        collect_rows(fact.read())
        == collect_rows(fact.workspace.warehouse.read(fact.name))
        == expected
    )


def test_quarantined_build_uses_bounded_tasks_for_checks_fact_and_counts(
    session, tables
):
    with stage_widths(session) as task_counts:
        row_counts = dict(
            quality.warehouse_build_quarantined(session, tables).collect()
        )
    assert (
        row_counts["accepted"],
        row_counts[star.STAGING],
        row_counts[star.FACT],
    ) == (4 * NUM_FILES, 100, 100)
    assert sum(task_count >= NUM_FILES for task_count in task_counts) >= 4


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(session, chosen, used):
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    (footer,) = read_parquet_footers(
        Workspace.scratch(session).gold.publish(
            "numbers", session.range(0, 9, numPartitions=1)
        )
    )
    assert footer.row_group(0).column(0).compression == used


def test_incremental_fact_rebuild_and_refresh_use_bounded_tasks(session, tables):
    workspace = snapshot.clone_workspace(session, tables, raw=True)
    stale_days = StaleDays(IncrementalFact(workspace))
    with stage_widths(session) as rebuild_task_counts:
        stale_days.fact.rebuild(workspace.raw.read())
    stale_days.mark(raw(session, ("1", 0, "TMAX", 1, 0)))
    with stage_widths(session) as refresh_task_counts:
        assert stale_days.refresh(Checks.SKIP).fact.count() == 100
    assert (
        max(rebuild_task_counts) >= NUM_FILES and max(refresh_task_counts) >= NUM_FILES
    )


def test_uniqueness_check_uses_bounded_tasks(session, tables):
    with stage_widths(session) as task_counts:
        duplicates = collect_rows(
            quality.check_unique_combination(session, tables),
            "row_count",
            "value_count",
            "load_count",
        )
    assert duplicates == {(2, 2, 1): 60}
    assert NUM_FILES in task_counts


def test_merge_cleans_loads_in_bounded_tasks(session, tables):
    fact = IncrementalFact(Workspace.scratch(session))
    fact.rebuild(raw(session, ("1", 0, "TMAX", -1, -1)))
    with stage_widths(session) as task_counts:
        changes_df = fact.merge(snapshot.read_raw_table(session, tables), after=day(-1))
    assert collect_rows(changes_df, "action") == {("insert",): 99, ("update",): 1}
    assert NUM_FILES in task_counts


def test_staging_shuffles_ingestion_dates_as_offsets_and_restores_them(spark):
    versions = [(5, 4), (5, 3), (None, 2), (None, -30_000), (6, None), (6, 9)]
    staged_df = stage_readings(
        raw(
            spark,
            *[
                ("A", observation_day, "TMAX", 1, ingestion_day)
                for observation_day, ingestion_day in versions
            ],
        )
    )
    assert collect_rows(staged_df, "observation_date", "ingestion_date") == multiset(
        (day(5), day(4)), (None, day(2)), (day(6), None)
    )
    assert "datediff" in get_query_plan(staged_df).split("Exchange")[1]


def test_checks_run_alongside_build_use_bounded_tasks(session, tables):
    with stage_widths(session) as task_counts:
        assert collect_rows(
            quality.quality_report_warehouse(session, tables), "status"
        ) == {("pass",): 23}
    assert task_counts.count(NUM_FILES) >= 3


def test_best_segment_split_is_found_in_single_pass(spark):
    departures = {
        "shifted": [0.0] * 40 + [2.0] * 40 + [1.0, 50.0],
        "short": [1.0],
        "wild": [-20.0, 20.0],
    }
    rows = [
        (station, "TMAX", day(n), value, None)
        for station in departures
        for n, value in enumerate(departures[station])
    ]
    schema = "station_id string, datatype string, observation_date date, departure double, stretch_end date"
    splits_df = breaks._find_best_splits(
        create_small_dataframe(spark, rows[::-1], schema), breaks.BreakDetectionConfig()
    )
    assert collect_rows(
        splits_df,
        "station_id",
        "days",
        "split_date",
        "level_before",
        "level_after",
        "is_candidate",
    ) == multiset(
        ("shifted", 81, day(40), 0, 2, True), ("short", 1, day(0), None, 1, False)
    )
    assert "Window" not in get_query_plan(splits_df)


def test_network_temperatures_are_cleaned_in_bounded_tasks(session, tables):
    daily_df = clean_days(snapshot.read_raw_table(session, tables))
    metadata_df = make_metadata(session, {"60": (1.0, 1.0)})
    with stage_widths(session) as task_counts:
        network.build_reporting_network(daily_df, metadata_df)
    assert NUM_FILES in task_counts


def test_stream_replay_uses_concurrent_file_writers_to_avoid_sort(
    session, tables, monkeypatch
):
    def write_spy(writer, path, **options):
        if options.get("partitionBy") == "delivery":
            writer_limits.append(
                int(session.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_write(writer, path, **options)

    writer_limits = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert collect_rows(
        streams.stream_quality_counts(session, tables), "row_count", "repeat_count"
    ) == multiset((4 * NUM_FILES, 0))
    assert writer_limits == [4]


def test_wide_fact_is_built_in_bounded_tasks(session, tables):
    with stage_widths(session) as task_counts:
        assert marts.fact_wide(session, tables).count() == 100
    assert NUM_FILES in task_counts


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    """Write a raw table in load order, with revisions, edge-case rows and one hot-key station."""
    rows = [
        (station, observation_day, datatype, value, ingestion_day)
        for observation_day in [*range(8), None]
        for ingestion_day, value in [
            (9, 1),
            (10, 701 if observation_day == 3 else 2.5),
            (11, None),
        ]
        for station in [*map(str, range(30)), "", None]
        for datatype in ("TMAX", "PRCP", "AWND", None)
    ]
    rows += [
        ("7", 1, "TMAX", -5, None),
        ("7", 2, "PRCP", "1e28", 10),
        ("lost", 1, "TMIN", -701, 1),
    ]
    rows += [("flood", i % 2, "TMAX", i // 2 - 799 + i % 2, 1) for i in range(3000)]
    data_dir = str(tmp_path_factory.mktemp("loads"))
    raw(spark, *rows).coalesce(1).write.parquet(f"{data_dir}/raw_observations.parquet")
    return data_dir


@pytest.fixture
def large_source(spark, loads, monkeypatch):
    """Read the single ``loads`` file, with ``TASK_BYTES`` lowered so that it needs more tasks than there are cores."""
    source_df = snapshot.read_raw_table(spark.newSession(), loads)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(
        sizing, "TASK_BYTES", files.estimate_input_bytes(source_df) // num_tasks
    )
    return source_df


@pytest.mark.parametrize(
    "checks", [Checks.WARN, Checks.GATE.tolerating("*.not_null", "*.accepted_values")]
)
def test_large_build_keeps_each_station_in_one_file_and_matches_small_build(
    large_source, workspace, checks
):
    session = large_source.sparkSession
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large_workspace = Workspace.scratch(session)
    large_build = build.build_star(large_workspace, large_source, checks=checks)
    in_memory_df = create_small_dataframe(
        workspace.spark, large_source.collect(), large_source.schema
    )
    small_build = build.build_star(workspace, in_memory_df, checks=checks)

    station_files_df = large_build.fact.select(
        "station_id", F.input_file_name()
    ).distinct()
    assert (
        set(collect_rows(station_files_df, "station_id").values()) == {1}
        and len(large_build.fact.inputFiles()) > 1
    )
    assert collect_rows(large_build.report) == collect_rows(small_build.report)
    assert all(
        collect_rows(large_build.tables[name]) == collect_rows(df)
        for name, df in small_build.tables.items()
    )
    assert {
        table.name for table in session.catalog.listTables(large_workspace.database)
    } == set(small_build.tables)


def test_hot_station_is_aggregated_before_repartition_and_cleaning_adds_no_shuffle(
    large_source,
):
    partitioned_df = by_entity(large_source, 5)
    assert collect_rows(
        partitioned_df.filter("station_id = 'flood'"), "value"
    ) == multiset((700,), (701,))
    assert get_query_plan(star.fact(partitioned_df)).count(
        "Exchange "
    ) == get_query_plan(partitioned_df).count("Exchange ")


def test_large_source_failing_quality_gate_is_not_shuffled(large_source, monkeypatch):
    monkeypatch.setattr(
        build, "by_entity", lambda *_: pytest.fail("The readings were gathered.")
    )
    with pytest.raises(JobFailed, match="raw_observations.station_id.not_null"):
        build.build_star(Workspace.scratch(large_source.sparkSession), large_source)


def test_large_feed_with_timestamp_derived_date_builds_same_fact(session, tmp_path):
    session.range(0, 10 * NUM_FILES, numPartitions=NUM_FILES).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 13, 5)) AS user_id",
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, int(id % 70)) AS ts",
        "string(id % 3) AS event_type",
        "if(id % 11 = 0, double('NaN'), id / 4) AS value",
    ).write.parquet(f"{tmp_path}/events.parquet")
    expected_df = star.fact(
        session.read.parquet(f"{tmp_path}/events.parquet"), marts.EVENTS_FEED
    )
    assert collect_rows(
        marts.swapped_feed_star(session, str(tmp_path))
    ) == collect_rows(expected_df)


def test_wide_fact_splits_single_row_group_regardless_of_advisory_partition_size(
    large_source, loads
):
    session = large_source.sparkSession
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    fact_df = marts.fact_wide(session, loads)
    rows_per_file = [footer.num_rows for footer in read_parquet_footers(fact_df)]
    assert len(rows_per_file) > 1 and max(rows_per_file) < sum(rows_per_file)
    assert collect_rows(fact_df) == collect_rows(star.fact(large_source))
