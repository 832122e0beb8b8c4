"""Test that loads, full runs, backfills and merges are idempotent and lose no data when interrupted."""

from dataclasses import field

import pytest
from pyspark.sql import DataFrame

from skyledger.feed import STATION_DAY_KEYS
from skyledger.models import star
from skyledger.operators.frames import create_small_dataframe, drop_null_rows
from skyledger.plans import load, runs
from skyledger.plans.errors import JobFailed
from skyledger.plans.gate import Checks
from skyledger.plans.merge import IncrementalFact
from skyledger.queries.runs import warehouse_daily_run, warehouse_incremental_run
from skyledger.sources.tables import RAW_SCHEMA
from tests.awkward import generate_edge_case_tables, write_tables
from tests.builders import (
    TRUNCATED_JSON,
    multiset,
    make_body,
    day,
    documents,
    midnight,
    raw,
    responses,
    collect_rows,
    stations,
)
from tests.comparison import assert_same_table
from tests.comparison import get_query_plan as physical_plan

# Three runs in which a reading is revised, one is withdrawn, and a refetch fails.
API_RESPONSES = [
    ("A", 1, 1, 1, 200, make_body((1, "TMAX", 1))),
    ("B", 1, 1, 1, 200, make_body((1, "TMAX", 2))),
    ("A", 2, 1, 2, 200, make_body((1, "TMAX", 3))),
    ("A", 2, 2, 1, 200, make_body((2, "TMAX", 4))),
    ("A", 3, 2, 1, 500, "{}"),
    ("B", 3, 1, 1, 200, "{}"),
]
EXPECTED_MAX_TEMPERATURES = multiset(("A", day(1), 3), ("A", day(2), 4))


def stop(*_):
    raise InterruptedError


def test_load_reports_missing_and_malformed_documents_and_preserves_their_rows(
    spark, workspace
):
    station_ids = ["filled", "emptied", "broken", "absent", "unlisted"]
    workspace.raw.overwrite(
        raw(spark, *[(station_id, 1, "TMAX", 1, 1) for station_id in station_ids])
    )
    body_with_duplicates = make_body((1, "TMAX", 2), (1, "TMAX", 2))
    workspace.lake.overwrite(
        documents(
            spark,
            ("filled", 1, body_with_duplicates),
            ("emptied", 1, "{}"),
            ("broken", 1, TRUNCATED_JSON),
            ("unlisted", 1, "{}"),
        )
    )
    for _ in range(2):
        result = load.load_date(workspace, stations(spark, *station_ids[:4]), day(1))
        assert (result.rows_loaded, result.missing, result.malformed) == (2, 1, 1)
        assert collect_rows(workspace.raw.read(), "station_id", "value") == multiset(
            ("filled", 2), ("filled", 2), ("broken", 1), ("absent", 1), ("unlisted", 1)
        )
    with pytest.raises(JobFailed, match="1 documents are missing"):
        result.raise_for_failures()


def test_document_truncated_at_start_does_not_delete_existing_rows(spark, workspace):
    workspace.raw.overwrite(raw(spark, ("A", 1, "TMAX", 1, 1)))
    # Synthetic case: the start of the document is missing, and the remainder begins like an empty response.
    workspace.lake.overwrite(
        documents(spark, ("A", 1, '{"resultset":{"count":1}}, "results":[{"value":2}]'))
    )
    assert load.load_date(workspace, stations(spark, "A"), day(1)).malformed == 1
    assert collect_rows(workspace.raw.read(), "value") == multiset((1,))


def test_change_detection_prunes_unchanged_date_partitions(spark, workspace):
    workspace.lake.overwrite(
        documents(
            spark, ("A", 1, "{}", 9), ("B", 1, "{}"), ("A", 2, "{}"), ("A", 3, "{}")
        )
    )
    load.set_load_watermark(workspace, midnight(5))
    changed_df, new_watermark = load.find_changed_documents(workspace)
    assert (collect_rows(changed_df, "station_id"), new_watermark) == (
        multiset(("A",)),
        midnight(9),
    )
    assert changed_df.inputFiles() == workspace.lake.read([day(1)]).inputFiles()

    load.set_load_watermark(workspace, new_watermark)
    assert load.find_changed_documents(workspace)[0].inputFiles() == []


def test_incremental_and_daily_runs_produce_same_fact_table(
    spark, small_tables, tmp_path
):
    for tables in (
        small_tables,
        write_tables(spark, str(tmp_path), generate_edge_case_tables(seed=4)),
    ):
        assert_same_table(
            warehouse_incremental_run(spark, tables), warehouse_daily_run(spark, tables)
        )


def test_replay_drops_raw_rows_missing_from_lake(spark, workspace):
    documents_df = documents(
        spark,
        ("A", 1, make_body((1, "TMAX", 1))),
        ("A", 2, make_body((1, "TMAX", 2))),
        ("B", 2, TRUNCATED_JSON),
    )
    workspace.lake.overwrite(documents_df)
    workspace.raw.overwrite(raw(spark, ("stray", 9, "TMAX", 9, 9)))

    result = runs.replay_warehouse(workspace, Checks.SKIP)

    assert collect_rows(result.build.fact, *STATION_DAY_KEYS, "temp_max_c") == multiset(
        ("A", day(1), 2)
    )
    assert collect_rows(workspace.lake.read()) == collect_rows(documents_df)
    with pytest.raises(JobFailed, match="1 malformed"):
        result.raise_for_failures()


@pytest.mark.parametrize(
    ("period", "amend_before"),
    [("day", 0), ("month", None), ("month", 1), ("month", 100)],
)
def test_incremental_merges_match_full_rebuild(spark, workspace, period, amend_before):
    raw_df = create_small_dataframe(
        spark, generate_edge_case_tables(seed=3)["raw_observations"][:1500], RAW_SCHEMA
    )
    history_df = drop_null_rows(raw_df, ["datatype"])
    fact = IncrementalFact(workspace, period=period, amend_before=day(amend_before))

    fact.rebuild(history_df.filter(history_df.ingestion_date <= day(-91)))
    fact.merge(history_df.filter(history_df.ingestion_date <= day(2)), after=day(-91))
    fact.merge(history_df, after=day(2))

    assert (
        collect_rows(fact.read())
        == collect_rows(workspace.warehouse.read(fact.name))
        == collect_rows(star.fact(history_df))
    )
    assert fact.merge(history_df, after=day(-91)).isEmpty()


def test_merge_deletes_station_day_only_when_no_readings_remain(spark, workspace):
    rows = [("A", 1, "TMAX", 5, 1), ("B", 1, "TMAX", 5, 1), ("B", 1, "AWND", 1, 2)]
    fact = IncrementalFact(workspace)
    fact.rebuild(raw(spark, *rows[:2]))
    assert fact.merge(raw(spark, *rows), after=day(1)).isEmpty()

    changes_df = fact.merge(
        raw(spark, *rows, ("A", 1, "TMAX", 9999, 3), ("B", 1, "TMAX", 9999, 3)),
        after=day(2),
    )

    assert collect_rows(changes_df, "station_id", "action") == multiset(
        ("A", "delete"), ("B", "update")
    )
    assert collect_rows(fact.read(), "station_id", "temp_max_c") == multiset(
        ("B", None)
    )


def test_partitions_before_cutoff_are_not_rewritten_until_amendments_are_compacted(
    spark, workspace
):
    rows = [("A", day_num, "TMAX", 5, 1) for day_num in range(1, 61)]
    fact = IncrementalFact(workspace, amend_before=day(32))
    fact.rebuild(raw(spark, *rows))
    january, february = ({day(first_day)} for first_day in (1, 32))
    original_files = {
        file
        for month in (january, february)
        for file in fact.settled.read(month).inputFiles()
    }

    def merge_and_get_rewritten_partitions(*revisions):
        last_ingestion_day = rows[-1][-1]
        rows.extend(
            ("A", day_num, "TMAX", value, last_ingestion_day + 1)
            for day_num, value in revisions
        )
        fact.merge(raw(spark, *rows), after=day(last_ingestion_day))
        expected = collect_rows(star.fact(raw(spark, *rows)))
        assert (
            collect_rows(fact.read())
            == collect_rows(workspace.warehouse.read(fact.name))
            == expected
        )
        return [
            month
            for month in (january, february)
            if not original_files >= set(fact.settled.read(month).inputFiles())
        ]

    assert merge_and_get_rewritten_partitions((1, 9999), (2, 6)) == []
    assert (
        merge_and_get_rewritten_partitions(*[(day_num, 7) for day_num in range(2, 32)])
        == []
    )
    assert merge_and_get_rewritten_partitions((1, 8), (3, 9999), (40, 9999)) == [
        february
    ]
    assert fact.amendments.read().count() == 31

    fact.settle()
    assert fact.amendments.read().isEmpty()
    assert all(
        "Join" not in physical_plan(df)
        for df in (fact.read(), workspace.warehouse.read(fact.name))
    )
    assert merge_and_get_rewritten_partitions() == [january, february]
