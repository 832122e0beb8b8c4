"""Test data quality violation counts and how the quality gate handles them."""

import os

import pytest

from skyledger.models import star
from skyledger.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationships,
    Unique,
    UniqueCombination,
    UniqueDigest,
    count_violations,
)
from skyledger.operators.frames import create_small_dataframe
from skyledger.plans import build
from skyledger.plans.errors import JobFailed
from skyledger.plans.gate import HISTORY_TABLE, Checks
from skyledger.plans.workspace import Workspace
from tests.builders import (
    TRUNCATED_JSON,
    multiset,
    make_body,
    day,
    documents,
    raw,
    collect_rows,
)

VALID_ROW = ("A", 1, "TMAX", 5, 1)


def count_by_status(report_df):
    return {
        status: count for (status,), count in collect_rows(report_df, "status").items()
    }


def test_counts_violations_per_check_type(spark):
    values = ["x", "x", "x", "y", "z", "z", None, None]
    df = create_small_dataframe(
        spark, [(value, 1) for value in values], "code string, other int"
    )
    parent_df = create_small_dataframe(spark, [("y",), ("y",), (None,)], "code string")
    expected = [
        (NotNull("code"), 2),
        (NotNull("other"), 0),
        (Unique("code"), 2),
        (UniqueCombination(["code", "other"]), 3),
        (AcceptedValues("code", ["y", "z"]), 1),
        (Relationships("code", parent_df), 5),
    ]
    checks, counts = zip(*expected)
    assert count_violations(df, checks) == list(counts)


def test_unique_digest_packs_hex_as_binary_and_compares_other_strings_exactly(spark):
    digest = "6a" * 16
    values = [
        digest,
        digest,
        "6b" * 16,
        "6B" * 16,
        "k" * 16,
        "6b" * 16 + "\n",
        "",
        "x",
        "x",
        None,
        None,
        None,
    ]
    df = create_small_dataframe(spark, zip(values), "key string")
    check = UniqueDigest("key")
    assert check.pack(df).first().key == bytes.fromhex(digest)
    assert count_violations(df, [check, NotNull("key")]) == [2, 3]
    assert count_violations(df, [check, AcceptedValues("key", [digest, "x"])]) == [2, 5]


def test_downstream_layers_are_not_evaluated_after_failure(spark):
    failing_model = star.Model(
        "first",
        spark.range(1).selectExpr("nullif(id, 0) AS id"),
        [NotNull("id"), Unique("id")],
    )
    downstream_model = star.Model(
        "second",
        spark.range(1).selectExpr("raise_error('computed') AS id"),
        [NotNull("id")],
    )
    results = Checks.GATE.run_in_order([[failing_model], [downstream_model]])
    assert [(result.failures, result.status) for result in results] == [
        (1, "fail"),
        (0, "pass"),
        (None, "skipped"),
    ]


def test_failed_warehouse_build_preserves_star_schema_and_writes_report(
    spark, workspace
):
    assert count_by_status(
        build.build_star(workspace, raw(spark, VALID_ROW)).report
    ) == {"pass": 23}

    with pytest.raises(JobFailed, match="stg_observations.datatype.accepted_values"):
        build.build_star(workspace, raw(spark, ("B", 2, "AWND", 1, 2)))

    assert count_by_status(workspace.reports.read(build.WAREHOUSE_REPORT)) == {
        "pass": 8,
        "fail": 1,
        "skipped": 14,
    }
    assert sorted(
        collect_rows(
            workspace.reports.read(HISTORY_TABLE), "report", "checked_at"
        ).values()
    ) == [23, 23]
    assert collect_rows(
        workspace.warehouse.read("dim_station"), "station_id"
    ) == multiset(("A",))
    assert collect_rows(
        workspace.warehouse.read(star.FACT), "station_id", "temp_max_c"
    ) == multiset(("A", 5))


def test_failed_fact_check_also_blocks_publishing_dimensions(
    spark, workspace, monkeypatch
):
    build.build_star(workspace, raw(spark, VALID_ROW))
    original_fact_rows = star.fact_rows
    monkeypatch.setattr(
        star,
        "fact_rows",
        lambda *args: original_fact_rows(*args).union(original_fact_rows(*args)),
    )

    with pytest.raises(
        JobFailed, match="fct_observations.observation_key.unique"
    ) as exc_info:
        build.build_star(workspace, raw(spark, ("B", 2, "TMAX", 1, 2)))

    assert count_by_status(exc_info.value.report) == {"pass": 22, "fail": 1}
    for name in ("dim_station", star.FACT):
        assert collect_rows(workspace.warehouse.read(name), "station_id") == multiset(
            ("A",)
        )


def test_tolerated_check_warns_while_other_checks_still_fail_build(spark, workspace):
    checks = Checks.GATE.tolerating("*.accepted_values")
    result = build.build_star(
        workspace, raw(spark, ("B", 2, "AWND", 1, 2)), checks=checks
    )
    assert count_by_status(result.report) == {"pass": 22, "warn": 1}

    with pytest.raises(
        JobFailed, match=r"at: stg_observations.datatype.not_null \(1\).$"
    ) as exc_info:
        build.build_star(
            workspace,
            raw(spark, ("C", 2, "AWND", 1, 2), ("C", 2, None, 1, 2)),
            checks=checks,
        )
    assert count_by_status(exc_info.value.report) == {
        "pass": 7,
        "warn": 1,
        "fail": 1,
        "skipped": 14,
    }


def test_build_with_warnings_overwrites_star_schema(spark, workspace):
    build.build_star(workspace, raw(spark, VALID_ROW), checks=Checks.SKIP)
    result = build.build_star(
        workspace, raw(spark, ("B", 2, "AWND", 1, None)), checks=Checks.WARN
    )

    assert count_by_status(result.report) == {"pass": 21, "warn": 2}
    assert collect_rows(workspace.warehouse.read(star.FACT), "station_id") == multiset(
        ("B",)
    )
    assert collect_rows(
        workspace.warehouse.read(star.CALENDAR), "date_day"
    ) == multiset((day(2),), (day(3),))


def test_failed_lake_build_preserves_existing_gold_files(spark, workspace):
    assert build.list_gold_files(workspace).isEmpty()
    build.build_lake(workspace, documents(spark, ("A", 1, make_body((1, "TMAX", 5)))))
    original_files = collect_rows(build.list_gold_files(workspace))
    table_dirs = {key.rsplit("/", 1)[0] for key, _ in original_files}
    assert table_dirs == {
        f"gold/table={name}" for name in ("dim_station", "dim_date", "fct_observations")
    }

    invalid_df = documents(
        spark,
        ("A", 1, make_body((1, "TMAX", "n/a"))),
        ("B", 1, TRUNCATED_JSON),
        ("C", 1, "{}"),
    )
    with pytest.raises(JobFailed) as exc_info:
        build.build_lake(workspace, invalid_df)

    assert count_by_status(exc_info.value.report) == {
        "pass": 5,
        "fail": 1,
        "skipped": 14,
    }
    assert collect_rows(build.list_gold_files(workspace)) == original_files
    unreadable_df = workspace.reports.read("unreadable_documents")
    assert collect_rows(
        unreadable_df, "station_id", "is_malformed", "no_value"
    ) == multiset(("A", False, 1), ("B", True, 0))


def test_gold_inventory_matches_files_on_disk(spark, tmp_path):
    root = tmp_path / "a lake"
    workspace = Workspace(spark, str(root))
    documents_df = documents(
        spark, ("", 1, make_body((1, None, 5), (1, None, 5))), ("B", 1, TRUNCATED_JSON)
    )
    for _ in range(2):
        build.build_lake(workspace, documents_df, Checks.SKIP)

    (root / "gold/table=dim_date/part-empty.parquet").touch()
    (root / "gold/_manifest.json").write_text("{}")
    files_on_disk = [file for file in (root / "gold").rglob("*") if file.is_file()]
    expected = [
        (str(file.relative_to(root)), file.stat().st_size) for file in files_on_disk
    ]
    assert (
        collect_rows(build.list_gold_files(workspace))
        == multiset(*expected)
        != multiset()
    )


def test_quarantine_records_all_reasons_and_build_passes_checks(spark, workspace):
    invalid_row = (None, 1, "AWND", 1, None)
    workspace.raw.overwrite(raw(spark, VALID_ROW, invalid_row, invalid_row))
    result = build.build_with_quarantine(workspace)

    assert count_by_status(result.report) == {"pass": 23}
    reasons = [row.reasons for row in workspace.warehouse.read("quarantine").collect()]
    assert (
        reasons
        == [["null_station_id", "null_ingestion_date", "unaccepted_datatype"]] * 2
    )


def test_staging_view_reflects_subsequent_loads(spark, workspace):
    workspace.raw.create_if_absent()
    build.build_warehouse(workspace, Checks.SKIP)
    assert workspace.warehouse.read(star.STAGING).isEmpty()

    for value, ingestion_day in [(5, 1), (6, 2), (7, 2)]:
        workspace.raw.upsert(
            raw(spark, ("A", 1, "TMAX", value, ingestion_day)),
            ["station_id", "ingestion_date"],
        )
        assert collect_rows(
            workspace.warehouse.read(star.STAGING), "reading_value"
        ) == multiset((value,))


def test_lake_view_reflects_new_and_overwritten_documents(spark, workspace):
    build.publish_lake_view(workspace)
    assert workspace.warehouse.read(build.LAKE_STAGING).isEmpty()

    for day_num, value, expected in [(1, 5, [5]), (2, 6, [5, 6]), (1, 7, [7, 6])]:
        documents_df = documents(
            spark, ("A", day_num, make_body((day_num, "TMAX", value)))
        )
        workspace.lake.upsert(documents_df, ["station_id", "ingestion_date"])
        assert collect_rows(
            workspace.warehouse.read(build.LAKE_STAGING), "value"
        ) == multiset(*zip(expected))


def test_empty_documents_produce_empty_view_and_star_schema(spark, workspace):
    workspace.lake.overwrite(documents(spark, ("A", 1, "{}"), ("B", 1, make_body())))
    assert build.stage_lake(workspace).isEmpty()
    assert workspace.reports.read("unreadable_documents").isEmpty()
    assert all(df.isEmpty() for df in build.build_lake(workspace).tables.values())


def test_catalog_tables_point_to_last_built_workspace_with_relative_root(
    spark, workspace, tmp_path
):
    build.build_star(workspace, raw(spark, VALID_ROW), checks=Checks.SKIP)
    new_workspace = Workspace(
        spark, os.path.relpath(tmp_path / "new place"), workspace.database
    )
    new_workspace.raw.overwrite(raw(spark, ("B", 2, "TMAX", 1, 2)))

    assert count_by_status(
        build.build_warehouse(new_workspace, Checks.WARN).report
    ) == {"pass": 23}
    for name in ("dim_station", star.STAGING, star.FACT):
        assert collect_rows(
            spark.table(f"{workspace.database}.{name}"), "station_id"
        ) == multiset(("B",))
