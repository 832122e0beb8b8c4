"""End-to-end tests for the command-line interface."""

import os

import pytest

from skyledger import cli
from skyledger.models import star
from skyledger.plans import load
from skyledger.plans.compaction import get_current_copy
from skyledger.plans.merge import IncrementalFact
from skyledger.plans.workspace import Workspace
from skyledger.queries.index import discover_queries
from tests.builders import multiset, make_body, midnight, responses, collect_rows


def run_cli(workspace, command, *extra_args):
    return cli.main(
        [
            *command.split(),
            *map(str, extra_args),
            "--root",
            workspace.root,
            "--database",
            workspace.database,
        ]
    )


@pytest.fixture
def request_log(spark, tmp_path):
    response_rows = [
        ("A", 1, 1, 1, 200, make_body((1, "TMAX", 5))),
        ("A", 2, 2, 1, 200, make_body((2, "AWND", 1))),
    ]
    responses(spark, *response_rows).write.parquet(str(tmp_path / "log"))
    return tmp_path / "log"


def test_exit_code_reports_data_failures(workspace, request_log):
    command = "run warehouse --lookback-days 0 --stations"
    assert (
        run_cli(workspace, f"{command} A --date 2024-01-01 --recorded", request_log)
        == 0
    )
    assert (
        run_cli(workspace, f"{command} A --date 2024-01-02 --recorded", request_log)
        == 1
    )
    assert collect_rows(workspace.warehouse.read(star.FACT), "temp_max_c") == multiset(
        (5,)
    )

    assert (
        run_cli(
            workspace,
            "build warehouse --tolerate stg_observations.datatype.accepted_values",
        )
        == 0
    )
    assert run_cli(workspace, "quarantine") == 0
    assert (
        run_cli(
            workspace, "extract --stations B --date 2024-01-01 --recorded", request_log
        )
        == 1
    )
    assert run_cli(workspace, "load --stations A,B --date 2024-01-01") == 1


def test_migrates_lake_to_another_workspace(
    spark, workspace, request_log, tmp_path, capsys
):
    assert run_cli(workspace, "land", request_log) == 0
    assert (
        run_cli(workspace, "export-objects", tmp_path / "tree", "--dates", "2024-01-01")
        == 0
    )

    target_workspace = Workspace.scratch(spark)
    assert run_cli(target_workspace, "import-objects", tmp_path / "tree") == 0
    replay = "replay --compacted --checks skip"
    for command in (
        "compact",
        replay,
        "load-changed",
        "merge",
        "settle",
        "build lake --checks skip",
        "inventory",
    ):
        assert run_cli(target_workspace, command) == 0

    assert get_current_copy(target_workspace).read().count() == 1
    assert collect_rows(
        IncrementalFact(target_workspace).read(), "temp_max_c"
    ) == multiset((5,))
    assert "gold/table=fct_observations/part-" in capsys.readouterr().out


def test_imported_documents_count_as_changed_regardless_of_file_mtime(
    spark, workspace, tmp_path
):
    file = tmp_path / "raw/station_id=A/ingestion_date=2024-01-01/observations.json"
    file.parent.mkdir(parents=True)
    file.write_text(make_body((1, "TMAX", 5)))
    os.utime(file, (0, 0))
    load.set_load_watermark(workspace, midnight(9))

    assert (
        run_cli(workspace, "import-objects", tmp_path),
        run_cli(workspace, "load-changed"),
    ) == (0, 0)
    assert collect_rows(workspace.raw.read(), "value") == multiset((5,))


@pytest.mark.parametrize(
    "line",
    ["build warehouse", "build lake", "quarantine", "replay", "merge", "compact"],
)
def test_root_without_tables_raises_file_not_found(workspace, line):
    with pytest.raises(FileNotFoundError, match="no table"):
        run_cli(workspace, line)


def test_query_writes_results_to_output_path(spark, small_tables, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "fetch_reliability",
                small_tables,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_query_reads_from_live_workspace(spark, workspace, request_log, tmp_path):
    assert run_cli(workspace, "land", request_log) == 0
    assert run_cli(workspace, "load --stations A --date 2024-01-01") == 0

    output_path = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "query",
                "lake_warehouse_reconcile",
                "unused",
                "--root",
                workspace.root,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(output_path), "datatype", "lake_count", "warehouse_count"
    ) == multiset(("AWND", 1, 0))


def test_help_lists_all_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    documented_queries = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    }
    assert documented_queries >= set(discover_queries())


@pytest.mark.parametrize("job", ["extract", "history"])
def test_live_service_requires_token(workspace, monkeypatch, job):
    monkeypatch.delenv(cli.TOKEN_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.TOKEN_VARIABLE):
        run_cli(workspace, f"{job} --stations A --service-url https://service.invalid")
