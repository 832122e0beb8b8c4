"""Run one of the jobs. The exit status is 1 if the data needs attention, so that a scheduler can alert."""

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feed import LOOKBACK_DAYS
from skyledger.operators.frames import create_small_dataframe
from skyledger.plans import build, load, runs
from skyledger.plans.compaction import compact_documents, get_current_copy
from skyledger.plans.errors import JobFailed
from skyledger.plans.export import export_documents
from skyledger.plans.extract import extract, land_backlog
from skyledger.plans.gate import Checks
from skyledger.plans.history import extract_history
from skyledger.plans.merge import IncrementalFact
from skyledger.plans.resumable import ResumableBackfill
from skyledger.plans.takeover import import_object_tree
from skyledger.plans.workspace import Workspace
from skyledger.queries.index import discover_queries
from skyledger.session import build_session, with_settings
from skyledger.sources.database import Database
from skyledger.sources.object_tree import write_object_tree
from skyledger.sources.service import FetchPlan, HttpService, RecordedService, Service
from skyledger.sources.tables import LOCATION_SETTING
from skyledger.streaming.monitors import FetchErrorWindows, QualityCounts
from skyledger.streaming.tables import (
    DocumentsToLongFact,
    RawToWideFact,
    ResponsesToRaw,
)

log = logging.getLogger(__name__)

TOKEN_VARIABLE = "SKYLEDGER_API_TOKEN"
_SERVICE_HELP = f"base URL of the service; the token comes from {TOKEN_VARIABLE}"
_BUILDS = {"warehouse": build.build_warehouse, "lake": build.build_lake}
_CHECK_MODES = {"gate": Checks.GATE, "warn": Checks.WARN, "skip": Checks.SKIP}
_STREAMS = {
    job.name: job
    for job in (
        ResponsesToRaw,
        DocumentsToLongFact,
        RawToWideFact,
        QualityCounts,
        FetchErrorWindows,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        options.job(
            (
                Workspace(spark, options.root, options.database)
                if "database" in options
                else spark
            ),
            options,
        )
    except JobFailed as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run(workspace: Workspace, options: Namespace) -> None:
    """Run the full pipeline for one run date or a date range."""
    incremental_job = partial(runs.run_incremental, amend_before=options.amend_before)
    job = {
        "warehouse": runs.run_warehouse,
        "incremental": incremental_job,
        "lake": runs.run_lake,
    }[options.star]
    job(
        workspace,
        *_create_service_and_plan(workspace.spark, options),
        _resolve_checks(options),
    ).raise_for_failures()


def _extract(workspace: Workspace, options: Namespace) -> None:
    """Fetch documents and land them in the lake."""
    extract(
        workspace, *_create_service_and_plan(workspace.spark, options)
    ).raise_for_failures()


def _history(workspace: Workspace, options: Namespace) -> None:
    """Fetch a long date range with paginated requests, and land it as daily documents."""
    stations_df = _resolve_stations(workspace.spark, options)
    date_range = (options.date, options.end_date or options.date)
    extract_history(
        workspace,
        _create_http_service(options),
        stations_df,
        *date_range,
        options.attempts,
    ).raise_for_failures()


def _land(workspace: Workspace, options: Namespace) -> None:
    """Land the responses from a recorded request log in the lake."""
    land_backlog(workspace, workspace.spark.read.parquet(options.log))


def _backfill(workspace: Workspace, options: Namespace) -> None:
    """Land and load a range of run dates in resumable steps, then build the wide star schema."""
    backfill = ResumableBackfill(
        workspace,
        *_create_service_and_plan(workspace.spark, options),
        options.runs_per_step,
        options.name,
    )
    backfill.run()
    build.build_warehouse(workspace, _resolve_checks(options))
    backfill.extraction().raise_for_failures()


def _load(workspace: Workspace, options: Namespace) -> None:
    """Load one date's documents into the raw table."""
    load.load_date(
        workspace, _resolve_stations(workspace.spark, options), options.date
    ).raise_for_failures()


def _load_changed(workspace: Workspace, _: Namespace) -> None:
    """Load the documents written since the last incremental load."""
    load.load_changed(workspace).raise_for_failures()


def _reload(workspace: Workspace, options: Namespace) -> None:
    """Replace the raw table with an all-text extract."""
    load.reload_from_extract(workspace, workspace.spark.read.parquet(options.extract))


def _build(workspace: Workspace, options: Namespace) -> None:
    """Build a star schema without fetching or loading."""
    _BUILDS[options.star](workspace, checks=_resolve_checks(options))


def _quarantine(workspace: Workspace, _: Namespace) -> None:
    """Quarantine raw rows that would fail the quality gate, and build the wide star schema from the rest."""
    build.build_with_quarantine(workspace)


def _replay(workspace: Workspace, options: Namespace) -> None:
    """Rebuild the raw table and the wide star schema from the lake or its compacted copy."""
    compacted_copy = get_current_copy(workspace) if options.compacted else None
    if options.compacted and not compacted_copy:
        raise SystemExit("There is no compacted copy yet.")
    runs.replay_warehouse(
        workspace, _resolve_checks(options), compacted_copy
    ).raise_for_failures()


def _merge(workspace: Workspace, options: Namespace) -> None:
    """Merge loads after a date into the incremental wide fact table, or rebuild it if the date or table is missing."""
    fact = IncrementalFact(workspace, amend_before=options.amend_before)
    raw_df = workspace.raw.read_existing()
    if options.after and fact.is_built():
        fact.merge(raw_df, options.after)
    else:
        fact.rebuild(raw_df)


def _settle(workspace: Workspace, options: Namespace) -> None:
    """Merge the late-arriving revisions of an incremental wide fact table into its base rows."""
    IncrementalFact(workspace, options.name).settle()


def _compact(workspace: Workspace, _: Namespace) -> None:
    """Write and verify a compacted copy of the lake."""
    log.info(
        "The current copy is %s",
        compact_documents(workspace, workspace.lake.read_existing()).path,
    )


def _import_objects(workspace: Workspace, options: Namespace) -> None:
    """Import documents from a lake with one file per document, and report all other files."""
    inventory_df = (
        workspace.spark.read.parquet(options.inventory) if options.inventory else None
    )
    import_object_tree(workspace, options.uri, inventory_df).raise_for_failures()


def _export_objects(workspace: Workspace, options: Namespace) -> None:
    """Export the lake as one file per document."""
    skipped_df = write_object_tree(workspace.lake.read(options.dates), options.uri)
    if not skipped_df.isEmpty():
        raise JobFailed(
            "Some documents were not written, because their station ids cannot name a folder.",
            skipped_df,
        )


def _export_database(workspace: Workspace, options: Namespace) -> None:
    """Export the lake's rows to the database configured in spark.skyledger.database.url."""
    export_documents(
        Database.configured(workspace.spark),
        options.table,
        workspace.lake.read(options.dates),
    )


def _inventory(workspace: Workspace, _: Namespace) -> None:
    """Print the size and key of every file under gold/."""
    for row in (
        build.list_gold_files(workspace)
        .select(F.format_string("%12d  %s", "size_bytes", "key"))
        .toLocalIterator()
    ):
        print(row[0])


def _stream(workspace: Workspace, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    _STREAMS[options.stream](workspace).watch(
        options.inbox, interval=options.interval
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query over a folder of input tables."""
    workspace = Workspace(spark, options.root) if options.root else None
    locations = (
        {"raw_observations": workspace.raw.path, "bronze_objects": workspace.lake.path}
        if workspace
        else {}
    )
    with with_settings(
        spark, {LOCATION_SETTING + name: path for name, path in locations.items()}
    ):
        result_df = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _resolve_checks(options: Namespace) -> Checks:
    return _CHECK_MODES[options.checks].tolerating(*options.tolerate)


def _resolve_stations(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.station_table:
        return spark.read.parquet(options.station_table)
    return create_small_dataframe(
        spark,
        [(station_id,) for station_id in options.stations.split(",")],
        "station_id string",
    )


def _create_service_and_plan(
    spark: SparkSession, options: Namespace
) -> tuple[Service, FetchPlan]:
    end_date = options.end_date or options.date
    plan = FetchPlan(
        _resolve_stations(spark, options),
        options.date,
        end_date,
        options.lookback_days,
        options.attempts,
    )
    if options.recorded:
        return RecordedService(spark.read.parquet(options.recorded)), plan
    return _create_http_service(options), plan


def _create_http_service(options: Namespace) -> HttpService:
    if not (token := os.environ.get(TOKEN_VARIABLE)):
        raise SystemExit(f"Set {TOKEN_VARIABLE} to the service's access token.")
    request_log = getattr(options, "request_log", None)
    return HttpService(
        options.service_url,
        token,
        options.concurrency,
        request_log,
        options.timeout_seconds,
    )


def _add_workspace_options(parser: ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="path or URI of the workspace")
    parser.add_argument(
        "--database", default="skyledger", help="catalog database for the named tables"
    )


def _add_station_options(parser: ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=today,
        help="run date (default: today in UTC)",
    )
    station_group = parser.add_mutually_exclusive_group(required=True)
    station_group.add_argument("--stations", help="station ids, separated by commas")
    station_group.add_argument(
        "--station-table", help="Parquet table with a station_id column"
    )


def _add_request_options(parser: ArgumentParser) -> None:
    _add_station_options(parser)
    parser.add_argument(
        "--end-date",
        type=date.fromisoformat,
        help="last date of a range that starts at --date",
    )
    parser.add_argument("--attempts", type=int, default=FetchPlan.attempts)
    parser.add_argument(
        "--concurrency",
        type=int,
        default=HttpService.concurrency,
        help="requests at a time",
    )
    parser.add_argument(
        "--timeout-seconds", type=float, default=HttpService.timeout_seconds
    )


def _add_fetch_options(parser: ArgumentParser) -> None:
    _add_request_options(parser)
    parser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    parser.add_argument(
        "--request-log",
        help="folder to which every request to the live service is appended",
    )
    service_group = parser.add_mutually_exclusive_group(required=True)
    service_group.add_argument("--service-url", help=_SERVICE_HELP)
    service_group.add_argument(
        "--recorded", help="Parquet request log to answer from instead"
    )


def _add_check_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checks",
        choices=list(_CHECK_MODES),
        default="gate",
        help="what a violation does",
    )
    parser.add_argument(
        "--tolerate",
        action="append",
        default=[],
        metavar="MODEL.COLUMN.CHECK",
        help="a check that only warns",
    )


def _add_amend_options(parser: ArgumentParser) -> None:
    help_text = "keep changes to the incremental fact's months before this date aside, until they are settled"
    parser.add_argument("--amend-before", type=date.fromisoformat, help=help_text)


def _add_export_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dates",
        type=date.fromisoformat,
        nargs="+",
        help="ingestion dates (default: all)",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("skyledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    run_parser = add_command(
        "run",
        _run,
        _add_workspace_options,
        _add_fetch_options,
        _add_check_options,
        _add_amend_options,
    )
    run_parser.add_argument("star", choices=["warehouse", "incremental", "lake"])
    add_command("extract", _extract, _add_workspace_options, _add_fetch_options)
    history_parser = add_command(
        "history", _history, _add_workspace_options, _add_request_options
    )
    history_parser.add_argument("--service-url", required=True, help=_SERVICE_HELP)
    add_command("land", _land, _add_workspace_options).add_argument(
        "log", help="Parquet request log"
    )
    backfill_parser = add_command(
        "backfill",
        _backfill,
        _add_workspace_options,
        _add_fetch_options,
        _add_check_options,
    )
    backfill_parser.add_argument(
        "--runs-per-step", type=int, default=ResumableBackfill.runs_per_step
    )
    backfill_parser.add_argument(
        "--name",
        default=ResumableBackfill.name,
        help="choose a new one to redo finished dates",
    )
    add_command("load", _load, _add_workspace_options, _add_station_options)
    add_command("load-changed", _load_changed, _add_workspace_options)
    add_command("reload", _reload, _add_workspace_options).add_argument(
        "extract", help="Parquet table of text lines"
    )
    add_command(
        "build", _build, _add_workspace_options, _add_check_options
    ).add_argument("star", choices=list(_BUILDS))
    add_command("quarantine", _quarantine, _add_workspace_options)
    replay_parser = add_command(
        "replay", _replay, _add_workspace_options, _add_check_options
    )
    replay_parser.add_argument(
        "--compacted",
        action="store_true",
        help="read the latest compacted copy instead of the lake",
    )
    add_command(
        "merge", _merge, _add_workspace_options, _add_amend_options
    ).add_argument("--after", type=date.fromisoformat)
    add_command("settle", _settle, _add_workspace_options).add_argument(
        "--name", default=IncrementalFact.name
    )
    add_command("compact", _compact, _add_workspace_options)
    import_parser = add_command(
        "import-objects", _import_objects, _add_workspace_options
    )
    import_parser.add_argument("uri")
    import_parser.add_argument(
        "--inventory",
        help="Parquet table of path, size_bytes and last_modified, to spare listing",
    )
    add_command(
        "export-objects", _export_objects, _add_workspace_options, _add_export_options
    ).add_argument("uri")
    export_parser = add_command(
        "export-database", _export_database, _add_workspace_options, _add_export_options
    )
    export_parser.add_argument("--table", default="raw_observations")
    add_command("inventory", _inventory, _add_workspace_options)
    stream_parser = add_command("stream", _stream, _add_workspace_options)
    stream_parser.add_argument("stream", choices=list(_STREAMS))
    stream_parser.add_argument("--inbox", required=True)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute' (default: stop when caught up)"
    )
    query_parser = add_command("query", _query)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:31}{job.__doc__.splitlines()[0]}"
        for name, job in discover_queries().items()
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of those listed below",
    )
    query_parser.add_argument(
        "data_dir",
        help="folder with a <table>.parquet for each table that the query reads",
    )
    query_parser.add_argument(
        "--root",
        help="workspace whose raw table and lake are read instead of those in the folder",
    )
    query_parser.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )
    return parser
