"""End-to-end jobs. Checks run in warn-only mode, so each job returns the fact table it published."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.feed import STATION_DAY_KEYS, WEATHER
from skyledger.operators.frames import cast_decimals_to_double
from skyledger.plans.gate import Checks
from skyledger.plans.merge import IncrementalFact
from skyledger.plans.resumable import LANDED, BackfillCheckpoint, ResumableBackfill
from skyledger.plans.runs import (
    replay_warehouse,
    run_incremental,
    run_lake,
    run_warehouse,
)
from skyledger.queries import snapshot
from skyledger.queries.snapshot import BACKFILL_END, BACKFILL_START, RUN_DATE


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily warehouse job: fetch, land, load, clean, validate and publish the wide star schema."""
    service, plan = snapshot.load_recorded_runs(spark, data_dir, run_date, run_date)
    run = run_warehouse(
        snapshot.clone_workspace(spark, data_dir, raw=True), service, plan, Checks.WARN
    )
    return cast_decimals_to_double(run.build.fact)


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the wide fact table, then run the daily job incrementally, recomputing only the affected days."""
    service, plan = snapshot.load_recorded_runs(spark, data_dir, run_date, run_date)
    workspace = snapshot.clone_workspace(spark, data_dir, raw=True)
    IncrementalFact(workspace).rebuild(workspace.raw.read())
    return cast_decimals_to_double(
        run_incremental(workspace, service, plan, Checks.WARN).build.fact
    )


def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Backfill a range of daily warehouse runs and return the measures per station and day."""
    service, plan = snapshot.load_recorded_runs(spark, data_dir, start, end)
    run = run_warehouse(
        snapshot.clone_workspace(spark, data_dir, raw=True), service, plan, Checks.WARN
    )
    return _select_measures(run.build.fact)


def warehouse_replay_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw table and wide star schema from the lake alone, and return the measures per station and day."""
    return _select_measures(
        replay_warehouse(
            snapshot.clone_workspace(spark, data_dir, lake=True), Checks.WARN
        ).build.fact
    )


def lake_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily lake job: fetch, land, scan the full lake, validate and write the long star schema."""
    return lake_backfill(spark, data_dir, run_date, run_date)


def lake_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Backfill a range of daily lake runs and return the long fact table."""
    service, plan = snapshot.load_recorded_runs(spark, data_dir, start, end)
    run = run_lake(
        snapshot.clone_workspace(spark, data_dir, lake=True), service, plan, Checks.WARN
    )
    return cast_decimals_to_double(run.build.fact)


def backfill_restart(
    spark: SparkSession, data_dir: str, stop_after_landing: date = date(2024, 1, 4)
) -> DataFrame:
    """Simulate failure recovery: stop a backfill between landing and loading, then resume it.

    Returns the source run and final slice row count for each backfilled document.
    """
    service, plan = snapshot.load_recorded_runs(
        spark, data_dir, BACKFILL_START, BACKFILL_END
    )
    workspace = snapshot.clone_workspace(spark, data_dir, raw=True)
    runs_per_step = (stop_after_landing - plan.first_run).days + 1
    ResumableBackfill(workspace, service, plan, runs_per_step).run(
        stop_after=BackfillCheckpoint(LANDED, stop_after_landing)
    )

    resumed_backfill = ResumableBackfill(workspace, service, plan, runs_per_step)
    resumed_backfill.run()
    return resumed_backfill.summary()


def _select_measures(fact: DataFrame) -> DataFrame:
    return cast_decimals_to_double(
        fact.select(*STATION_DAY_KEYS, *WEATHER.measures.values())
    )
