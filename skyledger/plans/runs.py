"""End-to-end pipeline jobs.

A daily run is a plan for one run date, and a backfill is a plan for several. A backfill produces the
same tables as its daily runs executed in order, but rewrites each date and builds the star schema only
once. Every step overwrites its previous output, so a run interrupted at any point can safely be rerun.
"""

from dataclasses import dataclass
from datetime import date

from skyledger.plans.build import build_lake, build_warehouse, publish_lake_view
from skyledger.plans.extract import Extraction, extract
from skyledger.plans.gate import Checks
from skyledger.plans.load import Load, load_fetched, reload_from_lake
from skyledger.plans.merge import IncrementalFact
from skyledger.plans.refresh import StaleDays
from skyledger.plans.release import BuildResult
from skyledger.plans.workspace import Workspace
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.service import FetchPlan, Service


@dataclass(frozen=True)
class RunResult:
    """The results of each step a job ran."""

    build: BuildResult
    extraction: Extraction | None = None
    load: Load | None = None

    def raise_for_failures(self) -> None:
        """Raise ``JobFailed`` if the star schema was built without some of the expected documents."""
        for step in (self.extraction, self.load):
            if step:
                step.raise_for_failures()


def run_warehouse(
    workspace: Workspace,
    service: Service,
    plan: FetchPlan,
    checks: Checks = Checks.GATE,
) -> RunResult:
    """Fetch and land documents, load the raw table, then clean, validate and publish the wide star schema."""
    extraction = extract(workspace, service, plan)
    load = load_fetched(workspace, plan)
    return RunResult(build_warehouse(workspace, checks), extraction, load)


def run_incremental(
    workspace: Workspace,
    service: Service,
    plan: FetchPlan,
    checks: Checks = Checks.GATE,
    amend_before: date | None = None,
) -> RunResult:
    """Like ``run_warehouse``, but validate and recompute only the affected days of the workspace's ``IncrementalFact``.

    The resulting fact table is the same. The first run validates and builds it in full.
    """
    stale_days = StaleDays(IncrementalFact(workspace, amend_before=amend_before))
    extraction = extract(workspace, service, plan)
    stale_days.mark(workspace.raw.read(plan.target_dates))
    load = load_fetched(workspace, plan)
    stale_days.mark(workspace.raw.read(plan.target_dates))
    return RunResult(stale_days.refresh(checks), extraction, load)


def run_lake(
    workspace: Workspace,
    service: Service,
    plan: FetchPlan,
    checks: Checks = Checks.GATE,
) -> RunResult:
    """Fetch and land documents, publish the lake view, then validate the whole lake and write the long-format star schema."""
    extraction = extract(workspace, service, plan)
    publish_lake_view(workspace)
    return RunResult(build_lake(workspace, checks=checks), extraction)


def replay_warehouse(
    workspace: Workspace,
    checks: Checks = Checks.GATE,
    lake_copy: PartitionedTable | None = None,
) -> RunResult:
    """Rebuild the raw table and wide star schema from only the lake or a copy of it, e.g. after a modelling bug."""
    load = reload_from_lake(workspace, lake_copy)
    return RunResult(build_warehouse(workspace, checks), load=load)
