"""Checkpoint a long-running backfill so that a restart skips completed work."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.extract import Extraction, extract
from skyledger.plans.load import load_fetched
from skyledger.plans.workspace import Workspace
from skyledger.sources import files
from skyledger.sources.service import FetchPlan, Service

LANDED, LOADED = "landed", "loaded"


class BackfillCheckpoint(NamedTuple):
    """Records that all runs up to and including ``last_run`` have completed ``stage``."""

    stage: str
    last_run: date


@dataclass(frozen=True)
class ResumableBackfill:
    """Lands and loads a plan in date order, in batches of ``runs_per_step`` runs.

    Larger batches rewrite the overlapping lookback dates less often; smaller ones lose less work when
    interrupted. Progress is saved in the workspace as one marker file per run and stage, written when the stage
    completes. Markers are scoped to the plan's dates and ``name``, so a new name reprocesses the same dates.
    """

    workspace: Workspace
    service: Service
    plan: FetchPlan
    runs_per_step: int = 4
    name: str = "backfill"

    def run(
        self, stop_after: BackfillCheckpoint | None = None
    ) -> list[BackfillCheckpoint]:
        """Run the pending steps, up to ``stop_after`` if given, and return the checkpoints reached."""
        completed = []
        for checkpoint in self._steps():
            completed.append(checkpoint)
            if checkpoint == stop_after:
                break
        return completed

    def extraction(self) -> Extraction:
        """Return the fetch outcomes of all steps so far, including those from before a restart."""
        return Extraction.from_log(self.workspace, self.plan)

    def summary(self) -> DataFrame:
        """Return, for each document in the plan, the latest run that landed it and its slice's row count."""
        document_keys = ["station_id", "target_date"]
        landed_run_date = F.when(F.col("outcome") == "landed", F.col("run_date"))
        fetches = self.workspace.fetch_log.read(self.plan.run_dates)
        source_runs = fetches.groupBy(*document_keys).agg(
            F.max(landed_run_date).alias("source_run_date")
        )
        raw = self.workspace.raw.read(self.plan.target_dates).withColumnRenamed(
            "ingestion_date", "target_date"
        )
        counts = raw.groupBy(*document_keys).agg(F.count("*").alias("row_count"))
        return source_runs.join(counts, document_keys, "left").fillna(0, ["row_count"])

    def _steps(self) -> Iterator[BackfillCheckpoint]:
        stages = {
            LANDED: lambda batch_plan: extract(
                self.workspace, self.service, batch_plan
            ),
            LOADED: lambda batch_plan: load_fetched(self.workspace, batch_plan),
        }
        runs = self.plan.run_dates
        for start in range(0, len(runs), self.runs_per_step):
            for stage, run_stage in stages.items():
                pending = [
                    run
                    for run in runs[start : start + self.runs_per_step]
                    if not self._is_marked(run, stage)
                ]
                if pending:
                    run_stage(
                        replace(self.plan, first_run=pending[0], last_run=pending[-1])
                    )
                    for run in pending:
                        files.write_marker(self.workspace.spark, self._mark(run, stage))
                    yield BackfillCheckpoint(stage, pending[-1])

    def _is_marked(self, run: date, stage: str) -> bool:
        return files.exists(self.workspace.spark, self._mark(run, stage))

    def _mark(self, run: date, stage: str) -> str:
        plan = self.plan
        return self.workspace.progress_path(
            f"{self.name}/{plan.first_run}_{plan.last_run}_{plan.lookback_days}/{run}.{stage}"
        )
