"""Run a build's data quality checks and report the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.models.star import Model
from skyledger.operators.checks import count_violations
from skyledger.operators.frames import create_small_dataframe
from skyledger.plans.errors import JobFailed
from skyledger.sources.stores import FolderStore

log = logging.getLogger(__name__)

HISTORY_TABLE = "check_history"
REPORT_SCHEMA = "model string, check_name string, column_name string, failures bigint, status string"

Layer = Sequence[Model]


class CheckResult(NamedTuple):
    """One row of a check report. ``status`` is ``pass``, ``warn``, ``fail`` or ``skipped``."""

    model: str
    check_name: str
    column_name: str
    failures: int | None = None
    status: str = "skipped"

    @property
    def label(self) -> str:
        return f"{self.model}.{self.column_name}.{self.check_name}"


@dataclass(frozen=True)
class Checks:
    """A build's data quality policy. A report is saved whenever checks run.

    ``GATE`` validates the layers in order and stops at the first failing layer. It publishes only if all
    pass, so until then consumers see the complete previous star schema. ``WARN`` runs every check and
    publishes regardless of the results. ``SKIP`` publishes without running checks.
    """

    GATE: ClassVar["Checks"]
    WARN: ClassVar["Checks"]
    SKIP: ClassVar["Checks"]

    enabled: bool = True
    tolerated: tuple[str, ...] = ()

    def tolerating(self, *patterns: str) -> "Checks":
        """Return a policy where matching checks only warn. Patterns are ``model.column.check``, with ``*`` wildcards."""
        return replace(self, tolerated=self.tolerated + patterns)

    @property
    def can_fail(self) -> bool:
        return self.enabled and "*" not in self.tolerated

    def run_in_order(
        self, layers: Sequence[Layer], prior_results: Sequence[CheckResult] = ()
    ) -> list[CheckResult]:
        """Validate the layers in order. After a ``fail``, the remaining layers are ``skipped`` and never computed.

        The returned list starts with ``prior_results``. If any of those failed, every layer is skipped.
        """
        results = list(prior_results)
        for layer in layers:
            results += (
                _skipped_results(layer)
                if summarize_results(results, "fail")
                else self.run_at_once([layer])
            )
        return results

    def run_at_once(self, layers: Sequence[Layer]) -> list[CheckResult]:
        """Run all checks in the given layers concurrently."""
        models = [model for layer in layers for model in layer]
        jobs = [partial(count_violations, model.rows, model.checks) for model in models]
        counts = [
            count
            for model_counts in run_concurrently(models[0].rows.sparkSession, *jobs)
            for count in model_counts
        ]
        return [
            self._judge(result, count)
            for result, count in zip(_skipped_results(models), counts, strict=True)
        ]

    def _judge(self, result: CheckResult, failures: int) -> CheckResult:
        severity = (
            "warn"
            if any(fnmatchcase(result.label, pattern) for pattern in self.tolerated)
            else "fail"
        )
        return result._replace(
            failures=failures, status=severity if failures else "pass"
        )


Checks.GATE = Checks()
Checks.WARN = Checks(tolerated=("*",))
Checks.SKIP = Checks(enabled=False)


def save_report(
    reports: FolderStore, name: str, results: Sequence[CheckResult]
) -> DataFrame:
    """Overwrite the named report with the results, append them to ``HISTORY_TABLE``, and return the report.

    Raises:
        JobFailed: If any result has status ``fail``. The report is still saved.
    """
    results_df = create_small_dataframe(reports.spark, results, REPORT_SCHEMA).coalesce(
        1
    )
    history_df = results_df.withColumns(
        {"report": F.lit(name), "checked_at": F.current_timestamp()}
    )
    report, _ = run_concurrently(
        reports.spark,
        partial(reports.publish, name, results_df),
        partial(reports.append, HISTORY_TABLE, history_df),
    )
    if warnings := summarize_results(results, "warn"):
        log.warning("Checks found violations: %s", warnings)
    if failures := summarize_results(results, "fail"):
        raise JobFailed(f"The build stopped at: {failures}.", report)
    return report


def summarize_results(results: Sequence[CheckResult], status: str) -> str:
    """Format the checks with the given status and their violation counts. Return an empty string if none match."""
    return ", ".join(
        f"{result.label} ({result.failures})"
        for result in results
        if result.status == status
    )


def _skipped_results(models: Layer) -> list[CheckResult]:
    return [
        CheckResult(model.name, check.name, check.column)
        for model in models
        for check in model.checks
    ]
