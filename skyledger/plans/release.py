"""Validate a star schema and publish it to a store."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame

from skyledger.concurrency import run_concurrently
from skyledger.feed import Feed
from skyledger.models import star
from skyledger.plans.gate import (
    Checks,
    Layer,
    CheckResult,
    summarize_results,
    save_report,
)
from skyledger.sources.stores import FolderStore, Store, publish_all

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class BuildResult:
    """The published tables, keyed by name, and the saved report with one row per check, if checks ran."""

    tables: Tables
    report: DataFrame | None = None

    @property
    def fact(self) -> DataFrame:
        return self.tables[star.FACT]


@dataclass(frozen=True)
class Release(ABC):
    """A single star schema build from ``source``. Tables are written to ``store`` and the report to ``reports``."""

    source: DataFrame
    feed: Feed
    store: Store
    reports: FolderStore
    report_name: ClassVar[str]

    @abstractmethod
    def upstream(self) -> list[Layer]:
        """Return the layers upstream of the dimensions."""

    @abstractmethod
    def tables(self) -> Tables:
        """Return the dimension and fact tables as lazy DataFrames."""

    @contextmanager
    def prepared(self, checks: Checks) -> Iterator["Release"]:
        """Yield this release after precomputing the work shared by its tables and every layer except the first."""
        yield self

    @contextmanager
    def draft(self) -> Iterator[Tables]:
        """Yield ``tables`` in a form that is cheap to evaluate repeatedly."""
        yield self.tables()

    def publish_unchecked(self) -> Tables:
        return publish_all(self.store, self.tables())

    def run(self, checks: Checks) -> BuildResult:
        """Validate and publish according to the ``checks`` policy.

        Raises:
            JobFailed: If a blocking check fails. Only the report is published in that case.
        """
        first_layer_results = (
            checks.run_in_order(self.upstream()[:1]) if checks.can_fail else []
        )
        with (
            nullcontext(self)
            if summarize_results(first_layer_results, "fail")
            else self.prepared(checks)
        ) as release:
            return (
                release._check_then_publish(checks, first_layer_results)
                if checks.can_fail
                else release._publish_anyway(checks)
            )

    def _publish_anyway(self, checks: Checks) -> BuildResult:
        if not checks.enabled:
            return BuildResult(self.publish_unchecked())
        check_upstream = partial(checks.run_at_once, self.upstream())
        tables, results = run_concurrently(
            self.source.sparkSession, self.publish_unchecked, check_upstream
        )
        results += checks.run_at_once(star.star_layers(tables, self.feed))
        return BuildResult(tables, save_report(self.reports, self.report_name, results))

    def _check_then_publish(
        self, checks: Checks, first_layer_results: list[CheckResult]
    ) -> BuildResult:
        results = checks.run_in_order(self.upstream()[1:], first_layer_results)
        # After a failure, the tables are never computed. They are only used to list the skipped checks.
        with (
            nullcontext(self.tables())
            if summarize_results(results, "fail")
            else self.draft()
        ) as tables:
            results = checks.run_in_order(star.star_layers(tables, self.feed), results)
            report = save_report(self.reports, self.report_name, results)
            # Publish dimensions first, so a new station can be looked up as soon as the fact table references it.
            fact = {star.FACT: tables.pop(star.FACT)}
            return BuildResult(
                publish_all(self.store, tables) | publish_all(self.store, fact), report
            )
