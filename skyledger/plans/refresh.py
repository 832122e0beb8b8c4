"""Incrementally refresh a star schema after loads that overwrite slices.

Such a load can retract a reading or make an older version current again, so merging its new rows
is not enough. Instead, the affected station days are marked as stale, and only those are validated,
recomputed from their full history and written. Finding that history takes one scan of the raw
table, plus a shuffle of the stale dates' rows if there are too many stale keys to broadcast.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import STATION_DAY_KEYS, WEATHER
from skyledger.models import star
from skyledger.models.staging import has_readings, stage_days
from skyledger.operators.frames import (
    distinct_dates,
    isin_null_safe,
    create_small_dataframe,
    union_all,
)
from skyledger.operators.joins import anti_join, semi_join
from skyledger.plans.gate import Checks, save_report
from skyledger.plans.merge import IncrementalFact
from skyledger.plans.release import BuildResult
from skyledger.scratch import materialized
from skyledger.sizing import bounded_tasks
from skyledger.sources.stores import FolderStore, publish_all

REFRESH_REPORT = "refresh_checks"

_STALE_TABLE = "stale_days"
_STALE_SCHEMA = "station_id string, observation_date date"


@dataclass(frozen=True)
class StaleDays:
    """Tracks the station days whose fact rows may be out of sync with the raw table, until a refresh succeeds."""

    fact: IncrementalFact

    def mark(self, raw: DataFrame) -> None:
        """Mark the station days in the given raw rows as stale. Call this both before and after replacing a slice."""
        self._progress.publish(
            _STALE_TABLE, self.read().union(raw.select(*STATION_DAY_KEYS)).distinct()
        )

    def read(self) -> DataFrame:
        return self._progress.read_or_empty(_STALE_TABLE, _STALE_SCHEMA)

    def refresh(self, checks: Checks = Checks.GATE) -> BuildResult:
        """Validate the stale days in every layer and the dimensions in full, then publish both.

        If the fact table has not been built yet, all days are treated as stale.

        Raises:
            JobFailed: If a blocking check fails. Nothing is published and the days stay marked as stale.
        """
        workspace = self.fact.workspace
        stale_keys = self.read()
        is_built = self.fact.is_built()
        with bounded_tasks(workspace.raw.read()), ExitStack() as stack:

            def materialize_scoped(df: DataFrame) -> DataFrame:
                return stack.enter_context(materialized(df))

            history, unchanged_keys = workspace.raw.read_existing(), []
            if is_built:
                is_stale_date = isin_null_safe(
                    "observation_date", distinct_dates(stale_keys, "observation_date")
                )
                history = materialize_scoped(
                    semi_join(history.filter(is_stale_date), stale_keys)
                )
                published = self.fact.read().select(*STATION_DAY_KEYS)
                unchanged_keys = [
                    published.filter(~is_stale_date),
                    anti_join(published.filter(is_stale_date), stale_keys),
                ]
            station_days = materialize_scoped(
                _recompute_stale_days(stale_keys, history)
                if is_built
                else stage_days(history)
            )
            refreshed = star.with_surrogate_keys(station_days.filter(has_readings()))
            date_bounds = materialize_scoped(
                _first_and_last_days(
                    union_all([refreshed.select(*STATION_DAY_KEYS), *unchanged_keys])
                )
            )
            dimensions = star.dimensions(date_bounds, WEATHER, padded_names=True)

            report = None
            if checks.enabled:
                tables = dimensions | {star.FACT: refreshed}
                layers = star.upstream_layers(history, WEATHER) + star.star_layers(
                    tables, WEATHER
                )
                results = (
                    checks.run_in_order(layers)
                    if checks.can_fail
                    else checks.run_at_once(layers)
                )
                report = save_report(workspace.reports, REFRESH_REPORT, results)
            dimensions = publish_all(workspace.warehouse, dimensions)
            write_fact = self.fact.apply if is_built else self.fact.replace
            write_fact(station_days)

        self.fact.publish_view()
        self._progress.publish(
            _STALE_TABLE, create_small_dataframe(workspace.spark, [], _STALE_SCHEMA)
        )
        return BuildResult(dimensions | {star.FACT: self.fact.read()}, report)

    @property
    def _progress(self) -> FolderStore:
        return FolderStore(
            self.fact.workspace.spark, self.fact.workspace.progress_path(self.fact.name)
        )


def _first_and_last_days(station_days: DataFrame) -> DataFrame:
    """Return each station's first and last observation dates, which is all the dimensions need."""
    date_bounds = F.array(F.min("observation_date"), F.max("observation_date"))
    return station_days.groupBy("station_id").agg(
        F.explode(date_bounds).alias("observation_date")
    )


def _recompute_stale_days(stale_keys: DataFrame, history: DataFrame) -> DataFrame:
    """Return a ``stage_days`` row for every stale station day, including those with no remaining raw rows."""
    recomputed = stage_days(history)
    deleted_keys = anti_join(stale_keys, recomputed.select(*STATION_DAY_KEYS))
    return union_all(
        [recomputed, deleted_keys.withColumn("has_other_readings", F.lit(False))]
    )
