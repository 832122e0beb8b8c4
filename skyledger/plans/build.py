"""Build, validate and publish the two star schemas from data that is already loaded or landed."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import WEATHER, Feed
from skyledger.models import screening, star
from skyledger.models.documents import (
    LAKE_FEED,
    flatten_documents,
    to_lake_readings,
    lake_readings_query,
    unreadable_documents,
)
from skyledger.models.staging import by_entity, stage_readings, staging_query
from skyledger.plans.gate import Checks, Layer
from skyledger.plans.release import BuildResult, Release, Tables
from skyledger.plans.workspace import Workspace
from skyledger.scratch import materialize, materialized
from skyledger.sizing import bounded_tasks, estimate_task_count
from skyledger.sources.object_tree import list_files
from skyledger.sources.stores import CatalogStore, publish_all

log = logging.getLogger(__name__)

WAREHOUSE_REPORT = "warehouse_checks"
LAKE_REPORT = "lake_checks"
LAKE_STAGING = "stg_lake_observations"


def build_warehouse(workspace: Workspace, checks: Checks = Checks.GATE) -> BuildResult:
    """Build the wide star schema from the workspace's raw table and publish the staging view."""
    result = build_star(workspace, workspace.raw.read_existing(), checks=checks)
    publish_staging_view(workspace, workspace.raw.relation())
    return result


def publish_staging_view(workspace: Workspace, raw_relation: str) -> None:
    """Publish the cleaned readings as a view that re-reads the SQL relation ``raw_relation`` on every query."""
    workspace.warehouse.publish_view(star.STAGING, staging_query(raw_relation))


def build_star(
    workspace: Workspace,
    source: DataFrame,
    feed: Feed = WEATHER,
    checks: Checks = Checks.GATE,
) -> BuildResult:
    """Clean a feed and publish its two dimension tables and its fact table to the catalog.

    Raises:
        JobFailed: If a blocking check fails.
    """
    with bounded_tasks(source):
        return _WarehouseRelease(
            source, feed, workspace.warehouse, workspace.reports
        ).run(checks)


def build_with_quarantine(workspace: Workspace) -> BuildResult:
    """Quarantine raw rows that would fail a check, and build from the valid rows with blocking checks.

    Invalid rows are written to ``quarantine`` with their reasons. Valid rows are exposed as the ``accepted`` view.
    """
    warehouse = workspace.warehouse
    raw = workspace.raw.read_existing()
    quarantine = warehouse.publish("quarantine", screening.get_quarantined_rows(raw))
    accepted = raw.filter(screening.valid_row_condition())
    result = build_star(workspace, accepted, checks=Checks.GATE)
    warehouse.publish_view(
        "accepted",
        f"SELECT * FROM {workspace.raw.relation()} WHERE {screening.valid_row_condition()}",
    )
    publish_staging_view(workspace, warehouse.qualified("accepted"))
    views = {name: warehouse.read(name) for name in ("accepted", star.STAGING)}
    return BuildResult(
        {"quarantine": quarantine, **views, **result.tables}, result.report
    )


def build_lake(
    workspace: Workspace,
    documents: DataFrame | None = None,
    checks: Checks = Checks.GATE,
) -> BuildResult:
    """Build the long-format star schema under ``gold/`` from the workspace's lake or the given documents.

    The JSON is parsed once and materialized in the scratch directory for all tables and checks to reuse.

    Raises:
        JobFailed: If a blocking check fails.
    """
    documents = workspace.lake.read_existing() if documents is None else documents
    with materialized(flatten_documents(documents)) as flattened:
        _report_unreadable(workspace, flattened)
        return _LakeRelease(
            to_lake_readings(flattened), LAKE_FEED, workspace.gold, workspace.reports
        ).run(checks)


def publish_lake_view(workspace: Workspace) -> None:
    """Publish the lake's typed readings as a view that parses the lake's current files on every query."""
    workspace.warehouse.publish_view(
        LAKE_STAGING, lake_readings_query(workspace.lake.relation())
    )


def stage_lake(workspace: Workspace) -> DataFrame:
    """Report documents that cannot be fully parsed, then publish and return the lake's staging view."""
    _report_unreadable(workspace, flatten_documents(workspace.lake.read_existing()))
    publish_lake_view(workspace)
    return workspace.warehouse.read(LAKE_STAGING)


def list_gold_files(workspace: Workspace) -> DataFrame:
    """Return the key and size of every file under ``gold/``, including empty and hidden files."""
    gold_files = list_files(workspace.spark, workspace.gold.path)
    listing = materialize(
        gold_files.select(F.concat(F.lit("gold/"), "path").alias("key"), "size_bytes")
    )
    if listing.isEmpty():
        log.warning("There are no files under gold/ in %s", workspace.root)
    return listing


def _report_unreadable(workspace: Workspace, flattened: DataFrame) -> None:
    """Report documents that could not be fully parsed, so they are not mistaken for empty responses."""
    _, counts = workspace.reports.publish_with_totals(
        "unreadable_documents",
        unreadable_documents(flattened),
        malformed=F.count_if("is_malformed"),
        partly=F.count_if(~F.col("is_malformed")),
    )
    if any(counts.values()):
        log.warning(
            "%(malformed)d documents are malformed and %(partly)d have unreadable fields",
            counts,
        )


@dataclass(frozen=True)
class _WarehouseRelease(Release):
    """Warehouse build that shuffles a large source once, by entity, for both the staging checks and the fact table.

    This co-locates an entity's rows in one fact file. Otherwise its key would be stored in every file,
    and shuffled from each one for the dimension and again for the checks. The amount of data each
    task sorts is independent of the source's row groups and the session's partition sizes.
    """

    store: CatalogStore
    gathered: DataFrame | None = None
    report_name = WAREHOUSE_REPORT

    @contextmanager
    def prepared(self, checks: Checks) -> Iterator[Release]:
        spark, feed = self.store.spark, self.feed
        num_tasks = min(
            estimate_task_count(self.source),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        if num_tasks <= spark.sparkContext.defaultParallelism:
            yield self
            return
        df = by_entity(self.source, num_tasks, feed)
        # With checks disabled, only the fact table reads these rows, so there is no need to persist them.
        with (
            self.store.bucketed(df, num_tasks, feed.entity, feed.grain)
            if checks.enabled
            else nullcontext(df)
        ) as clustered:
            yield replace(self, gathered=clustered)

    def upstream(self) -> list[Layer]:
        return star.upstream_layers(
            self.source, self.feed, stage_readings(*self._readings())
        )

    def tables(self) -> Tables:
        return self._tables_of(star.fact_rows(*self._readings()))

    @contextmanager
    def draft(self) -> Iterator[Tables]:
        with materialized(star.fact_rows(*self._readings())) as fact_rows:
            yield self._tables_of(fact_rows)

    def publish_unchecked(self) -> Tables:
        # Publish the fact table first, so each dimension only has to read one of its columns.
        fact = self.store.publish(star.FACT, star.fact(*self._readings()))
        return publish_all(
            self.store, star.dimensions(fact, self.feed, padded_names=True)
        ) | {star.FACT: fact}

    def _readings(self) -> tuple[DataFrame, Feed]:
        if self.gathered is None:
            return self.source, self.feed
        return self.gathered, replace(self.feed, day_source=None)

    def _tables_of(self, df: DataFrame) -> Tables:
        return star.dimensions(df, self.feed, padded_names=True) | {
            star.FACT: star.with_surrogate_keys(df, self.feed)
        }


class _LakeRelease(Release):
    """Lake build whose source is already the staging layer."""

    report_name = LAKE_REPORT

    def upstream(self) -> list[Layer]:
        return [star.staging_layer(self.source, self.feed)]

    def tables(self) -> Tables:
        return star.dimensions(self.source, self.feed, padded_names=False) | {
            star.FACT: star.build_lake_fact(self.source)
        }
