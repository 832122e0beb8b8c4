"""Load landed documents into the warehouse's raw table.

A slice is the set of rows for one station and ingestion date. A well-formed document overwrites
its slice, so loads are idempotent and a document with no records empties the slice. A missing or
malformed document is an error and leaves its slice unchanged.
"""

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import SLICE_KEYS
from skyledger.functions.aggregates import total
from skyledger.models.documents import to_raw_rows, filter_well_formed, parse_documents
from skyledger.models.screening import find_rejected_fields, cast_valid_rows
from skyledger.plans.errors import JobFailed
from skyledger.plans.workspace import Workspace
from skyledger.scratch import cached, materialize
from skyledger.sources import files
from skyledger.sources.partitioned import Days, PartitionedTable
from skyledger.sources.service import FetchPlan

log = logging.getLogger(__name__)

_LOAD_WATERMARK = "loaded_up_to"


@dataclass(frozen=True)
class Load:
    """The result of a load. ``report`` is the saved report with per-slice details."""

    report: DataFrame
    rows_loaded: int
    missing: int
    malformed: int

    def raise_for_failures(self) -> None:
        if self.missing or self.malformed:
            raise JobFailed(
                f"{self.missing} documents are missing, {self.malformed} malformed.",
                self.report,
            )


def load_date(workspace: Workspace, stations: DataFrame, ingestion_date: date) -> Load:
    """Load the configured stations' documents for one ingestion date."""
    expected = stations.select(
        "station_id", F.lit(ingestion_date).alias("ingestion_date")
    ).distinct()
    with cached(
        _parse_with_status(
            expected.join(workspace.lake.read([ingestion_date]), SLICE_KEYS, "left")
        )
    ) as parsed:
        return _replace_slices(workspace, parsed, [ingestion_date])


def load_fetched(workspace: Workspace, plan: FetchPlan) -> Load:
    """Load every document landed by the plan's runs, including lookback days."""
    landed = workspace.fetch_log.read(plan.run_dates).filter(
        F.col("outcome") == "landed"
    )
    slices = landed.select("station_id", F.col("target_date").alias("ingestion_date"))
    with cached(
        _parse_with_status(
            workspace.lake.read(plan.target_dates).join(slices, SLICE_KEYS, "left_semi")
        )
    ) as parsed:
        return _replace_slices(workspace, parsed, plan.target_dates)


def load_changed(workspace: Workspace) -> Load:
    """Load the documents modified since this job last succeeded, regardless of ingestion date.

    The report has one row per replaced slice, with row counts from the raw table before and after the load.
    """
    documents, max_modified = find_changed_documents(workspace)
    with cached(_parse_with_status(documents)) as parsed:
        slices = filter_well_formed(parsed).select(*SLICE_KEYS)
        dates = workspace.raw.dates_of(slices)
        by_slice = workspace.raw.read(dates).groupBy(*SLICE_KEYS)
        before = materialize(
            slices.join(
                by_slice.agg(F.count("*").alias("rows_before")), SLICE_KEYS, "left"
            )
        )
        load = _replace_slices(workspace, parsed, dates)

    by_slice = workspace.raw.read(dates).groupBy(*SLICE_KEYS)
    after = by_slice.agg(
        F.count("*").alias("rows_after"), total("value").alias("value_sum")
    )
    changes = before.join(after, SLICE_KEYS, "left").fillna(
        0, ["rows_before", "rows_after"]
    )
    report = workspace.reports.publish("changed_slices", changes)
    if max_modified:
        set_load_watermark(workspace, max_modified)
    return replace(load, report=report)


def find_changed_documents(workspace: Workspace) -> tuple[DataFrame, datetime | None]:
    """Return the documents that ``load_changed`` has not loaded yet, and their latest modification time.

    The affected dates are found first by scanning two narrow columns, so bodies in other partitions are never read.
    """
    watermark = _read_load_watermark(workspace)
    is_changed = (
        F.col("last_modified") > F.lit(watermark.isoformat()).cast("timestamp_ntz")
        if watermark
        else F.lit(True)
    )
    by_date = workspace.lake.read().filter(is_changed).groupBy("ingestion_date")
    max_modified_by_date = dict(by_date.agg(F.max("last_modified")).collect())
    return workspace.lake.read(max_modified_by_date).filter(is_changed), max(
        max_modified_by_date.values(), default=None
    )


def rewind_load_watermark(workspace: Workspace, last_modified: datetime) -> None:
    """Rewind the watermark if needed, so ``load_changed`` picks up documents modified at or after this UTC time."""
    if (watermark := _read_load_watermark(workspace)) and watermark >= last_modified:
        set_load_watermark(workspace, last_modified - timedelta(microseconds=1))


def set_load_watermark(workspace: Workspace, last_modified: datetime) -> None:
    """Set the watermark, so ``load_changed`` treats documents modified up to this UTC time as loaded."""
    files.write_marker(
        workspace.spark,
        workspace.progress_path(_LOAD_WATERMARK),
        last_modified.isoformat(),
    )


def reload_from_lake(
    workspace: Workspace, lake_copy: PartitionedTable | None = None
) -> Load:
    """Rebuild the entire raw table from the landed documents or a copy of them, leaving the documents unchanged."""
    with cached(
        _parse_with_status((lake_copy or workspace.lake).read_existing())
    ) as parsed:
        load = _report_load(workspace, parsed)
        workspace.raw.overwrite(to_raw_rows(parsed))
    return load


def reload_from_extract(workspace: Workspace, extract: DataFrame) -> DataFrame:
    """Overwrite the entire raw table from an all-string extract, dropping rows that cannot be cast.

    Returns the saved report of rejected fields.
    """
    rejects = find_rejected_fields(extract)
    report, counts = workspace.reports.publish_with_totals(
        "reload_rejects", rejects, fields=F.count("*")
    )
    if counts["fields"]:
        log.warning(
            "Leaving out the lines of %d fields that cannot be cast", counts["fields"]
        )
    workspace.raw.overwrite(cast_valid_rows(extract))
    return report


def _read_load_watermark(workspace: Workspace) -> datetime | None:
    watermark = files.read_marker(
        workspace.spark, workspace.progress_path(_LOAD_WATERMARK)
    )
    return datetime.fromisoformat(watermark) if watermark else None


def _parse_with_status(documents: DataFrame) -> DataFrame:
    status = F.when(F.col("body").isNull(), "missing").when(
        F.col("records").isNull(), "malformed"
    )
    return parse_documents(documents).select(
        *SLICE_KEYS, status.otherwise("loaded").alias("status"), "records"
    )


def _replace_slices(workspace: Workspace, parsed: DataFrame, dates: Days) -> Load:
    workspace.raw.replace(
        filter_well_formed(parsed).select(*SLICE_KEYS), to_raw_rows(parsed), dates
    )
    workspace.raw.create_if_absent()
    return _report_load(workspace, parsed)


def _report_load(workspace: Workspace, parsed: DataFrame) -> Load:
    report, counts = workspace.reports.publish_with_totals(
        "load",
        parsed.select(
            *SLICE_KEYS, "status", F.array_size("records").alias("row_count")
        ),
        rows_loaded=F.sum("row_count"),
        missing=F.count_if(F.col("status") == "missing"),
        malformed=F.count_if(F.col("status") == "malformed"),
    )
    level = logging.ERROR if counts["missing"] or counts["malformed"] else logging.INFO
    log.log(
        level,
        "Load of %(rows_loaded)d rows: %(missing)d documents missing, %(malformed)d malformed",
        counts,
    )
    return Load(report, **counts)
