"""Import an existing lake that stores one JSON file per station and date."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import SLICE_KEYS
from skyledger.models.documents import parse_documents
from skyledger.plans.errors import JobFailed
from skyledger.plans.load import rewind_load_watermark
from skyledger.plans.workspace import Workspace
from skyledger.scratch import materialized
from skyledger.sources.object_tree import read_object_tree

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportResult:
    """Result of an import. The persisted ``report`` has one row per file."""

    report: DataFrame
    imported: int
    skipped: int
    malformed: int

    def raise_for_failures(self) -> None:
        if self.skipped or self.malformed:
            raise JobFailed(
                f"{self.skipped} files were skipped, {self.malformed} are malformed.",
                self.report,
            )


def import_object_tree(
    workspace: Workspace, root: str, inventory: DataFrame | None = None
) -> ImportResult:
    """Upsert files whose path is a valid object key into the lake, and skip the rest.

    File contents and modification times are preserved. The import is idempotent and never modifies
    the source files. The report describes imported files as stored in the lake; ``record_count`` is
    null for malformed and skipped files.
    """
    with materialized(
        read_object_tree(workspace.spark, root, inventory)
    ) as source_files:
        is_document = F.col("ingestion_date").isNotNull()
        documents = source_files.filter(is_document).withColumnRenamed(
            "path", "object_key"
        )
        min_modified_by_date = dict(
            documents.groupBy("ingestion_date").agg(F.min("last_modified")).collect()
        )
        if min_modified_by_date:
            rewind_load_watermark(workspace, min(min_modified_by_date.values()))
        workspace.lake.upsert(documents, SLICE_KEYS, min_modified_by_date)

        landed = workspace.lake.read(min_modified_by_date).join(
            documents.select(*SLICE_KEYS), SLICE_KEYS, "left_semi"
        )
        # Repartition to avoid skew: compacted documents are so small that one task would parse all the largest dates.
        parsed = parse_documents(
            landed.repartition(
                workspace.spark.sparkContext.defaultParallelism, *SLICE_KEYS
            )
        )
        imported = parsed.withColumns(
            {"path": F.col("object_key"), "record_count": F.array_size("records")}
        )
        skipped = source_files.filter(~is_document).withColumn(
            "record_count", F.lit(None)
        )
        report, counts = workspace.reports.publish_with_totals(
            "import",
            _to_report_rows(imported, "imported").union(
                _to_report_rows(skipped, "skipped")
            ),
            imported=F.count_if(is_document),
            skipped=F.count_if(~is_document),
            malformed=F.count_if(is_document & F.col("record_count").isNull()),
        )
    level = (
        logging.WARNING if counts["skipped"] or counts["malformed"] else logging.INFO
    )
    log.log(
        level,
        "Imported %(imported)d documents, %(malformed)d malformed, and skipped %(skipped)d files",
        counts,
    )
    return ImportResult(report, **counts)


def _to_report_rows(files: DataFrame, status: str) -> DataFrame:
    fractional_seconds = F.make_dt_interval(
        secs=F.extract(F.lit("second"), "last_modified") % 1
    )
    return files.select(
        "path",
        F.lit(status).alias("status"),
        *SLICE_KEYS,
        (F.col("last_modified") - fractional_seconds).alias("last_modified"),
        F.octet_length("body").cast("long").alias("size_bytes"),
        F.md5("body").alias("body_md5"),
        F.col("record_count").cast("long"),
    )
