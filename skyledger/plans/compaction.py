"""Compact many small documents into a few files and verify that their contents are unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.feed import SLICE_KEYS
from skyledger.operators.frames import count_differences
from skyledger.plans.errors import JobFailed
from skyledger.plans.workspace import Workspace
from skyledger.sources import files
from skyledger.sources.partitioned import PartitionedTable

_CURRENT_COPY_MARKER = "compacted_copy"
_FOLDERS = ("compacted/first", "compacted/second")


def compact_documents(workspace: Workspace, documents: DataFrame) -> PartitionedTable:
    """Write a copy of the documents compacted by date, verify it, and mark it as the current copy.

    Writes alternate between two folders, so readers of the current copy are unaffected and copies do not accumulate.

    Raises:
        JobFailed: If the copy differs from the source documents. The previous copy stays current.
    """
    folder = next(
        name
        for name in _FOLDERS
        if workspace.document_table(name) != get_current_copy(workspace)
    )
    target = workspace.document_table(folder)
    target.overwrite(documents)
    differences = count_differences(
        compute_fingerprints(documents),
        compute_fingerprints(target.read()),
        ("in_source", "in_copy"),
    )
    if not differences.isEmpty():
        raise JobFailed(
            f"The copy in {target.path} differs from its source.", differences
        )
    files.write_marker(
        workspace.spark, workspace.progress_path(_CURRENT_COPY_MARKER), folder
    )
    return target


def get_current_copy(workspace: Workspace) -> PartitionedTable | None:
    """Return the latest compacted copy that passed verification, or None if there is none."""
    folder = files.read_marker(
        workspace.spark, workspace.progress_path(_CURRENT_COPY_MARKER)
    )
    return workspace.document_table(folder) if folder else None


def compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Return each document's key, size and hash, so documents can be compared without shuffling their bodies."""
    size_bytes = F.octet_length("body").cast("long").alias("size_bytes")
    return documents.select(
        "object_key", *SLICE_KEYS, size_bytes, F.md5("body").alias("body_md5")
    )
