"""Distribute the package to executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from skyledger.scratch import scratch_folder
from skyledger.sources.files import write_bytes

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since ``spark-submit`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'package')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)
