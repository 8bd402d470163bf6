"""Distribute the package to executors for operators that run Python code in their tasks."""

import functools
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tritally.storage.folders import Location
from tritally.storage.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_app_ids: set[str] = set()


@functools.cache
def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(path.relative_to(_PACKAGE_DIR.parent)), path.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in the application's Python workers.

    This is a no-op if the package was loaded from an archive, since that means it was already
    distributed with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    archive_location = Location(
        spark, f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    )
    archive_location.write_bytes(_build_package_archive())
    sc.addPyFile(archive_location.uri)
    _shipped_app_ids.add(sc.applicationId)
