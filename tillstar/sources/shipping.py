"""Distribute this library's code to the executors."""

from __future__ import annotations

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillstar.sources.files import Location, TemporaryFolder
from tillstar.sources.scratch import get_checkpoint_dir

_applications_with_library: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, including those added later."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).resolve().parents[1]
    # If the library was imported from an archive, --py-files has already distributed it.
    if app_id in _applications_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    target = (
        TemporaryFolder(Location(spark, get_checkpoint_dir(spark)), "tillstar-code")
        / f"{uuid.uuid4().hex}.zip"
    )
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.full_uri)
    _applications_with_library.add(app_id)
