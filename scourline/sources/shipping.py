"""Distribute this package to the Python workers of clusters where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import scourline
from scourline.sources import paths
from scourline.sources.scratch import new_scratch_path

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and send it to the executors via the checkpoint directory, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(scourline.__file__).parent
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for file in sorted(package_dir.rglob("*.py")):
                archive.write(file, file.relative_to(package_dir.parent))
        archive_path = paths.qualify_path(
            spark, f"{new_scratch_path(spark, 'code')}.zip"
        )
        paths.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)
