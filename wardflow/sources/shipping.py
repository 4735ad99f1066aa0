"""Distribute this library so that the Python workers on every executor can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wardflow.sources.folders import StoragePath, ScratchDir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "wardflow-sources.zip"
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source files and ship them to the executors, once per application.

    This is a no-op if the library already runs from an archive, as it does with ``--py-files``.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = StoragePath(spark, f"{ScratchDir(spark).folder}/{_ARCHIVE_NAME}")
        archive_path.publish(zip_buffer.getvalue())
        sc.addPyFile(str(archive_path))
