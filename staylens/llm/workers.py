"""Making this package importable in the Python workers of the executors."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

ARCHIVE = "staylens-workers"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application.

    Operators that run Python functions on executors call this first, so a job
    needs no ``--py-files`` of its own.
    """
    context = spark.sparkContext
    if not any(f.endswith(f"/{ARCHIVE}.zip") for f in context.listFiles):
        package = Path(__file__).resolve().parents[1]
        base = Path(tempfile.mkdtemp(prefix="staylens-")) / ARCHIVE
        context.addPyFile(shutil.make_archive(str(base), "zip", package.parent, package.name))
