"""Readies Spark's Python workers for this package."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

# Text a worker holds at once; Spark's own limit of 64 MB takes several times that in each worker and executor.
BATCH_BYTES = 4 << 20

_shipped: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Send the package to the executors once per application and limit the session's batches to ``BATCH_BYTES``."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)
