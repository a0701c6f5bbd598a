"""Session settings and the shared work folder.

All times in the data are UTC, so every job pins the session time zone to UTC before it derives a
date or an hour. Jobs that must materialise an intermediate table (to cut lineage, or because the
table is an output) write it under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on, no web UI)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: dates, hours and day names are UTC in every table."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. Only a local-mode session (tests, a laptop) may fall back to a
    fresh temporary folder; on a cluster a machine-local folder would be lost with its executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        path = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


_made: list[str] = []


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder; never reused."""
    path = f"{shared_dir(spark)}/tidemark/{name}/{uuid.uuid4().hex}"
    _made.append(path)
    return path


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the run folders made inside the block at its end, when its result is stored elsewhere."""
    first = len(_made)
    yield
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    for path in _made[first:]:
        folder = hadoop.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del _made[first:]
