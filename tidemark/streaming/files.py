"""Landed table files as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import use_utc
from tidemark.sources.tables import normalize_times, schema_of


def _folder_and_pattern(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A stream reads a folder; a single landed file is read as its folder filtered to its name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return source, None


def stream_table(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of raw table ``table`` under ``source``, in arrival order."""
    use_utc(spark)
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, pattern = _folder_and_pattern(spark, source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return normalize_times(reader.parquet(folder))
