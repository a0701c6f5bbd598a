"""Stored tables.

A mart is written as parquet to a folder and read back, so the returned DataFrame is the written table (its
lineage starts at the files) and a lost executor never forces the whole plan to be recomputed.

A table that replaces an earlier one is written beside it and takes its place only when it is complete, so a
failed write leaves the earlier table as it was. That table is moved aside, not deleted.

Keyed tables are split into parts by a hash of the key. An upsert writes only the parts that hold a key of its
batch, to a new ``v=N`` folder; the other parts stay where they were written last. A version counts once Spark's
commit has put its ``_SUCCESS`` marker there. Old versions are left for whoever looks after the folder to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir

PARTS = 32  # of a keyed table; tables stored with another number can't be read
WHOLE_EVERY = 20  # every so many versions hold all parts, so that a reader looks at no more than these


def _compact_write(df: DataFrame, partition_by: Sequence[str]):
    """A writer that puts a small partition into one file and splits only large ones."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by) if partition_by else df.write


def write_mart(df: DataFrame, name: str, partition_by: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """Store ``df`` (partitioned by ``partition_by``) at ``path`` and return the table read back.

    Without a ``path`` it goes to a fresh folder of this run. A table that is at ``path`` already moves to
    ``_replaced`` beside it once the new one is complete.
    """
    spark = df.sparkSession
    target = path or run_dir(spark, name)
    if path is None:
        _compact_write(df, partition_by).parquet(target)
    else:
        parent, _, table = path.rstrip("/").rpartition("/")
        run = uuid.uuid4().hex
        written = f"{parent}/_incoming/{table}-{run}"
        _compact_write(df, partition_by).parquet(written)
        _move(spark, path, f"{parent}/_replaced/{table}-{run}")
        _move(spark, written, path)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; nothing happens if there is none."""
    fs, folder, new = _file_system(spark, source)
    if fs.exists(folder):
        fs.mkdirs(new(target).getParent())
        if not fs.rename(folder, new(target)):
            raise OSError(f"can't move {source} to {target}")


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder, hadoop.Path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing the folder."""
    fs, _, new = _file_system(spark, path)
    return fs.exists(new(f"{path}/_SUCCESS"))


def _numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N of the folders ``name=N`` under ``path``."""
    fs, folder, _ = _file_system(spark, path)
    if not fs.exists(folder):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory()]
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}=") and n[len(name) + 1:].isdigit())


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of the table kept at ``path``."""
    return [v for v in _numbered_folders(spark, path, "v") if is_complete(spark, f"{path}/v={v}")]


def part_of(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")


def read_keyed(spark: SparkSession, path: str, schema, parts: set[int] | None = None) -> DataFrame | None:
    """The current rows of the keyed table at ``path`` (only those of ``parts``), or None when nothing is stored yet."""
    vs = _versions(spark, path)
    if not vs:
        return None
    since = vs[-1] - vs[-1] % WHOLE_EVERY
    current = {part: f"{path}/v={v}/part={part}" for v in vs if v >= since for part in _numbered_folders(spark, f"{path}/v={v}", "part")}
    folders = [folder for part, folder in current.items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_keyed(batch: DataFrame, path: str, keys: Sequence[str], merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
    """Replace the parts of the keyed table at ``path`` that hold keys of ``batch`` by ``merge`` of their rows and the batch.

    ``merge`` takes the stored rows (None at first) and the batch, and may neither drop nor change keys.
    """
    spark = batch.sparkSession
    n = max(_versions(spark, path), default=-1) + 1
    parts = None if n % WHOLE_EVERY == 0 else {r[0] for r in batch.select(part_of(keys)).distinct().collect()}
    merged = merge(read_keyed(spark, path, batch.schema, parts), batch).withColumn("part", part_of(keys))
    _compact_write(merged, ["part"]).mode("overwrite").parquet(f"{path}/v={n}")


def upsert_keyed(batch: DataFrame, path: str, keys: Sequence[str], order: str = "line_id") -> DataFrame:
    """Upsert ``batch`` into the keyed table at ``path`` and return the whole table.

    Per key the row with the greatest ``order`` wins, whole. The merge is ``max`` per key, so it is
    commutative and idempotent: loading the same rows again, or in another order, gives the same table.
    """
    from tidemark.sources.tap import latest_per_key

    merge_keyed(batch, path, keys, lambda stored, new: latest_per_key(new if stored is None else stored.unionByName(new), list(keys), order))
    return read_keyed(batch.sparkSession, path, batch.schema).select(*batch.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` over the partitions that it has rows for; all others stay untouched."""
    _compact_write(df, partition_by).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
