"""Operators over the order of a whole table, without a single task that holds it.

A window without a partition key, or with a key that holds a third of the rows, runs in one task. The table
is therefore dealt into ranges of its order, which Spark cuts by row counts and not by keys, and stored once.
Each range is worked on alone; what it needs from the ranges before it comes from a table with one row per
range, which is small enough to broadcast whatever the size of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidemark.sources.sinks import write_mart

def earlier_ranges() -> WindowSpec:
    return Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)


def store_in_order(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` sorted by ``order`` over all rows and stored, with each row's ``_range`` and its place ``_row`` there, from 0.

    It is stored because ranges are cut from a sample: computed again, they might be cut elsewhere.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = write_mart(ranged.withColumn("_place", F.monotonically_increasing_id()), "rows_in_order")
    # That id holds the partition above 33 bits of row number.
    return stored.withColumns({"_range": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND(2**33 - 1)}).drop("_place")


def global_row_number(df: DataFrame, order: Sequence[str | Column], out: str = "row_id") -> DataFrame:
    """Gap-free numbers 1..n in ``order`` over the whole table: the row's place in its range plus all rows before it."""
    stored = store_in_order(df, order)
    before = stored.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier_ranges()), F.lit(0)).alias("_before"))
    return (stored.join(F.broadcast(before), "_range")
            .withColumn(out, F.col("_before") + F.col("_row") + 1).drop("_range", "_row", "_before"))


def previous_rows(stored: DataFrame, fields: Sequence[str], out: str) -> DataFrame:
    """``stored`` (from ``store_in_order``) with ``fields`` of the row before each as struct ``out``; NULL for the first row."""
    last = stored.groupBy("_range").agg(F.max_by(F.struct(*fields), "_row").alias("_last"))
    ends = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_end"))
    before = F.lag(F.struct(*fields)).over(Window.partitionBy("_range").orderBy("_row"))
    return (stored.join(F.broadcast(ends), "_range").withColumn(out, before)
            .withColumn(out, F.when(F.col("_row") == 0, F.col("_end")).otherwise(F.col(out))).drop("_range", "_row", "_end"))
