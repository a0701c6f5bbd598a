"""Temporal joins: interval, band (nearest) and as-of.

All are equi-joins on an entity key with a time condition. A hot key (one customer or profile holding
a large share of rows) must not turn into one task that compares all of its rows pairwise, so the
pair-producing joins add a time bucket to the equi-key: the right side is keyed by the bucket of its
time, and each left row is repeated once for every bucket its window touches (two or three). Every
candidate pair then meets in exactly one (key, bucket) task, and a task holds one key's rows of one
window's width. The as-of join builds no pairs at all: both sides are sorted together and the last right
row is carried forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import earlier_ranges, global_row_number, store_in_order


def seconds_between(a: Column, b: Column) -> Column:
    """Signed fractional seconds ``b - a`` of two timestamps."""
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000.0)


def _bucket(ts: Column, width_s: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_s * 1_000_000)).cast("bigint")


def window_pairs(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], lts: str, rts: str,
                 before_s: float, after_s: float) -> DataFrame:
    """Pairs of the same key with ``left.lts - before_s <= right.rts <= left.lts + after_s``.

    Keys and times are given as column names of ``left`` and ``right``; the result carries the left
    columns, then the right columns, so the two sides must not share column names. Inner: a left
    row without a partner is absent (left-join the pairs back on a left id to keep it). The exact bound (strict or inclusive) is left to the caller's filter on the
    returned pairs; this join returns every pair within the closed window.
    """
    width = max(int(before_s + after_s), 1)
    lo = F.col(lts) - F.make_dt_interval(secs=F.lit(before_s))
    hi = F.col(lts) + F.make_dt_interval(secs=F.lit(after_s))
    lb = left.withColumn("_wb", F.explode(F.sequence(_bucket(lo, width), _bucket(hi, width))))
    rb = right.withColumn("_wb", _bucket(F.col(rts), width))
    cond = [lb[a] == rb[b] for a, b in on]
    cond += [lb["_wb"] == rb["_wb"], rb[rts] >= lb[lts] - F.make_dt_interval(secs=F.lit(before_s)),
             rb[rts] <= lb[lts] + F.make_dt_interval(secs=F.lit(after_s))]
    return lb.join(rb, cond, "inner").drop(lb["_wb"]).drop(rb["_wb"])


def interval_pairs(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], start: str, ts: str,
                   length_s: int) -> DataFrame:
    """Inner pairs with ``right.ts`` in ``[left.start, left.start + length_s)``."""
    pairs = window_pairs(left, right, on, start, ts, 0, length_s)
    return pairs.filter(F.col(ts) < F.col(start) + F.make_dt_interval(secs=F.lit(length_s)))


def nearest_pairs(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], lts: str, rts: str,
                  left_id: str, order_tail: Sequence[str], radius_s: float, strict: bool = True,
                  gap: str = "gap_seconds") -> DataFrame:
    """Per left row, the right row of the same key closest in time within ``radius_s``.

    Inner: left rows without a candidate are absent. Ties go to the least ``order_tail`` columns. The
    choice is a partial aggregation (``min`` of a struct), so a left row with many candidates is
    reduced map-side.
    """
    pairs = window_pairs(left, right, on, lts, rts, radius_s, radius_s)
    pairs = pairs.withColumn(gap, F.abs(seconds_between(F.col(lts), F.col(rts))))
    pairs = pairs.filter(F.col(gap) < radius_s if strict else F.col(gap) <= radius_s)
    keep = [c for c in pairs.columns if c not in (left_id, gap, *order_tail)]
    best = pairs.groupBy(left_id).agg(F.min(F.struct(gap, *order_tail, *keep)).alias("_b"))
    return best.select(left_id, "_b.*")


def asof_join(left: DataFrame, right: DataFrame, by: str, lts: str, rts: str, right_tiebreak: str,
              left_id: str, grace_seconds: int = 0, out: str = "match", right_cols: Sequence[str] | None = None,
              previous: str | None = None) -> DataFrame:
    """Per left row, the latest right row of the same key with ``rts <= lts + grace``.

    No lower bound; left join (``out``, a struct of ``right_cols`` or all right columns, is NULL without a
    candidate). Among right rows with the same time the greatest ``right_tiebreak`` wins. ``previous`` adds
    the time of the key's left row before this one, by ``lts`` and then ``left_id``.

    Both sides are stacked and sorted once by key and time, right rows first on ties, and the last right row
    is carried forward; no pairs are built, and each side is read once. A key with very many rows spans
    several ranges: the last rows of each range are carried into the next ones through a small table.
    """
    grace = F.expr(f"INTERVAL {grace_seconds} SECONDS")
    match = F.struct(*(right_cols or right.columns))
    rows = right.filter(F.col(by).isNotNull()).select(
        F.col(by).alias("_key"), (F.col(rts) - grace).alias("_t"), F.lit(0).alias("_side"),
        F.col(right_tiebreak).cast("string").alias("_tie"), match.alias("_right"))
    stacked = rows.unionByName(left.select(
        F.col(by).alias("_key"), F.col(lts).alias("_t"), F.lit(1).alias("_side"), F.col(left_id).cast("string").alias("_tie"),
        F.struct(*left.columns).alias("_left")), allowMissingColumns=True)
    stored = store_in_order(stacked, ["_key", "_t", "_side", "_tie"])

    last = {"_right_row": (F.col("_side") == 0, F.struct("_key", "_right")), "_left_row": (F.col("_side") == 1, F.struct("_key", "_t"))}
    ends = stored.groupBy("_range").agg(*[F.max_by(row, F.when(side, F.col("_row"))).alias(c) for c, (side, row) in last.items()])
    ends = ends.select("_range", *[F.last(c, ignorenulls=True).over(earlier_ranges()).alias(f"{c}_before") for c in last])
    so_far = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored.select("*", *[F.last(F.when(side, row), ignorenulls=True).over(so_far).alias(c) for c, (side, row) in last.items()])
    joined = carried.filter("_side = 1").join(F.broadcast(ends), "_range")

    def of_same_key(c: str, field: str) -> Column:
        row = F.coalesce(c, f"{c}_before")
        return F.when(row["_key"] == F.col("_key"), row[field])

    found = [of_same_key("_right_row", "_right").alias(out)]
    if previous:
        found.append(of_same_key("_left_row", "_t").alias(previous))
    return joined.select("_left.*", *found)


def count_until(points: DataFrame, rows: DataFrame, by: str, at: str, time: str, point_id: str) -> DataFrame:
    """``points`` with ``seen``, the number of ``rows`` of the same key with ``time <= at``, and ``latest``, the last such time.

    Rows are numbered in the order of key and time, so a count is the difference of two numbers and no key's
    rows are paired with its points. Points without a key have seen nothing.
    """
    numbered = global_row_number(rows.filter(F.col(by).isNotNull()).select(by, time), [by, time], "_n")
    numbered = numbered.withColumn("_order", F.lpad(F.col("_n").cast("string"), 20, "0"))
    firsts = numbered.groupBy(by).agg(F.min("_n").alias("_first"))
    found = asof_join(points, numbered, by, at, time, "_order", point_id, out="_last", right_cols=["_n", time])
    return found.join(firsts, by, "left").select(
        *points.columns, F.coalesce(F.col("_last._n") - F.col("_first") + 1, F.lit(0)).alias("seen"), F.col("_last")[time].alias("latest"))
