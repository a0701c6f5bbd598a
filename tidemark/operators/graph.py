"""Connected components of a large graph, held in tables only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every node of the undirected ``edges`` (``a``, ``b``).

    Each round points a node's larger neighbours, then its smaller ones, at the smallest node next to it,
    until every node points at its component's smallest. A chain of n nodes takes a number of rounds that
    grows with log n. Joins and partial minima only, so a node with very many neighbours is split over
    tasks; every round is stored, so a lost executor costs one round. Ids may be of any type that sorts;
    edges with a NULL end and loops are left out, and so are nodes that only these name.
    """
    spark, path = edges.sparkSession, run_dir(edges.sparkSession, "components")
    sides = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    sides.distinct().write.parquet(f"{path}/0")
    n, before = 0, None
    while True:
        links = spark.read.parquet(f"{path}/{n}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
        before, n = state, n + 1
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("m"))
        pointed = F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))
        smaller = larger.join(nearest, "a").select(F.explode(pointed).alias("e"))
        smaller.select("e.a", F.col("e.m").alias("b")).filter("a != b").distinct().write.parquet(f"{path}/{n}")
