"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlab.session import fresh_subdir


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable over ``links`` (a, b), for every node that has a link.

    Each round first ties a node's larger neighbours, then its smaller ones, to
    the smallest it knows. Paths shorten by about half, and a hub's neighbours
    are handled as separate rows, never as one list. Every round is written to
    the shared folder, so a lost executor costs no more than the round.
    """
    spark = links.sparkSession
    folder = fresh_subdir(spark, "components")

    def kept(edges: DataFrame, name: str) -> DataFrame:
        edges.filter(F.col("a") != F.col("b")).distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(edges: DataFrame) -> DataFrame:
        """Each row (u, v) with the smallest of u and its neighbours."""
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return edges.join(least, "u")

    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    mark, step = None, 0
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = star(both).filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = kept(large, f"{step}-large")
        small = star(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        tied = small.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            small.select(F.col("u").alias("a"), F.col("m").alias("b")))
        edges = kept(tied, f"{step}-small")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark, step = now, step + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
