"""Exact nearest binary codes, by multi-index hashing with growing radius.

A code of 64 bits is cut into m substrings. Two codes at distance d agree up to
floor(d / m) bits in at least one substring. So after all substrings within r
bits of the query's have been looked up, every code within m (r + 1) - 1 bits is
found. Each round looks up the next ring of substrings for the queries that are
still open; a query closes when the distance of its k-th neighbour so far is
covered. Candidates farther than that neighbour are dropped inside the join.

Substrings have about three bits fewer than log2 of the number of codes, so that
a bucket holds about eight codes at any size: wider ones need many more lookups,
narrower ones find many more candidates. Equal codes are one entry of the index that carries
its k smallest ids, so no bucket grows with the copies of a vector. Ties at equal
distance go to the smaller id.

Codes are the signs of the components. Rows without a vector or id are left
out; of rows with one id and several codes each counts.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlab.session import fresh_subdir
from feedlab.sources.tables import load

BITS = 64
BUCKET_BITS = 3  # log2 of the codes that a bucket holds on average


def sign_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, code): one bit for each of the first 64 components, set where it is positive."""
    bits = F.aggregate(F.slice(vector, 1, BITS), F.lit(0).cast("bigint"),
                       lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("bigint")))
    return vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).alias("id"), bits.alias("code"))


def _substrings(code, widths: list[int]):
    """(table, value) of each substring of a code."""
    out, at = [], 0
    for table, width in enumerate(widths):
        value = F.shiftrightunsigned(code, at).bitwiseAND(F.lit((1 << width) - 1)).cast("bigint")
        out.append(F.struct(F.lit(table).alias("table"), value.alias("value")))
        at += width
    return F.array(*out)


def _ring(spark: SparkSession, widths: list[int], radius: int) -> DataFrame:
    """Every way to flip ``radius`` bits of a substring: (table, mask)."""
    masks = [(width, sum(1 << b for b in bits)) for width in sorted(set(widths)) for bits in combinations(range(width), radius)]
    tables = spark.createDataFrame(list(enumerate(widths)), "table int, width int")
    return tables.join(spark.createDataFrame(masks, "width int, mask bigint"), "width").select("table", "mask")


def nearest(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest ``codes`` (id, code) of each of ``queries`` (id, code): (query_id, rank, neighbour_id, distance)."""
    spark = codes.sparkSession
    first = Window.partitionBy("code").orderBy("id")
    entries = (codes.distinct().withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k)
               .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    folder = fresh_subdir(spark, "nearest")
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    size = entries.count()
    tables = max(2, min(8, round(BITS / max(8.0, math.log2(max(size, 2)) - BUCKET_BITS))))
    widths = [BITS // tables + (i < BITS % tables) for i in range(tables)]
    index = entries.select("code", "ids", F.explode(_substrings(F.col("code"), widths)).alias("s")).select("code", "ids", "s.*")
    asked = queries.select("code").distinct()
    best = None
    still = asked.withColumn("bound", F.lit(BITS))
    for radius in range(max(widths) + 1):
        ring = F.broadcast(_ring(spark, widths, radius))  # choose(width, radius) masks, whatever the data
        probes = (still.select(F.col("code").alias("query"), "bound", F.explode(_substrings(F.col("code"), widths)).alias("s"))
                  .join(ring, F.col("s.table") == F.col("table"))
                  .select("query", "bound", "table", F.col("s.value").bitwiseXOR(F.col("mask")).alias("value")))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        found = (probes.join(index, ["table", "value"]).filter(distance <= F.col("bound"))
                 .select("query", "code", distance.alias("distance"), "ids"))
        merged = found if best is None else best.unionByName(found)
        # Entries by distance; the k nearest entries hold the k nearest ids.
        place = Window.partitionBy("query").orderBy("distance", F.col("ids")[0])
        ranked = merged.dropDuplicates(["query", "code"]).withColumn("place", F.row_number().over(place)).filter(
            F.col("place") <= k).drop("place")
        ranked.write.parquet(f"{folder}/best-{radius}")
        best = spark.read.parquet(f"{folder}/best-{radius}")
        covered = tables * (radius + 1) - 1
        running = Window.partitionBy("query").orderBy("distance").rangeBetween(Window.unboundedPreceding, 0)
        reach = (best.withColumn("have", F.sum(F.size("ids")).over(running)).filter(F.col("have") >= k)
                 .groupBy("query").agg(F.min("distance").alias("kth")))
        still = (asked.join(reach, asked["code"] == reach["query"], "left").select("code", F.coalesce("kth", F.lit(BITS)).alias("bound"))
                 .filter(F.col("bound") > covered))
        if covered >= BITS or still.isEmpty():
            break
    order = Window.partitionBy("query_id", "query").orderBy("distance", "neighbour_id")
    rows = (queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct().join(best, "query")
            .select("query_id", "query", "distance", F.explode("ids").alias("neighbour_id")))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", F.col("distance").cast("int").alias("distance"))


def nearest_codes_query(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors, by sign bits, of every vector whose id is divisible by 50."""
    codes = sign_codes(load(spark, base, "embeddings"))
    return nearest(codes.filter(F.col("id") % 50 == 0), codes)
