"""Counts over trailing windows of whole hours, without pairing events with each other.

A row at hour t counts in the window of w hours at every hour h with t < h <= t + w.
So it is one step up at t + 1 and one step down for each window at t + w + 1; the
value at an hour is the sum of all steps up to it. Steps are added up by key and hour
first, which leaves a key at most as many rows as there are hours, however busy it is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 40_000


def _steps(rows: DataFrame, key: str, slot: int, windows: Sequence[int], until: str | None = None) -> DataFrame:
    """Steps for ``n`` at ``hour``: each changes the slots from ``low`` to before ``high``; none counts after hour ``until``."""
    def ending(w: int):
        last = F.col("hour") + w
        return F.least(last, F.col(until)) + 1 if until else last + 1
    steps = [F.struct((F.col("hour") + 1).alias("at"), F.lit(slot).alias("low"), F.lit(slot + len(windows)).alias("high"), F.col("n").alias("by")),
             *[F.struct(ending(w).alias("at"), F.lit(slot + i).alias("low"), F.lit(slot + i + 1).alias("high"), (-F.col("n")).alias("by"))
               for i, w in enumerate(windows)]]
    return rows.select(key, F.inline(F.array(*steps)))


def trailing_counts(rows: DataFrame, key: str, counts: dict[str, str], windows: Sequence[int], distinct: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """For every key and ``hour`` (a whole number) of ``rows``: an array for each measure, with a value for each of ``windows``.

    ``counts`` names measures and the condition, in SQL, for rows that count.
    ``distinct`` names measures with a column whose different values are counted
    among the rows that meet a condition: a value counts from its latest row only,
    so each row stops counting where the next one of the same value begins.
    """
    distinct = distinct or {}
    hours = rows.groupBy(key, "hour").agg(*[F.sum(F.when(F.expr(c), 1).otherwise(0)).cast("bigint").alias(m) for m, c in counts.items()])
    parts = [hours.select(key, F.col("hour").alias("at"), F.lit(0).alias("low"), F.lit(0).alias("high"), F.lit(0).cast("bigint").alias("by"))]
    for i, measure in enumerate(counts):
        parts.append(_steps(hours.withColumn("n", F.col(measure)).filter("n > 0"), key, i * len(windows), windows))
    for i, (column, condition) in enumerate(distinct.values(), len(counts)):
        following = F.lead("hour").over(Window.partitionBy(key, column).orderBy("hour"))
        seen = rows.filter(condition).select(key, column, "hour").distinct().withColumns({"until": following, "n": F.lit(1).cast("bigint")})
        parts.append(_steps(seen, key, i * len(windows), windows, "until"))
    measures = [*counts, *distinct]
    slots = [F.sum(F.when((F.col("low") <= k) & (F.col("high") > k), F.col("by")).otherwise(0)).alias(f"_{k}") for k in range(len(measures) * len(windows))]
    # A row makes many steps and a step holds every slot, so tasks get few rows each, however many there are in all.
    dealt = reduce(DataFrame.unionByName, parts).repartition(rows.count() // ROWS_PER_PART + 1, key)
    steps = dealt.groupBy(key, "at").agg(*slots)
    so_far = Window.partitionBy(key).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = steps.select(key, F.col("at").alias("hour"), *[
        F.array(*[F.sum(f"_{i * len(windows) + j}").over(so_far) for j in range(len(windows))]).alias(m) for i, m in enumerate(measures)])
    return summed.join(hours.select(key, "hour"), [key, "hour"], "left_semi")
