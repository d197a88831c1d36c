"""Generic relational operators: ranking, numbering and running sums at any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlab.session import fresh_subdir


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` and number them 1..k.

    ``order`` must end with a unique tie-break so the result is deterministic.
    Catalyst plans ``row_number() <= n`` as a WindowGroupLimit, which trims each
    group before and after the shuffle, so a hot group never ships more than
    ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def _ranged(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt into ranges of ``keys``, with the range of each row in ``_part``.

    Range boundaries come from a sample, so planning the same repartition twice
    can give other ranges. The rows are therefore written to the shared folder
    with their range, and every later use, also by a retried task, reads that.
    """
    path = fresh_subdir(df.sparkSession, "ranges")
    df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_sums(df: DataFrame, order: Sequence[str], values: dict[str, str],
                 partition: Sequence[str] = ()) -> DataFrame:
    """Inclusive cumulative sums of several columns (``{value: out}``) in ``order`` within each
    ``partition`` group, without a single-partition window.

    Rows are summed inside ranges of the ordering, and each range is shifted by
    the totals of the ranges before it. A hot group is spread over as many
    ranges as its size needs. Rows with a null in ``partition`` form a group.
    """
    ranged = _ranged(df, [*partition, *order])
    totals = ranged.groupBy(*partition, "_part").agg(*[F.sum(v).alias(f"_t_{o}") for v, o in values.items()])
    before = Window.partitionBy(*partition).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(p).alias(f"_g_{p}") for p in partition], F.col("_part").alias("_range"),
        *[F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in values.values()])
    local = Window.partitionBy(*partition, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("*", *[F.sum(v).over(local).alias(f"_local_{o}") for v, o in values.items()])
    same = F.col("_part") == F.col("_range")
    for p in partition:
        same = same & F.col(p).eqNullSafe(F.col(f"_g_{p}"))
    return summed.join(offsets, same).select(
        *df.columns, *[(F.col(f"_off_{o}") + F.col(f"_local_{o}")).alias(o) for o in values.values()])


def running_sum(df: DataFrame, order: Sequence[str], value: str, out: str,
                partition: Sequence[str] = ()) -> DataFrame:
    """Inclusive cumulative sum of one column; see ``running_sums``."""
    return running_sums(df, order, {value: out}, partition)


def dense_index(df: DataFrame, order: Sequence[str], index_col: str = "idx",
                partition: Sequence[str] = ()) -> DataFrame:
    """Number rows from 0, as bigint, in ``order`` within each ``partition`` group; see ``running_sums``."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    return running_sums(ones, order, {"_one": "_upto"}, partition).select(
        *df.columns, (F.col("_upto") - 1).alias(index_col))
