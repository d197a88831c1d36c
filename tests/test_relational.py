"""Numbering and running sums over tables large enough that range boundaries are sampled."""

from pyspark.sql import functions as F
from feedlab.operators.relational import dense_index, running_sum
from feedlab.plans.profiles import recent_same_sign

ROWS = 1_000_000


def scattered(spark):
    """Every number below ``ROWS`` once, in mixed order, with an extra column and a null group."""
    return spark.range(0, ROWS, 1, 16).select(
        ((F.col("id") * 7919) % ROWS).alias("n"), F.concat(F.lit("row "), F.col("id")).alias("extra")).withColumn(
        "g", F.when(F.col("n") % 3 > 0, F.col("n") % 3))


def test_numbers_have_no_gaps(spark):
    numbered = dense_index(scattered(spark), ["n"], partition=["g"])
    assert numbered.columns == ["n", "extra", "g", "idx"] and dict(numbered.dtypes)["idx"] == "bigint"
    wrong = numbered.filter(F.col("idx") != F.floor(F.col("n") / 3)).count()
    assert (numbered.count(), wrong) == (ROWS, 0)


def test_running_sum(spark):
    summed = running_sum(scattered(spark).withColumn("w", F.lit(2)), ["n"], "w", "upto")
    assert summed.filter(F.col("upto") == 2 * (F.col("n") + 1)).count() == ROWS


def test_recent_same_sign(spark):
    """One message a second of one sign: two hours hold 7,200."""
    sent = scattered(spark).limit(ROWS).select(
        F.lit(0).alias("kafka_partition"), F.col("n").cast("bigint").alias("kafka_offset"),
        F.timestamp_seconds(F.col("n") + 1_700_000_000).alias("ts"), F.lit(4).alias("star_sign"))
    counted = recent_same_sign(sent)
    assert counted.filter(F.col("matches") == F.least(F.col("kafka_offset") + 1, F.lit(7200))).count() == ROWS
