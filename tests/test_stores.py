"""Stores of changing exports, and the profile table against the cell store."""

from pyspark.sql import functions as F
from feedlab.plans import profiles
from feedlab.sources.exports import read_exports


def test_formats_and_columns_changed_over_time(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = [("a", 1, [0.1, None], None), ("b", None, None, 2.5), (None, 3, [], float("nan")), ("a", 1, [0.1, None], None)]
    table = spark.createDataFrame(rows, "name string, n int, v array<double>, x double")
    for kind, day, columns in (("json", "2026-01-01", ["name", "n", "x"]), ("orc", "2026-01-02", table.columns), ("parquet", "none", ["v", "name"])):
        table.select(columns).withColumn("day", F.lit(day)).write.mode("append").partitionBy("day").format(kind).save(root)
    found = read_exports(spark, root, table.schema)
    assert found.columns == ["day", *table.columns] and [f.dataType for f in found.schema][1:] == [f.dataType for f in table.schema]
    for day, columns in (("2026-01-01", ["name", "n", "x"]), ("2026-01-02", table.columns), ("none", ["v", "name"])):
        want = table.select([F.col(c) if c in columns else F.lit(None).alias(c) for c in table.columns])
        assert sorted(map(str, found.filter(F.col("day") == day).drop("day").collect())) == sorted(map(str, want.collect()))


def test_plain_decimals(spark):
    texts = {"166": "166", "166.0": "166", "+0166.50": "166.5", "-0.0": "0", "000": "0", "100": "100", "-07": "-7", "1e3": None, "": None, ".5": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", profiles.plain_decimal(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == texts
