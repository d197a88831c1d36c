"""The wide feed log and trailing counters against reference SQL, and by their laws."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from feedlab.operators import trailing
from feedlab.operators.trailing import trailing_counts
from feedlab.plans import feed_counters, wide_feed
from feedlab.plans.feed_layout import WIDE_FIELD_COUNTS
from feedlab.sources.tables import load
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query, sql", [
    (wide_feed.label_resolution_by_hour_query, wide_feed.HOURLY_LABELS_SQL),
    (wide_feed.wide_training_samples_query, wide_feed.WIDE_SAMPLES_SQL),
    (feed_counters.counter_samples_query, feed_counters.COUNTER_SAMPLES_SQL)])
def test_against_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), base, sql)


def test_records_and_rejects_share_the_lines(spark, odd_dir):
    lines = load(spark, odd_dir, "wide_feed_log")
    records = wide_feed.wide_records(lines)
    assert records.count() + wide_feed.wide_rejects(lines).count() == lines.count()
    sizes = {r.record: (r.a, r.d, r.h) for r in records.select(
        "record", F.size("attributes").alias("a"), F.size("daily").alias("d"), F.size("hourly").alias("h")).distinct().collect()}
    assert sizes == {"label": (9, None, None), "user": (31, 45, 36), "item": (41, 51, 68)}


def test_counters_of_one_snapshot(spark):
    """Made-up lines whose fields hold their own positions."""
    user = ["2026030105", "2", "u", *map(str, range(3, WIDE_FIELD_COUNTS["2"]))]
    user[33:36] = ["", "null", "-1"]
    row = wide_feed.wide_records(spark.createDataFrame([("^".join(user),)], "value string")).first()
    assert (row.user_id, row.item_id, row.daily[:5], row.hourly[0], row.hourly[-1]) == ("u", None, [None, None, None, 36.0, 37.0], 78.0, 113.0)


def test_written_samples_come_with_names_and_rejects(spark, sf_small, tmp_path):
    lines = load(spark, sf_small, "wide_feed_log")
    wide_feed.write_training_samples(lines, str(tmp_path / "job"))
    names = [r.name for r in spark.read.json(str(tmp_path / "job/counter_names")).orderBy("position").collect()]
    sample = spark.read.parquet(str(tmp_path / "job/samples")).first()
    assert len(names) == len(set(names)) == len(sample.user_counters) + len(sample.item_counters) == 200
    assert (names[0], names[81], names[-1]) == ("user_clicks_1d", "item_clicks_1d", "item_readToEndRate_12h")
    assert spark.read.parquet(str(tmp_path / "job/quarantine")).filter("reason is null").count() == 0


def test_a_key_with_very_many_rows(spark):
    """A hundred thousand rows of one key at five hours: its counters follow from the hours alone."""
    rows = spark.range(100_000).select(F.lit("hot").alias("key"), (F.col("id") % 5 * 3).alias("hour"), (F.col("id") % 1000).alias("who"))
    found = {r.hour: (r.shown, r.people) for r in trailing_counts(rows, "key", {"shown": "true"}, [2, 3, 100], {"people": ("who", "true")}).collect()}
    assert found == {h: ([0, 20_000 * (h > 0), 20_000 * (h // 3)], [0, 200 * (h > 0), 200 * (h // 3)]) for h in (0, 3, 6, 9, 12)}


def test_tasks_of_trailing_counts_stay_small(spark, monkeypatch):
    rows = spark.createDataFrame([(f"k{i % 7}", i % 50) for i in range(400)], "key string, hour bigint")
    whole = trailing_counts(rows, "key", {"shown": "true"}, [2, 100])
    monkeypatch.setattr(trailing, "ROWS_PER_PART", 20)
    small = trailing_counts(rows, "key", {"shown": "true"}, [2, 100])
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        small.explain()
    assert re.search(r"hashpartitioning\(key#\d+, 21\)", plan.getvalue())
    assert sorted(small.collect()) == sorted(whole.collect())
