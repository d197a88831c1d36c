import contextlib
import io

import pytest
from pyspark.sql import functions as F

from feedlab.plans import feed as M


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "value string")


def test_age_cleaning_cases(spark):
    df = spark.createDataFrame([("x", "3"), ("8", "15"), ("14", "1"), ("30", "31")], "a string, b string")
    a, b = M.clean_ages(F.col("a"), F.col("b"))
    got = [tuple(r) for r in df.select(a, b).collect()]
    assert got == [(20, 3), (20, 15), (14, 0), (30, 0)]


def test_activity_case(spark):
    df = spark.createDataFrame([("2", "-1", "", "3", "0")], "userColN string, userRevi string, userShare string, "
                                                            "userLireN string, userVreN string")
    assert df.select(M.activity().alias("a")).first().a == 5


def test_history_and_truncation_cases(spark):
    hist = ",".join(f"{i}_{t}_1_2_3_4_5_6_7_8" for i, t in [(7, 2), (8, 1), (9, 2)])
    df = spark.createDataFrame([(hist, "8", 1), (hist, "8", 0)], "h string, item string, label int")
    art = M.history_part(M.history_entries(F.col("h"), True), "item")
    vid = M.history_part(M.history_entries(F.col("h"), False), "item")
    r = df.select(art.alias("a"), vid.alias("v")).first()
    assert (r.a, r.v) == ([9, 7], [9, 8, 7])
    entries, cut = M.truncate_at_target(M.history_entries(F.col("h"), False), F.col("item"), F.col("label"))
    got = [(x.c, x.t) for x in df.select(M.history_part(entries, "item").alias("t"), cut.alias("c")).collect()]
    assert got == [(True, [9]), (False, [9, 8, 7])]


def test_label_resolution_click_wins(spark):
    # Made-up label lines for one (user, item) with labels 0, 0, 1 and 2.
    rows = [f"2026030{d}^1^{lab}^u1^i1^2^2026-03-0{d} 10:00:00^3^10.0.0.1" for d, lab in
            [(1, "0"), (2, "0"), (3, "1"), (4, "2")]]
    got = M.resolve_labels(M.label_records(_lines(spark, rows))).collect()
    assert [(r.label, r.batch_no) for r in got] == [(1, "20260303")]


def test_format_round_trip(spark, odd_dir):
    from feedlab.sources.tables import load
    lines = load(spark, odd_dir, "feed_log")
    again = M.feed_log_format_query(spark, odd_dir)
    accepted = M.tag_feed_lines(lines).filter("reason is null").select("value")
    assert again.exceptAll(accepted).count() == 0 and accepted.exceptAll(again).count() == 0


def _one_reader(items, entries):
    """Made-up log: one user with a long history and one impression of each item."""
    history = ",".join(f"{i}_2_1_{i}_3_4_5_6_7_8" for i in range(entries))
    rows = [f"20260301^2^u1^{'^'.join(['1'] * 22)}^{history}"]
    for i in range(items):
        rows += [f"20260301^1^0^u1^{i}^2^2026-03-01 10:00:00^3^10.0.0.1", f"20260301^3^{i}^2^{'^'.join(['5'] * 28)}"]
    return rows


def test_histories_are_shuffled_once(spark):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        M.assemble(_lines(spark, _one_reader(3, 3))).explain("formatted")
    nodes = [n for n in plan.getvalue().split("\n\n") if ") Exchange" in n]
    assert sum("userHList" in n for n in nodes) == 1


def test_truncation_reads_a_history_once_for_all_labels(spark, tmp_path):
    """A made-up log in which every label of a busy user meets every snapshot."""
    _lines(spark, _one_reader(3, 3)).write.parquet(f"{tmp_path}/feed_log.parquet")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        rows = M.feed_leakage_truncation_query(spark, str(tmp_path))
        rows.explain("formatted")
    nodes = plan.getvalue().split("\n\n")
    assert not any("userHList" in n for n in nodes if ") Exchange" in n or "Join" in n.split("\n")[0])
    assert sorted(r.history_items for r in rows.collect()) == [[2, 1, 0]] * 3
