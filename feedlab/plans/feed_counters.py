"""Click and impression counters from raw labels: what was known of a user and an item before each hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.operators.trailing import trailing_counts
from feedlab.plans.feed import label_records
from feedlab.plans.wide_feed import resolve_by_hour
from feedlab.session import fresh_subdir
from feedlab.sources.tables import load

USER_HOURS = [1, 2, 6, 12, 24, 48, 72, 120, 168]
ITEM_HOURS = [1, 2, 6, 12, 24, 72, 168]


def hourly_labels(lines: DataFrame) -> DataFrame:
    """The feed log's labels, one for each user, item and hour of request."""
    labels = label_records(lines).select(
        F.col("userId").alias("user_id"), F.col("itemId").alias("item_id"), "label", F.col("userRequestTime").alias("user_request_time"),
        F.col("batchNo").alias("batch_no"), F.col("itemDataType").alias("item_data_type"))
    return resolve_by_hour(labels, ["batch_no", "item_data_type"]).select("user_id", "item_id", "request_hour", "label")


def counter_samples(labels: DataFrame) -> DataFrame:
    """Every label with its user's and its item's counts over the hours before its own."""
    rows = labels.withColumn("hour", (F.unix_timestamp("request_hour") / 3600).cast("bigint"))
    clicked = "label = 1"
    users = trailing_counts(rows, "user_id", {"user_shown": "true", "user_clicks": clicked}, USER_HOURS)
    items = trailing_counts(rows, "item_id", {"item_shown": "true", "item_clicks": clicked}, ITEM_HOURS,
                            {"item_shown_users": ("user_id", "true"), "item_click_users": ("user_id", clicked)})
    return rows.join(users, ["user_id", "hour"]).join(items, ["item_id", "hour"]).select(
        "user_id", "item_id", "request_hour", "label", "user_shown", "user_clicks", "item_shown", "item_clicks", "item_shown_users", "item_click_users")


def counter_samples_query(spark: SparkSession, base: str) -> DataFrame:
    """Write the samples as a table in the shared folder and read it."""
    target = fresh_subdir(spark, "counter-samples")
    resolved = f"{target}/labels"
    hourly_labels(load(spark, base, "feed_log")).write.parquet(resolved)
    counter_samples(spark.read.parquet(resolved)).write.parquet(f"{target}/samples")
    return spark.read.parquet(f"{target}/samples")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_USER_WINDOWS, _ITEM_WINDOWS = ", ".join(map(str, USER_HOURS)), ", ".join(map(str, ITEM_HOURS))
#: Pairs every label with all earlier ones of its user and its item.
COUNTER_SAMPLES_SQL = f"""
WITH labels AS (
  SELECT f[4] AS user_id, f[5] AS item_id, date_trunc('hour', try_strptime(f[7][1:19], '%Y-%m-%d %H:%M:%S')) AS request_hour,
         max(CAST(f[3] AS INTEGER)) AS label
  FROM (SELECT string_split(value, '^') AS f FROM feed_log)
  WHERE len(f) = 9 AND f[2] = '1' AND f[3] IN ('0', '1') AND try_strptime(f[7][1:19], '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY ALL),
users AS (
  SELECT user_id, request_hour, list(shown ORDER BY w) AS user_shown, list(clicks ORDER BY w) AS user_clicks FROM (
    SELECT h.user_id, h.request_hour, w, count(p.label) AS shown, count(p.label) FILTER (p.label = 1) AS clicks
    FROM (SELECT DISTINCT user_id, request_hour FROM labels) h CROSS JOIN (SELECT unnest([{_USER_WINDOWS}]) AS w)
    LEFT JOIN labels p ON p.user_id = h.user_id AND p.request_hour < h.request_hour AND p.request_hour >= h.request_hour - to_hours(w)
    GROUP BY ALL) GROUP BY ALL),
items AS (
  SELECT item_id, request_hour, list(shown ORDER BY w) AS item_shown, list(clicks ORDER BY w) AS item_clicks,
         list(users ORDER BY w) AS item_shown_users, list(click_users ORDER BY w) AS item_click_users FROM (
    SELECT h.item_id, h.request_hour, w, count(p.label) AS shown, count(p.label) FILTER (p.label = 1) AS clicks,
           count(DISTINCT p.user_id) AS users, count(DISTINCT p.user_id) FILTER (p.label = 1) AS click_users
    FROM (SELECT DISTINCT item_id, request_hour FROM labels) h CROSS JOIN (SELECT unnest([{_ITEM_WINDOWS}]) AS w)
    LEFT JOIN labels p ON p.item_id = h.item_id AND p.request_hour < h.request_hour AND p.request_hour >= h.request_hour - to_hours(w)
    GROUP BY ALL) GROUP BY ALL)
SELECT user_id, item_id, request_hour, label, user_shown, user_clicks, item_shown, item_clicks, item_shown_users, item_click_users
FROM labels JOIN users USING (user_id, request_hour) JOIN items USING (item_id, request_hour)
"""
