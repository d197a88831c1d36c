"""The wide feed log: hourly batches whose snapshots end in counters over days and hours.

``wide_records`` parses all three record types by their layout, ``hourly_labels``
resolves clicks and impressions to one record for each user, item and request
hour, and ``training_samples`` joins these with the counters of their hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.columns import leading_time
from feedlab.plans.feed import tag_feed_lines
from feedlab.plans.feed_layout import (WIDE_FIELD_COUNTS, WIDE_HOURS, WIDE_ITEM_DAYS, WIDE_ITEM_MEASURES, WIDE_LABEL_FIELDS,
                                       WIDE_USER_DAYS, WIDE_USER_MEASURES)
from feedlab.session import fresh_subdir
from feedlab.sources.tables import load

NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
#: For each snapshot type: its measures, day windows and number of fields.
SNAPSHOTS = {"2": (WIDE_USER_MEASURES, WIDE_USER_DAYS), "3": (WIDE_ITEM_MEASURES, WIDE_ITEM_DAYS)}


def counter_names() -> list[str]:
    """Names of the 81 user and 119 item counters of a training sample, in order."""
    return [f"{who}_{measure}_{n}{unit}" for who, kind in (("user", "2"), ("item", "3"))
            for unit, windows in (("d", SNAPSHOTS[kind][1]), ("h", WIDE_HOURS))
            for measure in SNAPSHOTS[kind][0] for n in windows]


def _counters(log_type: str) -> tuple[Column, Column]:
    """The daily and the hourly counters at the end of a snapshot; null where a field is no number or -1, which stands for unknown."""
    measures, days = SNAPSHOTS[log_type]
    hourly = len(measures) * len(WIDE_HOURS)
    daily = len(measures) * len(days)
    first = WIDE_FIELD_COUNTS[log_type] - hourly - daily

    def numbers(start: int, n: int) -> Column:
        return F.transform(F.slice("fields", start + 1, n), lambda x: F.when(x.rlike(NUMBER) & (x != "-1"), x.try_cast("double")))
    return numbers(first, daily), numbers(first + daily, hourly)


def wide_records(lines: DataFrame) -> DataFrame:
    """Accepted lines as records: ids, the plain ``attributes`` before the counters, ``daily`` and ``hourly``.

    Labels have no counters; all their fields after the type are attributes.
    """
    kind = F.col("log_type")
    (user_daily, user_hourly), (item_daily, item_hourly) = _counters("2"), _counters("3")
    last = F.when(kind == "2", 33).when(kind == "3", 43).otherwise(WIDE_FIELD_COUNTS["1"])
    tagged = tag_feed_lines(lines, WIDE_FIELD_COUNTS).filter(F.col("reason").isNull())
    return tagged.select(
        F.when(kind == "1", "label").when(kind == "2", "user").otherwise("item").alias("record"), "batch_no",
        F.when(kind == "1", F.get("fields", 3)).when(kind == "2", F.get("fields", 2)).alias("user_id"),
        F.when(kind == "1", F.get("fields", 4)).when(kind == "3", F.get("fields", 2)).alias("item_id"),
        F.when(kind == "1", F.get("fields", 5)).when(kind == "3", F.get("fields", 3)).alias("item_data_type"),
        F.slice("fields", F.lit(3), last - 2).alias("attributes"),
        F.when(kind == "2", user_daily).when(kind == "3", item_daily).alias("daily"),
        F.when(kind == "2", user_hourly).when(kind == "3", item_hourly).alias("hourly"))


def wide_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: rejected lines with their text and reason."""
    return tag_feed_lines(lines, WIDE_FIELD_COUNTS).filter(F.col("reason").isNotNull()).select("value", "reason")


def resolve_by_hour(labels: DataFrame, rest: list[str]) -> DataFrame:
    """One record for each user, item and hour of request, a click beating an impression.

    ``labels`` has text columns user_id, item_id, label, user_request_time and
    ``rest``, the tie-breaks in order. The choice is a minimum over a struct, combined
    before the shuffle, so a busy user is no single task's work.
    """
    timed = labels.withColumn("request_hour", F.date_trunc("hour", leading_time("user_request_time")))
    valid = timed.filter(F.col("label").isin("0", "1") & F.col("request_hour").isNotNull())
    best = F.min(F.struct((1 - F.col("label").cast("int")).alias("shown"), "user_request_time", *rest)).alias("best")
    return valid.groupBy("user_id", "item_id", "request_hour").agg(best).select(
        "user_id", "item_id", "request_hour", (1 - F.col("best.shown")).cast("int").alias("label"),
        "best.user_request_time", *[f"best.{c}" for c in rest])


def hourly_labels(lines: DataFrame) -> DataFrame:
    """The wide log's labels, resolved by hour."""
    names = ["batch_no", None, "label", "user_id", "item_id", "item_data_type", "user_request_time", "user_day_or_night",
             "item_alg_source", "user_ip", "item_floor"]
    assert len(names) == len(WIDE_LABEL_FIELDS)
    tagged = tag_feed_lines(lines, WIDE_FIELD_COUNTS).filter(F.col("reason").isNull() & (F.col("log_type") == "1"))
    labels = tagged.select([F.get("fields", i).alias(name) for i, name in enumerate(names) if name])
    rest = ["batch_no", "item_data_type", "user_day_or_night", "item_alg_source", "user_ip", "item_floor"]
    return resolve_by_hour(labels, rest)


def training_samples(labels: DataFrame, records: DataFrame) -> DataFrame:
    """Labels with the counters that the user and the item had in the hour of the request.

    Several snapshots in one hour give several samples; a label without either gives none.
    """
    def snapshots(record: str, keys: list[str], out: str) -> DataFrame:
        known = F.transform(F.concat("daily", "hourly"), lambda x: F.coalesce(x, F.lit(-1.0)))
        return records.filter(F.col("record") == record).select("batch_no", *keys, known.alias(out))

    hour = F.date_format("request_hour", "yyyyMMddHH").alias("batch_no")
    asked = labels.select("label", "request_hour", "user_id", "item_id", "item_data_type", hour)
    # Each join keeps (user or item, hour) as its key, so even the busiest user is spread over hours.
    joined = asked.join(snapshots("user", ["user_id"], "user_counters"), ["batch_no", "user_id"]).join(
        snapshots("item", ["item_id", "item_data_type"], "item_counters"), ["batch_no", "item_id", "item_data_type"])
    return joined.select("label", "request_hour", "user_id", "item_id", "item_data_type", "user_counters", "item_counters")


def write_training_samples(lines: DataFrame, target: str) -> None:
    """The whole job: ``samples``, ``counter_names`` (JSON lines with position and name) and ``quarantine`` under ``target``."""
    training_samples(hourly_labels(lines), wide_records(lines)).write.parquet(f"{target}/samples")
    wide_rejects(lines).write.parquet(f"{target}/quarantine")
    names = lines.sparkSession.createDataFrame(list(enumerate(counter_names())), "position int, name string")
    names.coalesce(1).write.json(f"{target}/counter_names")


def wide_feed_log_parse_query(spark: SparkSession, base: str) -> DataFrame:
    """All accepted lines of the wide feed log as records; rejected ones are kept beside them."""
    lines = load(spark, base, "wide_feed_log")
    target = fresh_subdir(spark, "wide-feed")
    wide_rejects(lines).write.parquet(f"{target}/quarantine")
    return wide_records(lines)


def label_resolution_by_hour_query(spark: SparkSession, base: str) -> DataFrame:
    """The wide feed log's labels by user, item and hour."""
    return hourly_labels(load(spark, base, "wide_feed_log")).select(
        "user_id", "item_id", "request_hour", "label", "batch_no", "item_data_type", "user_request_time", "user_day_or_night",
        "item_alg_source", "user_ip", "item_floor")


def wide_training_samples_query(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole job into the shared folder and read its samples."""
    target = fresh_subdir(spark, "wide-samples")
    write_training_samples(load(spark, base, "wide_feed_log"), target)
    return spark.read.parquet(f"{target}/samples")


# ---------------------------------------------------------------- reference SQL (DuckDB)

WIDE_LINES_SQL = """
SELECT string_split(value, '^') AS f FROM wide_feed_log
WHERE (len(string_split(value, '^')), string_split(value, '^')[2]) IN ((11, '1'), (114, '2'), (162, '3'))
"""

HOURLY_LABELS_SQL = f"""
SELECT user_id, item_id, request_hour, label, batch_no, item_data_type, user_request_time, user_day_or_night, item_alg_source,
       user_ip, item_floor FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id, request_hour ORDER BY label DESC, user_request_time, batch_no,
                               item_data_type, user_day_or_night, item_alg_source, user_ip, item_floor) AS place
  FROM (SELECT f[4] AS user_id, f[5] AS item_id, date_trunc('hour', try_strptime(f[7][1:19], '%Y-%m-%d %H:%M:%S')) AS request_hour,
               CAST(f[3] AS INTEGER) AS label, f[1] AS batch_no, f[6] AS item_data_type, f[7] AS user_request_time,
               f[8] AS user_day_or_night, f[9] AS item_alg_source, f[10] AS user_ip, f[11] AS item_floor
        FROM ({WIDE_LINES_SQL}) WHERE f[2] = '1' AND f[3] IN ('0', '1'))
  WHERE request_hour IS NOT NULL) WHERE place = 1
"""

_COUNTERS = "list_transform(f[{first}:], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(x AS DOUBLE) ELSE -1 END)"

WIDE_SAMPLES_SQL = f"""
WITH lines AS ({WIDE_LINES_SQL})
SELECT l.label, l.request_hour, l.user_id, l.item_id, l.item_data_type, u.counters AS user_counters, i.counters AS item_counters
FROM ({HOURLY_LABELS_SQL}) l
JOIN (SELECT f[1] AS batch, f[3] AS id, {_COUNTERS.format(first=34)} AS counters FROM lines WHERE f[2] = '2') u
  ON u.batch = strftime(l.request_hour, '%Y%m%d%H') AND u.id = l.user_id
JOIN (SELECT f[1] AS batch, f[3] AS id, f[4] AS kind, {_COUNTERS.format(first=44)} AS counters FROM lines WHERE f[2] = '3') i
  ON i.batch = u.batch AND i.id = l.item_id AND i.kind = l.item_data_type
"""
