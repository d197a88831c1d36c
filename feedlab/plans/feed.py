"""Raw feed log to indexed training samples for a sequence click model.

Steps, each usable on its own:

* ``tag_feed_lines``: split every line on ``^`` (empty fields kept) and mark it
  accepted when its type has its own field count; rejected lines keep a reason.
* ``label_records`` / ``user_records`` / ``item_records``: accepted lines as
  typed tables with one text column per field.
* ``resolve_labels``: one label per (user, item) over all batches, a click
  beating an impression, chosen by a partial aggregate (no per-key window).
* ``assemble``: labels joined to the same batch's user and item snapshots.
* history parsing, leakage truncation, vocabularies, quantile splits, field
  dictionaries and the encoded sample tables of the article and video formats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.functions.columns import INT_TEXT, hour_token, int_text
from feedlab.plans.feed_layout import (ACTIVITY_FIELDS, FIELD_COUNTS, HISTORY_PARTS, ITEM_FIELDS,
                                       LABEL_FIELDS, USER_FIELDS)
from feedlab.sources.tables import load

SEP = r"\^"


# ---------------------------------------------------------------- reading and routing

def tag_feed_lines(lines: DataFrame, field_counts: dict[str, int] = FIELD_COUNTS) -> DataFrame:
    """Every line with its fields, batch, type and a reject reason (null when accepted).

    ``field_counts`` holds the number of fields that each record type must have.
    """
    parts = F.split(F.col("value"), SEP, -1)
    n = F.size(parts)
    log_type = F.when(n > 1, F.get(parts, 1))
    expected = F.create_map(*[x for k, v in field_counts.items() for x in (F.lit(k), F.lit(v))])
    want = F.try_element_at(expected, log_type)
    reason = (F.when(F.trim(F.col("value")) == "", F.lit("blank line"))
              .when(n == 1, F.lit("no separator"))
              .when(want.isNull(), F.lit("unknown record type"))
              .when(n != want, F.concat(F.lit("expected "), want.cast("string"), F.lit(" fields, got "),
                                        n.cast("string"))))
    return lines.select("value", parts.alias("fields"), F.get(parts, 0).alias("batch_no"),
                        log_type.alias("log_type"), reason.alias("reason"))


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: rejected lines with their text and reason."""
    return tag_feed_lines(lines).filter(F.col("reason").isNotNull()).select("value", "reason")


def _records(lines: DataFrame, log_type: str, names: list[str]) -> DataFrame:
    tagged = tag_feed_lines(lines)
    ok = tagged.filter(F.col("reason").isNull() & (F.col("log_type") == log_type))
    return ok.select(*[F.col("fields")[i].alias(name) for i, name in enumerate(names)])


def label_records(lines: DataFrame) -> DataFrame:
    return _records(lines, "1", LABEL_FIELDS)


def user_records(lines: DataFrame) -> DataFrame:
    return _records(lines, "2", USER_FIELDS)


def item_records(lines: DataFrame) -> DataFrame:
    return _records(lines, "3", ITEM_FIELDS)


def validation_counts(lines: DataFrame) -> DataFrame:
    tagged = tag_feed_lines(lines)
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    return (tagged.groupBy("batch_no", "log_type", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("lines")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    counted = lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    log_type = F.when(F.col("value").contains("^"), F.get(F.split(F.col("value"), SEP, -1), 1))
    return counted.select("value", "copies", log_type.alias("log_type"))


def format_records(labels: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Records back to ``^`` lines; a missing field is written as the empty string."""
    def fmt(df, names):
        return df.select(F.concat_ws("^", *[F.coalesce(F.col(c), F.lit("")) for c in names]).alias("value"))
    return fmt(labels, LABEL_FIELDS).unionByName(fmt(users, USER_FIELDS)).unionByName(fmt(items, ITEM_FIELDS))


# ---------------------------------------------------------------- labels

def resolve_labels(labels: DataFrame) -> DataFrame:
    """One record per (userId, itemId) over all batches; label 1 wins over 0.

    Among records with the winning label, the earliest request time, then the
    smallest batch, then the smallest remaining fields in line order. This is
    a min over a struct, aggregated partially on the map side, so a user with
    a large share of all labels is combined before the shuffle.
    """
    valid = labels.filter(F.col("label").isin("0", "1"))
    pick = F.min(F.struct((F.lit(1) - F.col("label").cast("int")).alias("neg"), "userRequestTime", "batchNo",
                          "itemDataType", "itemAlgSource", "userIP")).alias("p")
    best = valid.groupBy("userId", "itemId").agg(pick)
    return best.select(F.col("userId").alias("user_id"), F.col("itemId").alias("item_id"),
                       (F.lit(1) - F.col("p.neg")).cast("int").alias("label"),
                       F.col("p.batchNo").alias("batch_no"), F.col("p.itemDataType").alias("item_data_type"),
                       F.col("p.userRequestTime").alias("user_request_time"),
                       F.col("p.itemAlgSource").alias("item_alg_source"), F.col("p.userIP").alias("user_ip"))


# ---------------------------------------------------------------- user snapshot cleaning

def clean_ages(age: Column, bage: Column) -> tuple[Column, Column]:
    """Age 20 when unparsable or below 12; baby age 0 when unparsable, negative, above the age, or age < 15."""
    a = F.coalesce(int_text(age, "int"), F.lit(20))
    a = F.when(a < 12, F.lit(20)).otherwise(a)
    b = F.coalesce(int_text(bage, "int"), F.lit(0))
    b = F.when((b < 0) | (b > a) | (a < 15), F.lit(0)).otherwise(b)
    return a, b


def activity(cols: list[str] = ACTIVITY_FIELDS) -> Column:
    """Sum of interaction counters; empty, -1 or unparsable counts as 0."""
    terms = []
    for c in cols:
        v = int_text(F.col(c), "bigint")
        terms.append(F.when(v.isNull() | (F.col(c) == "-1"), F.lit(0)).otherwise(v))
    return sum(terms[1:], terms[0]).cast("bigint")


# ---------------------------------------------------------------- histories

def history_entries(hlist: Column, article: bool) -> Column:
    """Entries of a packed history, newest first, each split into its parts.

    Entries with fewer than 10 parts are dropped; the article format keeps
    only entries whose type part is exactly 2.
    """
    entries = F.transform(F.reverse(F.split(hlist, ",", -1)), lambda e: F.split(e, "_", -1))
    keep = F.filter(entries, lambda p: F.size(p) >= 10)
    if article:
        keep = F.filter(keep, lambda p: p[1] == "2")
    return F.coalesce(keep, F.array().cast("array<array<string>>"))


def entry_part(entry: Column, part: str) -> Column:
    """One part of an entry as bigint, -1 when it is not an integer."""
    text = entry[HISTORY_PARTS.index(part)]
    return F.coalesce(F.when(text.rlike(INT_TEXT), text.try_cast("bigint")), F.lit(-1).cast("bigint"))


def history_part(entries: Column, part: str) -> Column:
    """One part of every entry as bigint; a part that is not an integer becomes -1."""
    return F.transform(entries, lambda p: entry_part(p, part))


def clicked_position(items: Column, item_id: Column, label: Column) -> Column:
    """Where a clicked item first occurs among the ``items`` of a history, from 1; 0 for impressions and items that don't."""
    return F.when(label == 1, F.coalesce(F.array_position(items, int_text(item_id, "bigint")), F.lit(0))).otherwise(0)


def truncate_at_target(entries: Column, item_id: Column, label: Column) -> tuple[Column, Column]:
    """For a click whose item occurs in the history, keep only the entries before its first occurrence."""
    pos = clicked_position(history_part(entries, "item"), item_id, label)
    return F.when(pos > 0, F.slice(entries, 1, pos - 1)).otherwise(entries), pos > 0


# ---------------------------------------------------------------- assembly

def assemble(lines: DataFrame, prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Resolved labels joined to the same batch's user and item snapshots.

    Repeated or several snapshots multiply rows; labels without snapshots
    vanish. All snapshot fields are kept (user fields prefixed ``u_`` when
    they clash) and ``text_known`` flags items whose text length is not -1.

    Users come last: their snapshots hold whole browsing histories, which are
    then moved once for each snapshot and not once more for each of its labels.
    A busy user has many labels and many snapshots in a batch, and each label meets
    each snapshot. ``prepare`` changes the user snapshots before that, so that what
    follows from a snapshot alone is worked out once and not for each of its rows.
    """
    labels = resolve_labels(label_records(lines))
    users = user_records(lines).drop("logType").withColumnRenamed("batchNo", "u_batch") \
        .withColumnRenamed("userId", "u_user")
    if prepare:
        users = prepare(users)
    items = item_records(lines).drop("logType").withColumnRenamed("batchNo", "i_batch") \
        .withColumnRenamed("itemId", "i_item").withColumnRenamed("itemDataType", "i_type")
    joined = (labels.join(items, (labels["batch_no"] == items["i_batch"]) & (labels["item_data_type"] == items["i_type"])
                          & (labels["item_id"] == items["i_item"]))
              .join(users, (F.col("batch_no") == users["u_batch"]) & (F.col("user_id") == users["u_user"])))
    return (joined.select(*labels.columns, *users.columns, *items.columns)
            .drop("u_batch", "u_user", "i_batch", "i_type", "i_item")
            .withColumn("text_known", F.col("itemTexL") != "-1"))


def sample_rows(assembled: DataFrame) -> DataFrame:
    return assembled.filter("text_known")


# ---------------------------------------------------------------- queries

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "feed_log").select("value")


def feed_log_validation_query(spark: SparkSession, base: str) -> DataFrame:
    return validation_counts(_lines(spark, base))


def feed_repeated_lines_query(spark: SparkSession, base: str) -> DataFrame:
    return repeated_lines(_lines(spark, base))


def feed_label_resolution_query(spark: SparkSession, base: str) -> DataFrame:
    return resolve_labels(label_records(_lines(spark, base)))


def feed_age_cleaning_query(spark: SparkSession, base: str) -> DataFrame:
    users = user_records(_lines(spark, base))
    age, bage = clean_ages(F.col("userAge"), F.col("userBage"))
    return users.select(F.col("batchNo").alias("batch_no"), F.col("userId").alias("user_id"),
                        F.col("userAge").alias("raw_age"), F.col("userBage").alias("raw_bage"),
                        age.alias("user_age"), bage.alias("user_bage"))


def feed_user_activity_query(spark: SparkSession, base: str) -> DataFrame:
    users = user_records(_lines(spark, base))
    return users.select(F.col("batchNo").alias("batch_no"), F.col("userId").alias("user_id"),
                        activity().alias("activity"))


def feed_history_sequences_query(spark: SparkSession, base: str) -> DataFrame:
    users = user_records(_lines(spark, base))
    art = history_entries(F.col("userHList"), article=True)
    vid = history_entries(F.col("userHList"), article=False)
    return users.select(F.col("batchNo").alias("batch_no"), F.col("userId").alias("user_id"),
                        history_part(art, "item").alias("article_items"),
                        history_part(art, "keyword").alias("article_keywords"),
                        history_part(vid, "item").alias("video_items"),
                        history_part(vid, "category").alias("video_categories"),
                        history_part(vid, "keyword2").alias("video_keywords2"))


def feed_sample_assembly_query(spark: SparkSession, base: str) -> DataFrame:
    rows = sample_rows(assemble(_lines(spark, base)))
    return rows.select("label", "batch_no", "user_id", "item_id", "item_data_type",
                       F.col("userAge").alias("raw_age"), F.col("userBage").alias("raw_bage"),
                       F.col("userHList").alias("user_hlist"), F.col("itemTexL").alias("item_tex_l"))


def feed_leakage_truncation_query(spark: SparkSession, base: str) -> DataFrame:
    def parsed(users: DataFrame) -> DataFrame:
        entries = users.withColumn("_entries", history_entries(F.col("userHList"), article=False))
        return entries.select("u_batch", "u_user", *[history_part(F.col("_entries"), part).alias(part) for part in ("item", "category")])

    rows = sample_rows(assemble(_lines(spark, base), parsed)).withColumn(
        "_pos", clicked_position(F.col("item"), F.col("item_id"), F.col("label")))
    cut = F.col("_pos") > 0
    kept = [F.when(cut, F.slice(c, 1, F.col("_pos") - 1)).otherwise(F.col(c)) for c in ("item", "category")]
    return rows.select("label", "batch_no", "user_id", "item_id", cut.alias("truncated"),
                       kept[0].alias("history_items"), kept[1].alias("history_categories"))


def feed_log_format_query(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base)
    return format_records(label_records(lines), user_records(lines), item_records(lines))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FEED_TAGGED_SQL = r"""
SELECT value, f, f[1] AS batch_no, CASE WHEN len(f) > 1 THEN f[2] END AS log_type, len(f) AS n,
       coalesce((len(f) > 1 AND f[2] = '1' AND len(f) = 9) OR (len(f) > 1 AND f[2] = '2' AND len(f) = 26)
                OR (len(f) > 1 AND f[2] = '3' AND len(f) = 32), false) AS accepted
FROM (SELECT value, string_split(value, '^') AS f FROM feed_log)
"""

FEED_VALIDATION_SQL = f"""
SELECT batch_no, log_type, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END AS status, count(*) AS lines
FROM ({FEED_TAGGED_SQL}) GROUP BY ALL
"""

FEED_REPEATED_SQL = """
SELECT value, count(*) AS copies, CASE WHEN contains(value, '^') THEN string_split(value, '^')[2] END AS log_type
FROM feed_log GROUP BY value HAVING count(*) >= 2
"""

FEED_LABELS_SQL = f"""
SELECT user_id, item_id, label, batch_no, item_data_type, user_request_time, item_alg_source, user_ip FROM (
  SELECT f[4] AS user_id, f[5] AS item_id, CAST(f[3] AS INTEGER) AS label, f[1] AS batch_no, f[6] AS item_data_type,
         f[7] AS user_request_time, f[8] AS item_alg_source, f[9] AS user_ip,
         row_number() OVER (PARTITION BY f[4], f[5] ORDER BY f[3] DESC, f[7], f[1], f[6], f[8], f[9]) AS rn
  FROM ({FEED_TAGGED_SQL}) WHERE accepted AND log_type = '1' AND f[3] IN ('0', '1')
) WHERE rn = 1
"""

_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END"

FEED_AGE_SQL = f"""
WITH u AS (SELECT f[1] AS batch_no, f[3] AS user_id, f[11] AS raw_age, f[12] AS raw_bage,
                  {_INT.format(x='f[11]', t='INTEGER')} AS a, {_INT.format(x='f[12]', t='INTEGER')} AS b
           FROM ({FEED_TAGGED_SQL}) WHERE accepted AND log_type = '2'),
u2 AS (SELECT *, CASE WHEN coalesce(a, 20) < 12 THEN 20 ELSE coalesce(a, 20) END AS user_age FROM u)
SELECT batch_no, user_id, raw_age, raw_bage, user_age,
       CASE WHEN coalesce(b, 0) < 0 OR coalesce(b, 0) > user_age OR user_age < 15 THEN 0 ELSE coalesce(b, 0) END AS user_bage
FROM u2
"""

FEED_ACTIVITY_SQL = f"""
SELECT f[1] AS batch_no, f[3] AS user_id,
  CAST({" + ".join(f"(CASE WHEN f[{i}] = '-1' THEN 0 ELSE coalesce({_INT.format(x=f'f[{i}]', t='BIGINT')}, 0) END)" for i in (16, 17, 19, 20, 21))} AS BIGINT) AS activity
FROM ({FEED_TAGGED_SQL}) WHERE accepted AND log_type = '2'
"""

_PART = "list_transform({e}, lambda p: coalesce(CASE WHEN regexp_full_match(p[{i}], '[+-]?[0-9]+') THEN TRY_CAST(p[{i}] AS BIGINT) END, -1))"

FEED_HISTORY_SQL = f"""
WITH u AS (
  SELECT f[1] AS batch_no, f[3] AS user_id,
         list_filter(list_transform(list_reverse(string_split(f[26], ',')), lambda e: string_split(e, '_')), lambda p: len(p) >= 10) AS vid
  FROM ({FEED_TAGGED_SQL}) WHERE accepted AND log_type = '2'),
u2 AS (SELECT *, list_filter(vid, lambda p: p[2] = '2') AS art FROM u)
SELECT batch_no, user_id, {_PART.format(e='art', i=1)} AS article_items, {_PART.format(e='art', i=4)} AS article_keywords,
       {_PART.format(e='vid', i=1)} AS video_items, {_PART.format(e='vid', i=3)} AS video_categories,
       {_PART.format(e='vid', i=5)} AS video_keywords2
FROM u2
"""

FEED_ASSEMBLY_BASE_SQL = f"""
WITH t AS ({FEED_TAGGED_SQL}), l AS ({FEED_LABELS_SQL}),
u AS (SELECT f FROM t WHERE accepted AND log_type = '2'),
i AS (SELECT f FROM t WHERE accepted AND log_type = '3')
SELECT l.label, l.batch_no, l.user_id, l.item_id, l.item_data_type, u.f[11] AS raw_age, u.f[12] AS raw_bage,
       u.f[26] AS user_hlist, i.f[5] AS item_tex_l, u.f AS uf, i.f AS itf
FROM l JOIN u ON u.f[1] = l.batch_no AND u.f[3] = l.user_id
JOIN i ON i.f[1] = l.batch_no AND i.f[4] = l.item_data_type AND i.f[3] = l.item_id
"""

FEED_ASSEMBLY_SQL = f"""
SELECT label, batch_no, user_id, item_id, item_data_type, raw_age, raw_bage, user_hlist, item_tex_l
FROM ({FEED_ASSEMBLY_BASE_SQL}) WHERE item_tex_l <> '-1'
"""

FEED_LEAKAGE_SQL = f"""
WITH a AS (
  SELECT *, list_filter(list_transform(list_reverse(string_split(user_hlist, ',')), lambda e: string_split(e, '_')),
                        lambda p: len(p) >= 10) AS vid
  FROM ({FEED_ASSEMBLY_SQL})),
b AS (SELECT *, {_PART.format(e='vid', i=1)} AS items, {_INT.format(x='item_id', t='BIGINT')} AS target FROM a),
c AS (SELECT *, coalesce(label = 1 AND target IS NOT NULL AND coalesce(list_position(items, target), 0) > 0, false) AS truncated FROM b),
d AS (SELECT *, CASE WHEN truncated THEN vid[1:list_position(items, target) - 1] ELSE vid END AS kept FROM c)
SELECT label, batch_no, user_id, item_id, truncated, {_PART.format(e='kept', i=1)} AS history_items,
       {_PART.format(e='kept', i=3)} AS history_categories
FROM d
"""

FEED_FORMAT_SQL = f"SELECT value FROM ({FEED_TAGGED_SQL}) WHERE accepted"
