"""User profiles: the profile table, its JSON message stream, and the profile cell table.

Message parsing is declared (no schema inference): a message is valid when it
is one JSON object whose ``uid`` is an integer or a string of digits. The reports
here read the stored topic as a batch; ``feedlab.streaming.profile_reports`` keeps
those on hours and windows current while messages arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlab.functions.columns import DIGITS, INT_TEXT
from feedlab.operators import cells as C
from feedlab.operators.relational import dense_index, running_sum
from feedlab.session import fresh_subdir
from feedlab.sources.tables import load

PROFILE_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("ceil", T.StringType()), T.StructField("qq", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("birthday", T.StringType()),
    T.StructField("height", T.DoubleType()), T.StructField("is_married", T.IntegerType()),
    T.StructField("duration_of_menstruation", T.IntegerType()), T.StructField("menstrual_cycle", T.IntegerType()),
    T.StructField("star_sign", T.IntegerType()), T.StructField("weight", T.DoubleType()),
    T.StructField("province", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("recipient", T.StringType()), T.StructField("recip_ceil", T.StringType()),
])
PROFILE_FIELDS = [f.name for f in PROFILE_SCHEMA.fields]
# Every field read as text first, then converted, so a quoted number such as "59" still parses.
MESSAGE_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PROFILE_FIELDS])
ENVELOPE_SCHEMA = T.StructType([T.StructField("m", T.ArrayType(MESSAGE_TEXT_SCHEMA)), T.StructField("end", T.IntegerType())])
MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "ts"]


# ---------------------------------------------------------------- message parsing

def tag_messages(messages: DataFrame) -> DataFrame:
    """Messages with their text fields parsed and a validity flag."""
    # The parser ignores what follows the object it reads. Inside an envelope, other text
    # breaks the array or hides the field after it, and a second object makes it longer.
    envelope = F.from_json(F.concat(F.lit('{"m":['), "value", F.lit('],"end":1}')), ENVELOPE_SCHEMA)
    parsed = F.when(F.col("value").rlike(r"^\s*\{"), envelope)
    obj = F.when((parsed["end"] == 1) & (F.size(parsed["m"]) == 1), F.get(parsed["m"], F.lit(0)))
    # A negative uid must be a number; as text only digits count.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("value"), "$.uid", "variant"))
    uid_ok = F.when(obj["uid"].startswith("-"), obj["uid"].rlike(INT_TEXT) & (kind == "BIGINT")).otherwise(obj["uid"].rlike(DIGITS))
    uid_ok &= obj["uid"].try_cast("bigint").isNotNull()
    return messages.select("*", obj.alias("m"), F.coalesce(uid_ok, F.lit(False)).alias("valid"))


def typed_fields(m: Column) -> list[Column]:
    out = []
    for f in PROFILE_SCHEMA.fields:
        v = m[f.name]
        if isinstance(f.dataType, T.StringType):
            out.append(v.alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            out.append(v.try_cast("double").alias(f.name))
        else:
            out.append(v.try_cast(f.dataType.simpleString()).alias(f.name))
    return out


def parse_messages(messages: DataFrame) -> DataFrame:
    """Valid messages as typed profile records; redelivered copies stay separate rows."""
    tagged = tag_messages(messages)
    return tagged.filter("valid").select(*MESSAGE_COLUMNS, *typed_fields(F.col("m")))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Quarantine: invalid messages with partition, offset and text."""
    return tag_messages(messages).filter(~F.col("valid")).select("kafka_partition", "kafka_offset", "value")


def messages_of(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "profile_messages")


def valid_messages(spark: SparkSession, base: str) -> DataFrame:
    return parse_messages(messages_of(spark, base))


def message_cells(messages: DataFrame) -> DataFrame:
    """One cell per key of a valid message with a non-null value; value is the JSON value's text."""
    tagged = tag_messages(messages).filter("valid")
    kv = F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()))
    return (tagged.select("kafka_partition", "kafka_offset", F.col("ts").alias("version_ts"),
                          C.profile_row_key(F.col("m.uid").try_cast("bigint")).alias("row_key"),
                          F.explode(kv).alias("qualifier", "value"))
            .filter(F.col("value").isNotNull())
            .select("row_key", F.lit("info").alias("family"), "qualifier", "value", "version_ts",
                    "kafka_partition", "kafka_offset"))


# ---------------------------------------------------------------- stream reports (batch or streaming input)

def minors(parsed: DataFrame, max_age: int = 20) -> DataFrame:
    return parsed.filter(F.col("age") <= max_age).select(*MESSAGE_COLUMNS, "uid", "age")


HOUR = "1 hour"


def youngest_per_window(parsed: DataFrame) -> DataFrame:
    """Youngest message per hourly batch and per 3-hour window sliding by 2 hours (windows end on even hours)."""
    aged = parsed.filter(F.col("age").isNotNull())
    pick = F.min(F.struct("age", "ts", "kafka_partition", "kafka_offset", "uid")).alias("y")

    def per(kind, w):
        return (aged.groupBy(w.alias("w")).agg(pick)
                .select(F.lit(kind).alias("kind"), F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "y.kafka_partition", "y.kafka_offset", "y.uid", "y.age"))
    return per("hour", F.window("ts", HOUR)).unionByName(
        per("sliding", F.window("ts", "3 hours", "2 hours", "1 hour")))


def star_sign_counts(parsed: DataFrame) -> DataFrame:
    signed = parsed.filter(F.col("star_sign").isNotNull())

    def per(kind, w):
        return (signed.groupBy(w.alias("w"), "star_sign").agg(F.count(F.lit(1)).alias("messages"))
                .select(F.lit(kind).alias("kind"), F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "star_sign", "messages"))
    return per("hour", F.window("ts", HOUR)).unionByName(per("sliding", F.window("ts", "2 hours", HOUR)))


def window_message_counts(messages: DataFrame) -> DataFrame:
    w = F.window("ts", "3 hours", "2 hours", "1 hour")
    return (messages.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"))


def offset_mod_counts(messages: DataFrame, m: int = 5) -> DataFrame:
    return (messages.groupBy(F.date_trunc("hour", "ts").alias("batch_start"),
                             F.pmod(F.col("kafka_offset"), F.lit(m)).cast("int").alias("residue"))
            .agg(F.count(F.lit(1)).alias("messages")))


def running_totals(parsed: DataFrame) -> DataFrame:
    """Totals per star sign after every hourly batch, every sign seen so far included."""
    signed = parsed.filter(F.col("star_sign").isNotNull()).withColumn("h", F.date_trunc("hour", "ts"))
    return totals_by_hour(signed.groupBy("star_sign", "h").agg(F.count(F.lit(1)).alias("c")))


def totals_by_hour(hourly: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Running totals from counts ``c`` by ``star_sign`` and hour ``h``.

    Hourly counts are tiny (signs x hours); each sign's batches run from its
    first hour to the last hour of all counted messages. ``initial`` holds earlier
    totals (``star_sign``, ``total``): its signs count as seen from the first hour on.
    """
    earliest, last = hourly.agg(F.min("h"), F.max("h")).first()
    if last is None:
        return hourly.select(F.col("h").alias("batch_end"), "star_sign", F.col("c").cast("bigint").alias("total"))
    if initial is not None:
        before = initial.select("star_sign", F.lit(earliest).cast("timestamp").alias("h"), F.col("total").alias("c"))
        hourly = hourly.unionByName(before).groupBy("star_sign", "h").agg(F.sum("c").alias("c"))
    first = hourly.groupBy("star_sign").agg(F.min("h").alias("first"))
    batches = first.select("star_sign", F.explode(F.sequence(
        "first", F.lit(last).cast("timestamp"), F.expr("INTERVAL 1 HOUR"))).alias("h"))
    filled = batches.join(hourly, ["star_sign", "h"], "left").fillna(0, ["c"])
    w = Window.partitionBy("star_sign").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select((F.col("h") + F.expr("INTERVAL 1 HOUR")).alias("batch_end"), "star_sign",
                         F.sum("c").over(w).cast("bigint").alias("total"))


def running_state(parsed: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Per message, the count of same-sign messages at or before it in (ts, partition, offset) order.

    A distributed numbering within each sign (range partitions plus offsets),
    so a sign holding a large share of messages is spread over many tasks.
    """
    signed = parsed.filter(F.col("star_sign").isNotNull()).select("kafka_partition", "kafka_offset", "ts", "star_sign")
    numbered = dense_index(signed, ["ts", "kafka_partition", "kafka_offset"], "n", partition=["star_sign"])
    out = numbered.select("kafka_partition", "kafka_offset", "star_sign",
                          (F.col("n") + 1).cast("bigint").alias("running_total"))
    if initial is not None:
        out = (out.join(F.broadcast(initial.select("star_sign", F.col("total").alias("_init"))), "star_sign", "left")
               .select("kafka_partition", "kafka_offset", "star_sign",
                       (F.col("running_total") + F.coalesce("_init", F.lit(0))).cast("bigint").alias("running_total")))
    return out


def recent_same_sign(parsed: DataFrame, seconds: int = 7200) -> DataFrame:
    """Per message m, same-sign messages x with m.ts - 2 h < x.ts <= m.ts, m included.

    Counted as a difference of two prefix counts over the sign's time line,
    never by pairing messages, so a busy sign costs a sort, not a quadratic join.
    """
    signed = parsed.filter(F.col("star_sign").isNotNull()) \
        .select("kafka_partition", "kafka_offset", "ts", "star_sign")
    data = signed.select("star_sign", F.col("ts").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("w"),
                         F.lit(None).cast("int").alias("p"), F.lit(None).cast("bigint").alias("o"),
                         F.lit(0).alias("sgn"))
    hi = signed.select("star_sign", F.col("ts").alias("t"), F.lit(1).alias("kind"), F.lit(0).alias("w"),
                       F.col("kafka_partition").alias("p"), F.col("kafka_offset").alias("o"), F.lit(1).alias("sgn"))
    lo = signed.select("star_sign", (F.col("ts") - F.make_interval(secs=F.lit(seconds))).alias("t"),
                       F.lit(1).alias("kind"), F.lit(0).alias("w"), F.col("kafka_partition").alias("p"),
                       F.col("kafka_offset").alias("o"), F.lit(-1).alias("sgn"))
    line = running_sum(data.unionByName(hi).unionByName(lo), ["t", "kind"], "w", "cum", partition=["star_sign"])
    probes = line.filter(F.col("kind") == 1)
    return (probes.groupBy("p", "o", "star_sign").agg(F.sum(F.col("cum") * F.col("sgn")).alias("matches"))
            .select(F.col("p").alias("kafka_partition"), F.col("o").alias("kafka_offset"), "star_sign",
                    F.col("matches").cast("bigint").alias("matches")))


def join_window_totals(parsed: DataFrame) -> DataFrame:
    """Each message with its sign's count over the two-hour window ending with its hourly batch."""
    signed = parsed.filter(F.col("star_sign").isNotNull()).withColumn("h", F.date_trunc("hour", "ts"))
    hourly = signed.groupBy("star_sign", "h").agg(F.count(F.lit(1)).alias("c"))
    prev = hourly.select("star_sign", (F.col("h") + F.expr("INTERVAL 1 HOUR")).alias("h"), F.col("c").alias("c_prev"))
    totals = hourly.join(prev, ["star_sign", "h"], "left").select(
        "star_sign", "h", (F.col("c") + F.coalesce("c_prev", F.lit(0))).alias("window_total"))
    return signed.join(totals, ["star_sign", "h"]).select("kafka_partition", "kafka_offset", "star_sign",
                                                          F.col("window_total").cast("bigint"))


# ---------------------------------------------------------------- profile table jobs

def profiles_of(spark: SparkSession, base: str) -> DataFrame:
    """The profile table under its declared schema."""
    return load(spark, base, "user_profiles").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROFILE_SCHEMA.fields])


def bmi_column(weight: Column, height: Column) -> Column:
    h = F.when(height > 100, height / 100).otherwise(height)
    return F.when(h != 0, weight / (h * h))


BMI_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION bmi(weight DOUBLE, height DOUBLE) RETURNS DOUBLE
RETURN CASE WHEN (CASE WHEN height > 100 THEN height / 100 ELSE height END) <> 0
            THEN weight / ((CASE WHEN height > 100 THEN height / 100 ELSE height END)
                           * (CASE WHEN height > 100 THEN height / 100 ELSE height END)) END
"""


def register_bmi(spark: SparkSession) -> None:
    """Register ``bmi(weight, height)`` for SQL; height may be centimetres (above 100) or metres."""
    spark.sql(BMI_FUNCTION_SQL)


def profile_bmi_query(spark: SparkSession, base: str) -> DataFrame:
    register_bmi(spark)
    profiles_of(spark, base).createOrReplaceTempView("profiles_bmi_input")
    return spark.sql("SELECT uid, bmi(weight, height) AS bmi FROM profiles_bmi_input")


def mean_age(profiles: DataFrame) -> DataFrame:
    by_province = profiles.groupBy("province").agg(F.avg("age").alias("mean_age"), F.count("age").alias("ages"))
    overall = profiles.agg(F.avg("age").alias("mean_age"), F.count("age").alias("ages"))
    return (by_province.select(F.lit("province").alias("scope"), "province", "mean_age", "ages")
            .unionByName(overall.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("province"),
                                        "mean_age", "ages")))


TALLEST_SQL = """
SELECT star_sign, province, CAST(rank AS INT) AS rank, uid, ceil, qq, birthday, height, weight, recipient FROM (
  SELECT *, row_number() OVER (PARTITION BY star_sign, province ORDER BY height DESC, uid) AS rank
  FROM {view} WHERE height IS NOT NULL
) WHERE rank <= 3
"""


def tallest_by_star_sign_province_query(spark: SparkSession, base: str) -> DataFrame:
    profiles_of(spark, base).createOrReplaceTempView("user_profiles_view")
    return spark.sql(TALLEST_SQL.format(view="user_profiles_view"))


AGE_PREDICATES = ["age < 20", "age >= 20 AND age < 26", "age >= 26"]


def slices_by_predicates(df: DataFrame, predicates: list[str]) -> DataFrame:
    """One row per (row, predicate it satisfies), as a split database read yields; unmatched rows are lost."""
    tags = F.array(*[F.when(F.expr(p), F.lit(i)) for i, p in enumerate(predicates)])
    return df.select("*", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("slice"))


def read_jdbc_split(spark: SparkSession, url: str, table: str, predicates: list[str], properties: dict) -> DataFrame:
    """A database table read as one partition per predicate (rows matching none are not read)."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def profiles_by_age_ranges_query(spark: SparkSession, base: str) -> DataFrame:
    sliced = slices_by_predicates(profiles_of(spark, base), AGE_PREDICATES)
    return sliced.select(F.col("slice").cast("int"), "uid", "age", "province")


BUCKETED_TABLE = "user_profiles_bucketed"


def write_bucketed_profiles(profiles: DataFrame, table: str = BUCKETED_TABLE, buckets: int = 10,
                            location: str | None = None) -> DataFrame:
    """Catalog table partitioned by province, bucketed by uid and sorted by age; returns a scan of it.

    Each run writes to its own folder under the shared folder (or ``location``)
    and repoints the catalog entry, so a rerun never collides with older files.
    """
    path = location or fresh_subdir(profiles.sparkSession, table)
    (profiles.write.mode("overwrite").partitionBy("province").bucketBy(buckets, "uid").sortBy("age")
     .option("path", path).saveAsTable(table))
    return profiles.sparkSession.table(table).select(*PROFILE_FIELDS)


def profile_bucketed_table_query(spark: SparkSession, base: str) -> DataFrame:
    return write_bucketed_profiles(profiles_of(spark, base))


def profile_messages_export(profiles: DataFrame) -> DataFrame:
    """Each profile row as a keyed JSON message; null columns are omitted."""
    return profiles.select(F.col("uid").cast("string").alias("key"),
                           F.to_json(F.struct(*PROFILE_FIELDS)).alias("value"))


def publish_messages(messages: DataFrame, topic: str = "user_pro", bootstrap_servers: str | None = None,
                     path: str | None = None) -> None:
    """Publish key/value messages to a topic, or write them as JSON files when no broker is configured."""
    if bootstrap_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    elif path:
        messages.write.mode("overwrite").json(path)
    else:
        raise ValueError("give bootstrap_servers or path")


def silent_profiles(profiles: DataFrame, parsed: DataFrame) -> DataFrame:
    heard = parsed.select("uid").distinct()
    return profiles.join(heard, "uid", "left_anti").select("uid", "province", "star_sign")


# ---------------------------------------------------------------- cell table jobs

def cells_of(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "profile_cells").select(*C.CELL_COLUMNS)


def keys_for_sign(spark: SparkSession, base: str, sign: int) -> DataFrame:
    return (profiles_of(spark, base).filter(F.col("star_sign") == sign)
            .select(C.profile_row_key(F.col("uid")).alias("row_key")))


def bulk_load(profiles: DataFrame, cells: DataFrame, load_time: Column) -> DataFrame:
    """Profile rows as salted-key cells, merged newest-wins into the cell table (loaded cells win ties)."""
    loaded = C.to_cells(profiles, C.profile_row_key(F.col("uid")), "info", PROFILE_FIELDS, load_time)
    loaded = loaded.withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.lit(0).cast("bigint"))
    return C.upsert(cells, loaded)


def plain_decimal(text: Column) -> Column:
    """A plain decimal number without a plus sign or needless zeros, so that equal numbers have equal text; null for other text."""
    short = F.regexp_replace(F.regexp_replace(text, r"^\+", ""), r"^(-?)0+(?=[0-9])", "$1")
    short = F.when(short.contains("."), F.regexp_replace(short, r"\.?0*\z", "")).otherwise(short)
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), F.when(short == "-0", "0").otherwise(short))


def reconcile_profiles(profiles: DataFrame, cells: DataFrame, measures: tuple[str, ...] = ("height", "weight")) -> DataFrame:
    """Profile fields on which the table and the cell store disagree: missing in the store, extra there, or different.

    Values agree as exact text, those of ``measures`` also as equal numbers.
    """
    table = C.to_cells(profiles, C.profile_row_key(F.col("uid")), "info", PROFILE_FIELDS, F.lit(None).cast("timestamp"))
    store = C.newest(cells.filter((F.col("family") == "info") & F.col("qualifier").isin(PROFILE_FIELDS)))
    both = table.select("row_key", "qualifier", F.col("value").alias("table_value")).join(
        store.select("row_key", "qualifier", F.col("value").alias("store_value")), ["row_key", "qualifier"], "full")
    left, right = F.col("table_value"), F.col("store_value")
    same = (left == right) | (F.col("qualifier").isin(*measures) & (plain_decimal(left) == plain_decimal(right)))
    status = F.when(right.isNull(), "missing").when(left.isNull(), "extra").when(~F.coalesce(same, F.lit(False)), "different")
    return both.withColumn("status", status).filter(F.col("status").isNotNull()).select("row_key", "qualifier", "status", "table_value", "store_value")


def profile_store_reconciliation_query(spark: SparkSession, base: str) -> DataFrame:
    """Where the cell store does not say what the profile table says."""
    return reconcile_profiles(profiles_of(spark, base), cells_of(spark, base))


LOAD_TIME = "2026-03-15 00:00:00"


def profile_bulk_load_query(spark: SparkSession, base: str) -> DataFrame:
    merged = bulk_load(profiles_of(spark, base), cells_of(spark, base), F.to_timestamp(F.lit(LOAD_TIME)))
    return C.scan_rows(merged, PROFILE_FIELDS)


def run_bulk_load(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write the merged cell table to ``target`` and scan the rows back from it."""
    merged = bulk_load(profiles_of(spark, base), cells_of(spark, base), F.to_timestamp(F.lit(LOAD_TIME)))
    merged.write.mode("overwrite").parquet(target)
    return C.scan_rows(spark.read.parquet(target), PROFILE_FIELDS)


def cell_scan_rows_query(spark: SparkSession, base: str) -> DataFrame:
    return C.scan_rows(cells_of(spark, base), PROFILE_FIELDS)


def cell_range_scan_query(spark: SparkSession, base: str) -> DataFrame:
    return C.range_scan(cells_of(spark, base), "4", "8", "info", "age")


def cell_multi_get_query(spark: SparkSession, base: str) -> DataFrame:
    return C.multi_get(cells_of(spark, base), keys_for_sign(spark, base, 7))


def cell_delete_keys_query(spark: SparkSession, base: str) -> DataFrame:
    return C.delete_rows(cells_of(spark, base), keys_for_sign(spark, base, 12))


RETENTION_AS_OF = "2026-03-15 00:00:00"


def cell_retention_query(spark: SparkSession, base: str) -> DataFrame:
    return C.retain(cells_of(spark, base), 86400, F.to_timestamp(F.lit(RETENTION_AS_OF)), 5)


def cell_get_version_query(spark: SparkSession, base: str) -> DataFrame:
    cells = cells_of(spark, base)
    lookups = cells.filter(F.col("qualifier") == "age").select("row_key", "version_ts")
    return C.get_version(cells, lookups)


def cell_conditional_update_query(spark: SparkSession, base: str) -> DataFrame:
    """Raise stored ages from the stream: a message's age is written only where it exceeds the stored one.

    The comparison is numeric (both sides cast to int); the result is the
    current (newest) cell table after the guarded puts.
    """
    cells = cells_of(spark, base)
    msg = message_cells(messages_of(spark, base)).filter(F.col("qualifier") == "age")
    changes = msg.select("row_key", "family", "qualifier", F.col("value").try_cast("int").alias("compare_value"),
                         "value", "version_ts")
    current = C.newest(cells).select("row_key", "family", "qualifier", F.col("value").alias("stored"))
    checked = changes.join(current, ["row_key", "family", "qualifier"], "left")
    passed = checked.filter(F.coalesce(F.col("stored").try_cast("int") < F.col("compare_value"), F.lit(False)))
    updated = cells.unionByName(passed.select(*C.CELL_COLUMNS))
    return C.newest(updated).select(*C.CELL_COLUMNS)


# ---------------------------------------------------------------- message queries (batch form)

def profile_message_parse_query(spark: SparkSession, base: str) -> DataFrame:
    return valid_messages(spark, base)


def profile_stream_minors_query(spark: SparkSession, base: str) -> DataFrame:
    return minors(valid_messages(spark, base))


def stream_youngest_per_window_query(spark: SparkSession, base: str) -> DataFrame:
    return youngest_per_window(valid_messages(spark, base))


def stream_star_sign_counts_query(spark: SparkSession, base: str) -> DataFrame:
    return star_sign_counts(valid_messages(spark, base))


def stream_window_message_counts_query(spark: SparkSession, base: str) -> DataFrame:
    return window_message_counts(messages_of(spark, base))


def stream_offset_mod_counts_query(spark: SparkSession, base: str) -> DataFrame:
    return offset_mod_counts(messages_of(spark, base))


def stream_running_totals_query(spark: SparkSession, base: str) -> DataFrame:
    return running_totals(valid_messages(spark, base))


def stream_running_state_query(spark: SparkSession, base: str) -> DataFrame:
    return running_state(valid_messages(spark, base))


def stream_recent_same_sign_query(spark: SparkSession, base: str) -> DataFrame:
    return recent_same_sign(valid_messages(spark, base))


def stream_join_window_totals_query(spark: SparkSession, base: str) -> DataFrame:
    return join_window_totals(valid_messages(spark, base))


def profile_mean_age_query(spark: SparkSession, base: str) -> DataFrame:
    return mean_age(profiles_of(spark, base))


def profile_message_export_query(spark: SparkSession, base: str) -> DataFrame:
    return profile_messages_export(profiles_of(spark, base))


def silent_profiles_query(spark: SparkSession, base: str) -> DataFrame:
    return silent_profiles(profiles_of(spark, base), valid_messages(spark, base))
