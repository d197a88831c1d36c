import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from feedlab.plans import profiles as M


def test_bmi_example(spark):
    M.register_bmi(spark)
    got = spark.sql("SELECT bmi(64.0, 160.0) AS a, bmi(64.0, 1.6) AS b, bmi(64.0, 0.0) AS c").first()
    assert round(got.a, 9) == 25.0 and round(got.b, 9) == 25.0 and got.c is None


def test_export_round_trip(spark, odd_dir):
    profiles = M.profiles_of(spark, odd_dir)
    msgs = M.profile_messages_export(profiles).select(
        F.lit(0).alias("kafka_partition"), F.col("key").cast("bigint").alias("kafka_offset"),
        F.current_timestamp().alias("ts"), "value")
    back = M.parse_messages(msgs).select(*M.PROFILE_FIELDS)
    assert back.exceptAll(profiles).count() == 0 and profiles.exceptAll(back).count() == 0


def test_a_message_is_one_object(spark):
    # Made-up messages, some of them broken on purpose.
    good = ['{"uid":1}', ' {"uid":"2","age":"59"} ', '{"uid":-5}', '{"uid":7,"city":"a ] } b"}']
    bad = ['{"uid":1} xyz', '{"uid":1}{"uid":2}', '{"uid":1},{"uid":2}', '{"uid":1}]', '{"uid":1}}', '{"uid":1}]} x', '{"uid":"-5"}',
           '{"uid":"7\\n"}', '{"uid":1.5}', '[{"uid":1}]', '{"uid":', "", None, '{"age":3}', '{"uid":99999999999999999999}']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "i int, value string")
    valid = {r.i: r.m.uid for r in M.tag_messages(rows).filter("valid").collect()}
    assert valid == {0: "1", 1: "2", 2: "-5", 3: "7"}
