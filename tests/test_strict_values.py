"""Values that only look like numbers, times or JSON objects are not taken for them."""

from pyspark.sql import functions as F

from emporia.functions import cleanse
from emporia.functions.times import SECOND_TEXT
from emporia.sources.binlog import parse_envelopes


def test_numbers_and_times_end_where_their_text_ends(spark):
    rows = [("12", 12, 12.0), ("12\n", 0, 12.0), ("NaN", 0, 0.0), ("Infinity", 0, 0.0), ("1.5d", 0, 0.0), ("1.5", 0, 1.5), (None, 0, 0.0)]
    df = spark.createDataFrame(rows, "text string, whole long, money double")
    got = df.select("whole", "money", cleanse.json_long(F.col("text")).alias("w"), cleanse.amount(F.col("text")).alias("m")).collect()
    assert all(r.whole == r.w and r.money == r.m for r in got)
    assert not spark.range(1).select(F.lit("2026-03-02 00:00:00\n").rlike(SECOND_TEXT).alias("x")).first().x


def test_text_after_a_message_makes_it_unparsable(spark):
    # Made-up change messages.
    message = '{"database":"x","table":"y","type":"INSERT","ts":1,"data":[{"id":"1"}]}'
    df = spark.createDataFrame([(1, message), (2, message + " junk"), (3, message + ", {}"), (4, message + " ")], "msg_id long, value string")
    reasons = {r.msg_id: r.reason for r in parse_envelopes(df).collect()}
    assert reasons[1] == reasons[4] == "other_database" and reasons[2] == reasons[3] == "unparsable"
