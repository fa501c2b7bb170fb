"""Who the visitors are, whether they come back, and which campaign brought them.

A single visitor, user or device may own a large part of all rows.  Rows are reduced
to distinct facts before they are gathered by key, and ordered per key and slice of
time only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.times import utc_date
from emporia.operators.components import components
from emporia.operators.slices import slice_window, with_hand_overs
from emporia.session import run_dir
from emporia.sources.binlog import as_one

# A device seen with more users than this is shared, such as one in a shop.
MOST_USERS = 3


def retention(events: DataFrame) -> DataFrame:
    """Per first day and later day: how many of the first day's new visitors came back.

    ``events`` has ``distinct_id`` and ``t`` (epoch ms).  A visitor's window holds one
    row per day on which the visitor was active.
    """
    active = events.select("distinct_id", utc_date(F.timestamp_millis("t")).alias("_day")).distinct()
    first = active.withColumn("first_day", F.min("_day").over(Window.partitionBy("distinct_id")))
    days = first.groupBy("first_day", F.datediff("_day", "first_day").alias("day_number")).agg(F.count("*").alias("returned"))
    new = F.max(F.when(F.col("day_number") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return days.select("first_day", "day_number", new.alias("new_visitors"), "returned", (F.col("returned") / new).alias("rate"))


def last_touches(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """``orders`` with the latest touch of the same user at or before the order.

    ``orders`` has ``user_id, order_ts`` (epoch ms) and any other columns; ``touches`` has
    ``user_id, t`` (epoch ms), ``utm_source, utm_medium, utm_campaign``.  Of touches at the
    same time the smallest in text order counts, null first.  Orders without a user, a time
    or an earlier touch keep their row with a null touch.
    """
    utm = ["utm_source", "utm_medium", "utm_campaign"]
    moments = touches.groupBy("user_id", "t").agg(F.min(F.struct(*utm)).alias("_utm"))
    moments = moments.select("user_id", "t", F.struct("t", "_utm").alias("_touch"))
    asked = orders.select("user_id", F.col("order_ts").alias("t"), F.struct(*orders.columns).alias("_order"))
    rows = as_one(moments.unionByName(asked, allowMissingColumns=True))
    full = with_hand_overs(rows, ["user_id"], "t", {"_touch": F.max})
    # Ordered by time alone, a row also sees the touches of its own millisecond.
    found = full.withColumn("_last", F.max("_touch").over(slice_window(["user_id"], "t"))).where(F.col("_order").isNotNull())
    return found.select("_order.*", F.timestamp_millis("_last.t").alias("touch_time"), *[F.col("_last._utm")[c].alias(c) for c in utm])


def identities(devices: DataFrame, visitors: DataFrame, most_users: int = MOST_USERS) -> DataFrame:
    """One row per device, user and visitor id with the person it belongs to.

    ``devices`` has ``device, user``, ``visitors`` has ``user, visitor``; null and empty ids
    are no identifiers.  Ids in one row belong to one person, and so on through any number
    of rows, but a device with more than ``most_users`` users links nobody.  A person is
    named by the smallest ``type:id`` among the person's ids.
    """
    spark = devices.sparkSession
    name = lambda kind: F.when(F.col(kind) != "", F.concat(F.lit(f"{kind}:"), F.col(kind)))
    pairs = devices.select(name("device").alias("a"), name("user").alias("b")).unionAll(
        visitors.select(name("visitor").alias("a"), name("user").alias("b"))).distinct()
    path = f"{run_dir(spark, 'identities')}/pairs"
    pairs.write.parquet(path)
    pairs = spark.read.schema(pairs.schema).parquet(path)
    linked = pairs.where("a IS NOT NULL AND b IS NOT NULL")
    shared = linked.where(F.col("a").startswith("device:")).groupBy("a").count().where(F.col("count") > most_users)
    persons = components(linked.join(shared, "a", "left_anti"))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct()
    named = as_one(ids.join(persons, "node", "left").select("node", F.coalesce("component", "node").alias("person_id")))
    sizes = named.groupBy("person_id").agg(F.count("*").alias("identifiers"))
    kind = F.substring_index("node", ":", 1)
    return named.join(sizes, "person_id").select(
        kind.alias("id_type"), F.substr("node", F.length(kind) + 2).alias("id"), "person_id", "identifiers")
