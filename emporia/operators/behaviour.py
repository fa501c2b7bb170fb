"""What visitors and buyers do over time: visits, funnels and features of a moment.

One visitor, such as a crawler or a test account, may send a large part of all
events.  No function here gathers a key's events in one task: they are first
reduced per key and short stretch of time, and only these summaries are ordered
per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.times import utc_date
from emporia.operators.slices import slice_window, with_hand_overs
from emporia.sources.binlog import as_one

VISIT_GAP_MS = 30 * 60_000
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

PAYMENT = "PayOrder"
SUBMISSION = "SubmitOrder"
CART = "AddToCart"
# Event codes of the stages from seeing a product to paying for it.
FUNNEL = ["ProductExposure", CART, SUBMISSION, PAYMENT]


def visits(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """One row per visit: a visitor's events without a pause of more than ``gap_ms``.

    ``events`` has ``distinct_id, t`` (epoch ms), ``event, route, commodity_id,
    utm_source``.  Events of one stretch of ``gap_ms`` always share a visit, so
    visits are found from one summary per visitor and stretch.
    """
    source = F.when(F.col("utm_source").isNotNull(), F.struct("t", "utm_source"))
    parts = events.groupBy("distinct_id", F.floor(F.col("t") / F.lit(gap_ms)).alias("_stretch"), "commodity_id").agg(
        F.min("t").alias("_start"), F.max("t").alias("_end"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("route") == "page_view").alias("page_views"), F.min(source).alias("source"),
        F.coalesce(F.bool_or(F.col("event") == PAYMENT), F.lit(False)).alias("paid"))
    parts = as_one(parts)
    stretches = parts.groupBy("distinct_id", "_stretch").agg(F.min("_start").alias("_first"), F.max("_end").alias("_last"))
    in_order = Window.partitionBy("distinct_id").orderBy("_stretch")
    pause = F.col("_first") - F.lag("_last").over(in_order)
    begins = stretches.withColumn("_begin", F.when(pause.isNull() | (pause > gap_ms), F.col("_first")))
    begins = begins.select("distinct_id", "_stretch", F.max("_begin").over(in_order).alias("_visit"))
    return parts.join(begins, ["distinct_id", "_stretch"]).groupBy("distinct_id", "_visit").agg(
        F.timestamp_millis(F.max("_end")).alias("visit_end"), F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"), F.count_distinct("commodity_id").alias("products"),
        F.min("source")["utm_source"].alias("source"), F.bool_or("paid").alias("paid"),
    ).select("distinct_id", F.timestamp_millis("_visit").alias("visit_start"), "visit_end", "events", "page_views",
             "products", "source", "paid")


def daily_funnel(events: DataFrame, stages: list[str] = FUNNEL, slice_ms: int = 60_000) -> DataFrame:
    """Per day and stage, the visitors with an event of each stage up to it, in time order.

    ``events`` has ``distinct_id, t`` (epoch ms) and ``event``.  The events of one
    minute act on a visitor like a small function: the stage reached before gives the
    stage reached after.  These functions are applied one after the other, so a task
    holds at most a minute of a visitor's events, or one function per minute of a day.
    """
    stage = F.array_position(F.lit(stages), F.col("event")).cast("int")
    moments = events.where(F.col("event").isin(stages)).select(
        utc_date(F.timestamp_millis("t")).alias("day"), "distinct_id", F.floor(F.col("t") / F.lit(slice_ms)).alias("_minute"),
        F.struct("t", stage.alias("stage")).alias("_moment"))

    def advance(reached: Column, moment: Column) -> Column:
        return F.transform(reached, lambda r: F.when(moment["stage"] == r + 1, moment["stage"]).otherwise(r))

    before = F.array(*[F.lit(k) for k in range(len(stages) + 1)])
    minutes = moments.groupBy("day", "distinct_id", "_minute").agg(F.array_sort(F.collect_set("_moment")).alias("_moments"))
    minutes = minutes.select("day", "distinct_id", F.struct("_minute", F.aggregate("_moments", before, advance).alias("after")).alias("_step"))
    steps = minutes.groupBy("day", "distinct_id").agg(F.array_sort(F.collect_list("_step")).alias("_steps"))
    reached = steps.select("day", F.aggregate("_steps", F.lit(0), lambda r, step: F.get(step["after"], r)).alias("_reached"))
    days = reached.groupBy("day").agg(*[F.count_if(F.col("_reached") >= k).alias(f"_{k}") for k in range(1, len(stages) + 1)])
    rate = lambda k: F.when(F.col("_1") > 0, F.col(f"_{k}") / F.col("_1"))
    return days.select("day", F.inline(F.array(*[
        F.struct(F.lit(k).alias("stage"), F.lit(code).alias("event"), F.col(f"_{k}").alias("visitors"), rate(k).alias("rate"))
        for k, code in enumerate(stages, 1)])))


def _product_spells(events: DataFrame) -> DataFrame:
    """``user_id, t, products``: changes of the number of products seen in the last day.

    A sight of a product counts until the user sees it again, but for a day at most.
    So the changes up to a moment add up to its number of distinct products.
    """
    keys = ["user_id", "spu_id"]
    seen = events.where(F.col("spu_id").isNotNull()).select(*keys, "event_time").distinct().withColumn("_next", F.col("event_time"))
    full = with_hand_overs(seen, keys, "event_time", {"_next": F.min}, later=True)
    again = F.lead("_next").over(slice_window(keys, "event_time"))
    spells = full.select("user_id", "event_time", "_handed", F.least(again, F.col("event_time") + DAY_MS).alias("_until")).where("NOT _handed")
    return spells.select("user_id", F.inline(F.array(
        F.struct(F.col("event_time").alias("t"), F.lit(1).alias("products")), F.struct(F.col("_until").alias("t"), F.lit(-1).alias("products")))))


def submission_features(events: DataFrame) -> DataFrame:
    """What each user did in the hour and day before each of their order submissions.

    ``events`` has ``msg_id, user_id, event_time`` (epoch ms), ``event, route, spu_id``.
    Each event adds one to its counts and takes it back an hour or a day later, so a
    count at any moment is the sum of all earlier changes.  Only events before the
    moment count.
    """
    flag = lambda condition: F.max(F.when(condition, F.col("event_time")))
    moments = events.groupBy("user_id", "event_time").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("route") == "page_view").alias("views"),
        F.count_if(F.col("event") == CART).alias("carts"), flag(F.col("event") == PAYMENT).alias("paid"),
        flag(F.col("event") == SUBMISSION).alias("submitted"))
    change = lambda after, n, views, carts, paid, submitted: F.struct(
        (F.col("event_time") + after).alias("t"), n.alias("n"), views.alias("views"), carts.alias("carts"),
        paid.alias("paid"), submitted.alias("submitted"))
    none, zero, col = F.lit(None).cast("bigint"), F.lit(0).cast("bigint"), F.col
    changes = moments.select("user_id", F.inline(F.array(
        change(0, col("n"), col("views"), col("carts"), col("paid"), col("submitted")),
        change(HOUR_MS, -col("n"), zero, zero, none, none), change(DAY_MS, zero, -col("views"), -col("carts"), none, none))))
    changes = changes.unionByName(_product_spells(events), allowMissingColumns=True)
    counts = ["n", "views", "carts", "products"]
    points = changes.groupBy("user_id", "t").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
                                                 F.max("paid").alias("paid"), F.max("submitted").alias("submitted"))
    full = with_hand_overs(points, ["user_id"], "t", {**{c: F.sum for c in counts}, "paid": F.max})
    earlier = slice_window(["user_id"], "t").rowsBetween(Window.unboundedPreceding, -1)
    at = full.select("user_id", "t", "submitted", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in counts],
                     F.max("paid").over(earlier).alias("paid")).where(F.col("submitted").isNotNull())
    asked = events.where(F.col("event") == SUBMISSION).select("msg_id", "user_id", F.col("event_time").alias("t"))
    return asked.join(at, ["user_id", "t"]).select(
        "msg_id", "user_id", F.col("t").alias("event_time"), F.col("n").alias("events_1h"), F.col("views").alias("page_views_24h"),
        F.col("carts").alias("carts_24h"), F.col("products").alias("products_24h"), (F.col("t") - F.col("paid")).alias("since_payment_ms"))
