"""Sales figures over order lines: subtotals, payments and ratings of buyers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.cleanse import amount, json_long

PAYMENT_COLUMNS = ["id", "order_id", "payment_type", "payment_status", "trade_no", "total_amount", "create_time", "callback_time"]
SCORES = 5


def cube(lines: DataFrame, dimensions: list[str]) -> DataFrame:
    """Orders, buyers, quantity and revenue of order lines for every subset of ``dimensions``.

    ``level`` names the columns of the subset, which tells a subtotal from a group
    whose value is null.  Distinct orders and buyers are exact at every level.  Lines
    of one order and buyer are added up first, so that only these sums are copied to
    the levels.
    """
    orders = lines.groupBy(*dimensions, "order_id", "user_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum(json_long(F.col("sku_num"))).alias("quantity"),
        F.sum("split_total_amount").alias("revenue"))
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    return orders.cube(*dimensions).agg(
        level.alias("level"), F.sum("order_lines").alias("order_lines"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"),
    ).select("level", *dimensions, "order_lines", "orders", "buyers", "quantity", "revenue")


def payments(inserts: DataFrame) -> DataFrame:
    """Payments, each at its first insert; ``inserts`` are change rows of ``PAYMENT_COLUMNS``."""
    first = inserts.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by(F.struct("ts", *PAYMENT_COLUMNS[1:]), F.struct("ts", "msg_id", "pos")).alias("p"))
    return first.select(
        F.col("id").alias("payment_id"), F.col("p.order_id").alias("order_id"), "p.payment_type", "p.payment_status", "p.trade_no",
        amount(F.col("p.total_amount")).alias("payment_amount"), F.col("p.ts").alias("payment_ts"),
        F.col("p.create_time").alias("payment_create_time"), "p.callback_time")


def score_floors(users: DataFrame, column: str, scores: int = SCORES, ranges: int = 200) -> list:
    """The lowest value of ``column`` for each score that some user gets, as ``(score, value)``.

    A user's score is ``1 + floor(scores * b / n)``, where ``b`` of the ``n`` users have a
    lower value.  Users are counted per value, and the counts added up range by range:
    no task orders all values.  The ranges' limits are estimates, which only decides
    how evenly the work is spread.
    """
    limits = users.approxQuantile(column, [k / ranges for k in range(1, ranges)], 0.001)
    limits = F.array(*map(F.lit, sorted(set(limits)))).cast("array<double>")
    place = F.size(F.filter(limits, lambda limit: limit <= F.col(column)))
    values = users.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("range", place)
    lower = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    sums = values.groupBy("range").agg(F.sum("n").alias("in_range")).withColumn("below", F.coalesce(F.sum("in_range").over(lower), F.lit(0)))
    within = Window.partitionBy("range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    total = sums.agg(F.sum("in_range").alias("total"))
    ranked = values.join(F.broadcast(sums.crossJoin(F.broadcast(total))), "range").withColumn(
        "lower", F.col("below") + F.coalesce(F.sum("n").over(within), F.lit(0)))
    score = 1 + F.floor(F.lit(scores) * F.col("lower") / F.col("total"))
    floors = ranked.groupBy(score.cast("int").alias("score")).agg(F.min(column).alias("floor")).orderBy("score")
    return [tuple(row) for row in floors.collect()]  # one row per score


def rated(column: str, floors: list) -> Column:
    """The score of a value, from :func:`score_floors`."""
    return F.array_max(F.array(F.lit(None).cast("int"), *[F.when(F.col(column) >= F.lit(floor), score) for score, floor in floors]))


def buyer_totals(lines: DataFrame) -> DataFrame:
    """``user_id, orders, amount, last_order_ts, top_category3_id`` of each buyer."""
    money = F.round(F.sum("amount"), 2)
    parts = lines.where(F.col("user_id").isNotNull()).groupBy("user_id", "category3_id", "order_id").agg(
        F.sum("split_total_amount").alias("amount"), F.max("ts").alias("ts"))
    categories = parts.where(F.col("category3_id").isNotNull()).groupBy("user_id", "category3_id").agg(money.alias("amount"))
    top = categories.groupBy("user_id").agg(F.min(F.struct(-F.col("amount"), "category3_id"))["category3_id"].alias("top_category3_id"))
    totals = parts.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders"), money.alias("amount"), F.max("ts").alias("last_order_ts"))
    return totals.join(top, "user_id", "left").select("user_id", "orders", "amount", "last_order_ts", "top_category3_id")
