"""Sales jobs over the wide order fact.

* ``sales_cube``: orders, buyers, quantity and revenue with all subtotals.
* ``user_value_tags``: buyers rated by recency, frequency and value.
* ``order_payment_fact``: paid order lines with their payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators.dimensions import DIMENSIONS
from emporia.operators.lookups import lookup
from emporia.operators.sales import PAYMENT_COLUMNS, buyer_totals, cube, payments, rated, score_floors
from emporia.plans.changes_sql import decoded_changes_cte
from emporia.plans.dimensions import build_dimension, read_snapshot
from emporia.plans.orders import ORDER_WIDE_FACT_SQL, build_order_fact, lines_with_coupons, write_order_fact
from emporia.schemas import ORDER_FACT_COLUMNS, ORDER_FACT_SCHEMA
from emporia.session import run_dir
from emporia.sinks import files
from emporia.sources import landed
from emporia.sources.binlog import table_changes

CUBE_DIMENSIONS = ["dt", "province_id", "tm_id", "category3_id"]

PAYMENT_FACT_SCHEMA = T.StructType(
    [T.StructField(c, {"payment_amount": T.DoubleType(), "payment_ts": T.LongType()}.get(c, T.StringType())) for c in (
        "payment_id", "payment_type", "payment_status", "trade_no", "payment_amount", "payment_ts", "payment_create_time", "callback_time")]
    + ORDER_FACT_SCHEMA.fields)


def catalogued_lines(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """The rows of the wide order fact with their sku's catalogue keys, the only lookup that sales figures need."""
    path, spec = f"{work_dir}/dim_sku", DIMENSIONS["dim_sku"]
    build_dimension(landed.catalog_messages(spark, data_dir), spec).write.parquet(path)
    return lookup(lines_with_coupons(landed.trade_messages(spark, data_dir)), read_snapshot(spark, path, spec), "sku_id", "id",
                  {"tm_id": "tm_id", "category3_id": "category3_id"}, stored_bytes=files.size_bytes(spark, path))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers, quantity and revenue by day, province, trademark and category, with all subtotals."""
    return cube(catalogued_lines(spark, data_dir, run_dir(spark, "sales_cube")), CUBE_DIMENSIONS)


def user_value_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer with scores for recency, frequency and value, and their favourite category."""
    work = run_dir(spark, "user_value_tags")
    totals = buyer_totals(catalogued_lines(spark, data_dir, work))
    totals.write.parquet(f"{work}/buyers")
    buyers = spark.read.schema(totals.schema).parquet(f"{work}/buyers")
    scores = {"recency_score": "last_order_ts", "frequency_score": "orders", "value_score": "amount"}
    return buyers.select("*", *[rated(column, score_floors(buyers, column)).alias(name) for name, column in scores.items()])


def order_payment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole payment job: payments joined to the stored order fact by order id, stored by day.

    Syncing the dimensions also quarantines messages that cannot be decoded,
    payments included.
    """
    work = run_dir(spark, "order_payment_fact")
    write_order_fact(build_order_fact(spark, data_dir, work), f"{work}/orders")
    fact = spark.read.schema(ORDER_FACT_SCHEMA).parquet(f"{work}/orders")
    inserts = table_changes(landed.trade_messages(spark, data_dir), "payment_info", PAYMENT_COLUMNS, types=["INSERT"])
    paid = payments(inserts).join(fact, "order_id").select(*PAYMENT_FACT_SCHEMA.fieldNames())
    write_order_fact(paid, f"{work}/fact")
    return spark.read.schema(PAYMENT_FACT_SCHEMA).parquet(f"{work}/fact").select(*PAYMENT_FACT_SCHEMA.fieldNames())


# --- reference statements ------------------------------------------------------

SALES_CUBE_SQL = f"""
WITH fact AS ({ORDER_WIDE_FACT_SQL})
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in CUBE_DIMENSIONS)}) AS level,
       {', '.join(CUBE_DIMENSIONS)}, count(*) AS order_lines, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(sum(CASE WHEN regexp_full_match(sku_num, '-?[0-9]+') THEN coalesce(TRY_CAST(sku_num AS BIGINT), 0) ELSE 0 END) AS BIGINT) AS quantity,
       sum(split_total_amount) AS revenue
FROM fact GROUP BY CUBE ({', '.join(CUBE_DIMENSIONS)})
"""

USER_VALUE_TAGS_SQL = f"""
WITH fact AS ({ORDER_WIDE_FACT_SQL}),
users AS (
  SELECT user_id, count(DISTINCT order_id) AS orders, round(sum(split_total_amount), 2) AS amount, max(ts) AS last_order_ts
  FROM fact WHERE user_id IS NOT NULL GROUP BY user_id
),
tops AS (
  SELECT user_id, category3_id FROM (
    SELECT user_id, category3_id, round(sum(split_total_amount), 2) AS amount FROM fact WHERE category3_id IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, category3_id) = 1
)
SELECT u.*, t.category3_id AS top_category3_id,
       {', '.join(f"CAST(1 + floor(5 * (rank() OVER (ORDER BY {c}) - 1) / count(*) OVER ()) AS INTEGER) AS {n}" for n, c in (
           ("recency_score", "last_order_ts"), ("frequency_score", "orders"), ("value_score", "amount")))}
FROM users u LEFT JOIN tops t USING (user_id)
"""

ORDER_PAYMENT_FACT_SQL = f"""
WITH fact AS ({ORDER_WIDE_FACT_SQL}),
{decoded_changes_cte("trade_binlog", prefix="p_")},
pays AS (
  SELECT ts, msg_id, pos, {', '.join(f"json_extract_string(r, '$.{c}') AS {c}" for c in PAYMENT_COLUMNS)}
  FROM p_changes WHERE table_name = 'payment_info' AND sql_type = 'INSERT'
),
firsts AS (SELECT * FROM pays WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, msg_id, pos) = 1)
SELECT p.id AS payment_id, p.payment_type, p.payment_status, p.trade_no, coalesce(TRY_CAST(p.total_amount AS DOUBLE), 0.0) AS payment_amount,
       p.ts AS payment_ts, p.create_time AS payment_create_time, p.callback_time, {', '.join('f.' + c for c in ORDER_FACT_COLUMNS)}
FROM firsts p JOIN fact f ON p.order_id = f.order_id
"""
