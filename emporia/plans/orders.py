"""Order jobs: from change messages to the wide order fact.

Flow: decode the inserted orders, lines and line coupons once; pair lines with
their order within 5 s of change time; attach the first coupon of each
line session; look up user, province and catalogue dimensions; write the fact
partitioned by day and publish it as JSON messages.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.times import second_text_to_timestamp
from emporia.operators.dimensions import DIMENSIONS
from emporia.operators.lookups import enrich_order_fact
from emporia.operators.order_joins import (
    coupon_inserts,
    detail_inserts,
    interval_join,
    order_inserts,
    order_table_inserts,
    session_join,
    unmatched_details,
)
from emporia.plans.changes_sql import decoded_changes_cte, second_text_ok
from emporia.plans.dimensions import dimension_select, read_snapshot, sync_dimensions
from emporia.schemas import ORDER_FACT_COLUMNS, ORDER_FACT_SCHEMA, ORDER_JOIN_COLUMNS
from emporia.session import run_dir
from emporia.sinks import files
from emporia.sinks.topics import publish_json, read_json_topic
from emporia.sources import landed


def lines_with_orders(trade: DataFrame, keep_order: bool = False) -> DataFrame:
    """Interval join of inserted lines and orders from trade change messages."""
    changes = order_table_inserts(trade)
    return interval_join(order_inserts(changes), detail_inserts(changes), keep_order=keep_order)


def lines_with_coupons(trade: DataFrame) -> DataFrame:
    """Interval-joined lines with the first coupon of their line session."""
    changes = order_table_inserts(trade)
    joined = interval_join(order_inserts(changes), detail_inserts(changes), keep_order=True)
    return session_join(joined, coupon_inserts(changes), "detail_id", "order_detail_id",
                        "coupon_id")


def sync_order_dimensions(spark: SparkSession, data_dir: str, work_dir: str) -> dict:
    """Sync the six dimensions into ``work_dir``; return their paths."""
    sources = {"trade_binlog": landed.trade_messages(spark, data_dir),
               "catalog_binlog": landed.catalog_messages(spark, data_dir)}
    return sync_dimensions(sources, f"{work_dir}/dimensions")


def build_order_fact(spark: SparkSession, data_dir: str, work_dir: str,
                     dimension_paths: dict | None = None) -> DataFrame:
    """The wide order fact (not yet stored) against stored dimension snapshots.

    Dimensions are synced into ``work_dir`` unless ``dimension_paths`` names
    snapshots already written.
    """
    paths = dimension_paths or sync_order_dimensions(spark, data_dir, work_dir)
    dims = {name: read_snapshot(spark, paths[name], DIMENSIONS[name]) for name in DIMENSIONS}
    sizes = {name: files.size_bytes(spark, paths[name]) for name in DIMENSIONS}
    trade = landed.trade_messages(spark, data_dir)
    return enrich_order_fact(lines_with_coupons(trade), dims, sizes)


def write_order_fact(fact: DataFrame, path: str, dynamic: bool = False) -> None:
    """Store the fact partitioned by ``dt``; ``dynamic`` replaces only the days present."""
    # Rebalanced by day: adaptive execution splits a busy day over several
    # tasks and merges small ones, so that a day gets few files.
    writer = fact.hint("rebalance", "dt").write.partitionBy("dt")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(path)


def read_order_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its declared column types (``dt`` stays text)."""
    return spark.read.schema(ORDER_FACT_SCHEMA).parquet(path).select(*ORDER_FACT_COLUMNS)


# --- queries -----------------------------------------------------------------

def order_detail_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inserted order line paired with its order when the change times
    lie within 5 s, with the core wide-fact columns."""
    return lines_with_orders(landed.trade_messages(spark, data_dir)).select(*ORDER_JOIN_COLUMNS)


def order_coupon_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined order lines with the first coupon of their 5 s event-time session."""
    return lines_with_coupons(landed.trade_messages(spark, data_dir)).select(
        "ts", "detail_id", "order_id", "sku_id", "order_price", "total_amount", "coupon_id", "dt")


def order_detail_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted order lines that no order joined within the bound, with why."""
    changes = order_table_inserts(landed.trade_messages(spark, data_dir))
    return unmatched_details(order_inserts(changes), detail_inserts(changes))


def order_wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole order job.

    Syncs the dimensions (which also quarantines undecodable trade and
    catalog messages under ``dimensions/_rejects``), builds the fact, stores
    it partitioned by day and publishes every row as a JSON message (null
    fields left out).  Returns the stored fact.
    """
    work = run_dir(spark, "order_wide_fact")
    write_order_fact(build_order_fact(spark, data_dir, work), f"{work}/fact")
    fact = read_order_fact(spark, f"{work}/fact")
    publish_json(fact, f"{work}/topic/dwd_order_detail")
    return fact


def order_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published wide-fact messages read back as a typed table."""
    work = run_dir(spark, "order_fact_table")
    fact = build_order_fact(spark, data_dir, work)
    topic = f"{work}/topic/dwd_order_detail"
    publish_json(fact, topic)
    return typed_order_fact(read_json_topic(spark, topic, ORDER_FACT_SCHEMA_TEXT))


# Published fact messages are read with every field as text, then typed.
ORDER_FACT_SCHEMA_TEXT = ", ".join(
    f"{c} {'bigint' if c == 'ts' else 'double' if t.simpleString() == 'double' else 'string'}"
    for c, t in ((f.name, f.dataType) for f in ORDER_FACT_SCHEMA.fields)
)


def typed_order_fact(parsed: DataFrame) -> DataFrame:
    """Times of the published fact as timestamps (UTC second text; else null)."""
    return parsed.withColumns({
        c: second_text_to_timestamp(F.col(c)) for c in ("create_time", "operate_time", "expire_time")
    })


def order_wide_fact_backfill(spark: SparkSession, data_dir: str,
                             first_dt: str = "20260304", last_dt: str = "20260305") -> DataFrame:
    """Rebuild the chosen days of the stored fact from the full change history.

    The stored fact is first written from the history, then the chosen day
    partitions are rebuilt and replaced; other days keep their files.
    Returns the stored rows of the chosen days.
    """
    work = run_dir(spark, "order_wide_fact_backfill")
    path = f"{work}/fact"
    dims = sync_order_dimensions(spark, data_dir, work)
    write_order_fact(build_order_fact(spark, data_dir, work, dims), path)
    backfill_order_fact(spark, data_dir, work, path, first_dt, last_dt, dims)
    stored = read_order_fact(spark, path)
    return stored.where(F.col("dt").between(first_dt, last_dt)).select(
        "ts", "detail_id", "order_id", "sku_id", "order_price", "user_id", "total_amount",
        "coupon_id", "user_login_name", "spu_name", "tm_name", "category3_name", "province_name",
        "dt")


def backfill_order_fact(spark: SparkSession, data_dir: str, work_dir: str, fact_path: str,
                        first_dt: str, last_dt: str, dimension_paths: dict | None = None) -> None:
    """Replace the ``[first_dt, last_dt]`` partitions of the stored fact only.

    Rerunning it writes the same rows into the same partitions, so the stored
    fact does not change.
    """
    fact = build_order_fact(spark, data_dir, work_dir, dimension_paths)
    fact.where(F.col("dt").between(first_dt, last_dt)).write.parquet(staged := f"{work_dir}/chosen-{uuid4().hex}")
    chosen = spark.read.schema(fact.schema).parquet(staged)
    write_order_fact(chosen, fact_path, dynamic=True)
    # Dynamic overwriting leaves days alone that have no rows now; they are overwritten with none.
    day = F.col("dt").cast("string").alias("dt")
    stored = spark.read.schema(fact.schema).parquet(fact_path).select(day).where(F.col("dt").between(first_dt, last_dt)).distinct()
    for row in stored.join(chosen.select(day).distinct(), "dt", "left_anti").collect():
        chosen.drop("dt").limit(0).write.mode("overwrite").parquet(f"{fact_path}/dt={row['dt']}")


# --- reference statements ------------------------------------------------------

def _money(expr: str) -> str:
    return f"COALESCE(TRY_CAST({expr} AS DOUBLE), 0.0)"


ORDER_DETAIL_UNMATCHED_SQL = "WITH " + decoded_changes_cte("trade_binlog") + """,
o AS (SELECT DISTINCT json_extract_string(r, '$.id') AS id, ts FROM changes
      WHERE table_name = 'order_info' AND sql_type = 'INSERT' AND json_extract_string(r, '$.id') IS NOT NULL),
d AS (SELECT json_extract_string(r, '$.id') AS detail_id, json_extract_string(r, '$.order_id') AS order_id, ts, msg_id, pos FROM changes
      WHERE table_name = 'order_detail' AND sql_type = 'INSERT'),
nearest AS (
  SELECT d.detail_id, d.order_id, d.ts, d.msg_id, d.pos,
         count(o.id) AS n_orders,
         arg_min(d.ts - o.ts, (abs(d.ts - o.ts), o.ts)) AS gap_ms,
         bool_or(abs(d.ts - o.ts) <= 5000) AS matched
  FROM d LEFT JOIN o ON d.order_id = o.id
  GROUP BY d.detail_id, d.order_id, d.ts, d.msg_id, d.pos
)
SELECT detail_id, order_id, ts,
       CASE WHEN n_orders = 0 THEN 'no_order' ELSE 'outside_bound' END AS reason,
       CASE WHEN n_orders = 0 THEN NULL ELSE gap_ms END AS gap_ms
FROM nearest WHERE coalesce(matched, false) = false
"""


def _session_rows_ctes(changes: str) -> str:
    """CTEs ending in ``session_rows``: interval-joined lines with their first coupon."""
    order_cols = ["province_id", "user_id", "order_status", "create_time", "operate_time",
                  "expire_time", "total_amount", "activity_reduce_amount",
                  "coupon_reduce_amount", "original_total_amount", "feight_fee"]
    line_cols = ["order_id", "sku_id", "sku_name", "sku_num", "source_type", "order_price",
                 "split_total_amount", "split_activity_amount", "split_coupon_amount"]
    o_fields = ", ".join(f"json_extract_string(r, '$.{c}') AS {c}" for c in order_cols)
    d_fields = ", ".join(f"json_extract_string(r, '$.{c}') AS {c}" for c in line_cols)
    money_o = ["total_amount", "activity_reduce_amount", "coupon_reduce_amount",
               "original_total_amount", "feight_fee"]
    money_d = ["order_price", "split_total_amount", "split_activity_amount",
               "split_coupon_amount"]
    payload = ["order_id", "sku_id", "sku_name", "sku_num", "order_price", "source_type",
               "province_id", "user_id", "order_status", "total_amount",
               "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
               "feight_fee", "split_total_amount", "split_activity_amount",
               "split_coupon_amount", "create_time", "operate_time", "expire_time", "dt"]
    packed = ", ".join(f"{c} := {c}" for c in ["ts", *payload])
    nulls = ", ".join(f"NULL AS {c}" for c in payload)
    return f"""
o AS (
  SELECT ts AS o_ts, json_extract_string(r, '$.id') AS id, {o_fields}
  FROM {changes} WHERE table_name = 'order_info' AND sql_type = 'INSERT'
),
d AS (
  SELECT ts AS d_ts, msg_id, pos, json_extract_string(r, '$.id') AS id, {d_fields}
  FROM {changes} WHERE table_name = 'order_detail' AND sql_type = 'INSERT'
),
lines AS (
  SELECT d.d_ts AS ts, d.msg_id, d.pos, d.id AS detail_id, o.id AS order_id, d.sku_id,
         d.sku_name, d.sku_num, {", ".join(f"{_money('d.' + c)} AS {c}" for c in money_d)},
         d.source_type, o.province_id, o.user_id, o.order_status,
         {", ".join(f"{_money('o.' + c)} AS {c}" for c in money_o)},
         o.create_time, o.operate_time, o.expire_time,
         strftime(strptime(o.create_time, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS dt
  FROM d JOIN o ON d.order_id = o.id AND d.d_ts BETWEEN o.o_ts - 5000 AND o.o_ts + 5000
  WHERE {second_text_ok('o.create_time')}
),
coupons AS (
  SELECT ts, msg_id, pos, json_extract_string(r, '$.order_detail_id') AS detail_id,
         json_extract_string(r, '$.coupon_id') AS coupon_id
  FROM {changes} WHERE table_name = 'order_detail_coupon' AND sql_type = 'INSERT'
),
events AS (
  SELECT detail_id, ts, msg_id, pos, 1 AS is_line, {", ".join(payload)}, NULL AS coupon_id
  FROM lines
  UNION ALL
  SELECT detail_id, ts, msg_id, pos, 0, {nulls}, coupon_id
  FROM coupons WHERE detail_id IS NOT NULL
),
gaps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY detail_id ORDER BY ts) > 5000
                 THEN 1 ELSE 0 END AS brk
  FROM events
),
sessions AS (
  SELECT *, sum(brk) OVER (PARTITION BY detail_id ORDER BY ts, brk DESC
                           ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
),
firsts AS (
  SELECT detail_id, session,
         arg_min(struct_pack({packed}), (ts, msg_id, pos)) FILTER (WHERE is_line = 1) AS line,
         arg_min(coupon_id, (ts, msg_id, pos)) FILTER (WHERE is_line = 0) AS coupon_id
  FROM sessions GROUP BY detail_id, session
),
session_rows AS (
  SELECT line.ts AS ts, detail_id, {", ".join(f"line.{c} AS {c}" for c in payload)}, coupon_id
  FROM firsts WHERE line IS NOT NULL
)"""


ORDER_DETAIL_INTERVAL_JOIN_SQL = (
    "WITH " + decoded_changes_cte("trade_binlog") + "," + _session_rows_ctes("changes") + """
SELECT ts, detail_id, order_id, sku_id, sku_name, sku_num, order_price, source_type,
       province_id, user_id, order_status, total_amount, activity_reduce_amount,
       coupon_reduce_amount, original_total_amount, feight_fee, split_total_amount,
       split_activity_amount, split_coupon_amount, create_time, operate_time, expire_time, dt
FROM lines
""")

ORDER_COUPON_SESSION_JOIN_SQL = (
    "WITH " + decoded_changes_cte("trade_binlog") + "," + _session_rows_ctes("changes") + """
SELECT ts, detail_id, order_id, sku_id, order_price, total_amount, coupon_id, dt
FROM session_rows
""")


def _order_fact_sql() -> str:
    dims = {name: dimension_select(spec, "t_changes" if spec.table == "user_info"
                                   else "c_changes")
            for name, spec in DIMENSIONS.items()}
    dim_ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in dims.items())
    return ("WITH " + decoded_changes_cte("trade_binlog", prefix="t_") + ","
            + decoded_changes_cte("catalog_binlog", prefix="c_") + ","
            + _session_rows_ctes("t_changes") + ",\n" + dim_ctes + """
SELECT f.ts, f.detail_id, f.order_id, f.sku_id, f.sku_name, f.sku_num, f.order_price,
       f.source_type, f.province_id, f.user_id, f.order_status, f.total_amount,
       f.activity_reduce_amount, f.coupon_reduce_amount, f.original_total_amount, f.feight_fee,
       f.split_total_amount, f.split_activity_amount, f.split_coupon_amount, f.create_time,
       f.operate_time, f.expire_time, f.coupon_id,
       p.name AS province_name, p.area_code AS province_area_code,
       p.iso_code AS province_iso_code, p.iso_3166_2 AS province_3166_2_code,
       u.birthday AS user_birthday, u.gender AS user_gender, u.login_name AS user_login_name,
       k.spu_id, k.tm_id, k.category3_id, s.spu_name, t.tm_name, c.name AS category3_name,
       f.dt
FROM session_rows f
LEFT JOIN dim_user u ON f.user_id = u.id
LEFT JOIN dim_province p ON f.province_id = p.id
LEFT JOIN dim_sku k ON f.sku_id = k.id
LEFT JOIN dim_spu s ON k.spu_id = s.id
LEFT JOIN dim_trademark t ON k.tm_id = t.id
LEFT JOIN dim_category3 c ON k.category3_id = c.id
""")


ORDER_WIDE_FACT_SQL = _order_fact_sql()


ORDER_WIDE_FACT_BACKFILL_SQL = (
    "SELECT ts, detail_id, order_id, sku_id, order_price, user_id, total_amount, coupon_id, "
    "user_login_name, spu_name, tm_name, category3_name, province_name, dt FROM ("
    + ORDER_WIDE_FACT_SQL + ") fact WHERE dt BETWEEN '20260304' AND '20260305'"
)

ORDER_FACT_TABLE_SQL = (
    "SELECT * REPLACE ("
    + ", ".join(f"CASE WHEN {second_text_ok(c)} THEN strptime({c}, '%Y-%m-%d %H:%M:%S') END AS {c}"
                for c in ("create_time", "operate_time", "expire_time"))
    + ") FROM (" + ORDER_WIDE_FACT_SQL + ") fact"
)
