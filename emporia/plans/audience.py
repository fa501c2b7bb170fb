"""Jobs on the shop's audience: retention, campaign credit, identities and privacy.

* ``visitor_retention``: how many new visitors of a day come back on later days.
* ``order_attribution``: the campaign that last brought an order's buyer.
* ``identity_mapping``: which devices, accounts and visitor ids are one person.
* ``account_erasure``: the change archive without personal data of deleted accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.cleanse import amount
from emporia.operators.app_log import parse_records
from emporia.operators.audience import identities, last_touches, retention
from emporia.operators.erasure import PERSONAL, erase_accounts
from emporia.plans.behaviour import TIMED_CTE, timed_visits_input
from emporia.plans.binlog import as_map_sql
from emporia.plans.changes_sql import decoded_changes_cte
from emporia.session import run_dir
from emporia.sources import landed
from emporia.sources.binlog import change_order, decode_changes, table_changes


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by first day, and how many of them return on each later day."""
    return retention(timed_visits_input(landed.action_log(spark, data_dir)))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the last campaign touch of its buyer before it, however old."""
    inserts = table_changes(landed.trade_messages(spark, data_dir), "order_info", ["id", "user_id", "total_amount"], types=["INSERT"])
    first = inserts.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by(F.struct("user_id", "ts", "total_amount"), change_order()).alias("_first"))
    orders = first.select(F.col("id").alias("order_id"), "_first.user_id", F.col("_first.ts").alias("order_ts"),
                          amount(F.col("_first.total_amount")).alias("total_amount"))
    log = landed.action_log(spark, data_dir).where((F.col("user_id") != "") & (F.col("utm_source") != ""))
    return last_touches(orders, timed_visits_input(log))


def identity_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every device, user and visitor id of the app log and the tracking log."""
    records = parse_records(landed.app_log_messages(spark, data_dir)).where(F.col("_ok") & F.col("_common").isNotNull())
    devices = records.select(F.col("_common")["mid"].alias("device"), F.col("_common")["uid"].alias("user"))
    log = landed.action_log(spark, data_dir)
    return identities(devices, log.select(F.col("user_id").alias("user"), F.col("distinct_id").alias("visitor")))


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trade archive without personal data of deleted accounts; return its change rows."""
    archive = f"{run_dir(spark, 'account_erasure')}/trade_binlog"
    erase_accounts(landed.trade_messages(spark, data_dir)).write.parquet(archive)
    return decode_changes(landed.read_messages(spark, archive)).drop("database")


# --- reference statements ------------------------------------------------------

VISITOR_RETENTION_SQL = "WITH " + TIMED_CTE + """,
active AS (SELECT DISTINCT distinct_id, CAST(make_timestamp(t * 1000) AS DATE) AS day FROM timed),
firsts AS (SELECT distinct_id, min(day) AS first_day FROM active GROUP BY distinct_id),
sizes AS (SELECT first_day, count(*) AS new_visitors FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS day_number, new_visitors, count(*) AS returned, count(*) / new_visitors AS rate
FROM active JOIN firsts USING (distinct_id) JOIN sizes USING (first_day)
GROUP BY first_day, day, new_visitors
"""

ORDER_ATTRIBUTION_SQL = "WITH " + decoded_changes_cte("trade_binlog") + ",\n" + TIMED_CTE + """,
inserted AS (
  SELECT json_extract_string(r, '$.id') AS order_id, json_extract_string(r, '$.user_id') AS user_id, ts AS order_ts,
         coalesce(TRY_CAST(json_extract_string(r, '$.total_amount') AS DOUBLE), 0.0) AS total_amount, msg_id, pos
  FROM changes WHERE table_name = 'order_info' AND sql_type = 'INSERT'
),
orders_once AS (
  SELECT * FROM inserted WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_ts NULLS FIRST, msg_id, pos) = 1
)
SELECT order_id, o.user_id, order_ts, total_amount, make_timestamp(t * 1000) AS touch_time, utm_source, utm_medium, utm_campaign
FROM orders_once o LEFT JOIN timed e ON e.user_id = o.user_id AND e.user_id <> '' AND e.utm_source <> '' AND e.t <= o.order_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY t DESC, utm_source NULLS FIRST, utm_medium NULLS FIRST, utm_campaign NULLS FIRST) = 1
"""


def _cleaned_sql(entries: str) -> str:
    """A text map with the personal columns of a deleted account's row set to null."""
    personal = " OR ".join(f"(table_name = '{table}' AND e.key IN ({', '.join(repr(c) for c in columns)}))" for table, (_, columns) in PERSONAL.items())
    return (f"CASE WHEN account IS NULL OR {entries} IS NULL THEN {entries} ELSE map_from_entries(list_transform(map_entries({entries}), "
            f"lambda e: {{'key': e.key, 'value': CASE WHEN {personal} THEN NULL ELSE e.value END}})) END")


ACCOUNT_ERASURE_SQL = "WITH " + decoded_changes_cte("trade_binlog") + "," + decoded_changes_cte("trade_binlog", dedupe=False, prefix="all_") + f""",
deleted AS (
  SELECT account FROM (
    SELECT json_extract_string(r, '$.id') AS account, sql_type, ts, msg_id, pos FROM changes WHERE table_name = 'user_info')
  WHERE account IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account ORDER BY ts DESC, msg_id DESC, pos DESC) = 1 AND sql_type = 'DELETE'
),
rows AS (
  SELECT msg_id, pos, table_name, sql_type, ts, json_extract_string(r, '$.id') AS id, {as_map_sql('r')} AS new_row, {as_map_sql('o')} AS old_row,
         CASE table_name WHEN 'user_info' THEN json_extract_string(r, '$.id') WHEN 'order_info' THEN json_extract_string(r, '$.user_id') END AS owner
  FROM all_changes
)
SELECT msg_id, pos, table_name, sql_type, ts, id, {_cleaned_sql('new_row')} AS row, {_cleaned_sql('old_row')} AS old
FROM rows LEFT JOIN deleted ON account = owner
"""
