"""Raw-layer jobs over landed change messages and other topics.

* ``binlog_decode`` / ``binlog_rejects``: decode change messages into change
  rows, and quarantine the ones that decode into nothing.
* ``binlog_route_tables``: the per-table archive of the raw layer.
* ``binlog_replay_from_time``: the decode started from a chosen position.
* ``binlog_column_changes``: per-column before/after audit view.
* ``raw_message_landing``: every topic archived unparsed by arrival day.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.times import second_text_to_timestamp, utc_date
from emporia.plans.changes_sql import decoded_changes_cte
from emporia.schemas import SHOP_TABLES
from emporia.session import run_dir, run_jobs
from emporia.sources import landed
from emporia.sources.binlog import decode_changes, reject_envelopes

log = logging.getLogger(__name__)


def binlog_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change row per changed database row, from trade and catalog messages."""
    return decode_changes(landed.change_messages(spark, data_dir))


def binlog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that decode into nothing, with the first reason that applies."""
    return reject_envelopes(landed.change_messages(spark, data_dir))


# --- per-table archive -----------------------------------------------------------

ARCHIVE_LEAD_COLUMNS = ["database", "table_name", "ts", "sql_type", "old"]


def archive_table(changes: DataFrame, table: str) -> DataFrame:
    """One shop table's changes with that table's own column list, all text."""
    return changes.where(F.col("table_name") == table).select(
        "database", "table_name", "ts", "sql_type", "old",
        *[F.col("row")[c].alias(c) for c in SHOP_TABLES[table]],
    )


def route_tables(changes: DataFrame, out_dir: str) -> DataFrame:
    """Write one stored table per database and table; return what was stored.

    Returns ``table_name, changes, columns``.  One pass writes the decoded
    rows partitioned by table; each table with its own column list is then
    built from its own partition.  The counts are at most one row per
    registered table.
    """
    spark = changes.sparkSession
    routed = f"{out_dir}/_routed"
    (changes.hint("rebalance", "database", "table_name").write.mode("overwrite")
     .partitionBy("database", "table_name").parquet(routed))
    decoded = spark.read.schema(changes.schema).parquet(routed)
    stored, writes = [], []
    for row in decoded.groupBy("database", "table_name").count().orderBy("database", "table_name").collect():
        path = f"{out_dir}/{row['database']}/{row['table_name']}"
        table = archive_table(decoded.where(F.col("database") == row["database"]),
                              row["table_name"])
        writes.append(lambda t=table, p=path: t.write.mode("overwrite").parquet(p))
        stored.append((row["table_name"], row["count"], table.columns))
    run_jobs(writes)
    return spark.createDataFrame(
        stored, "table_name string, changes bigint, columns array<string>")


def binlog_route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-table archive of decoded changes; returns one row per stored table."""
    changes = decode_changes(landed.change_messages(spark, data_dir))
    return route_tables(changes, run_dir(spark, "binlog_route_tables"))


# --- start positions -------------------------------------------------------------

def replay_window(messages: DataFrame, mode: str = "committed", start: str | None = None,
                  committed_msg_id: int | None = None) -> DataFrame:
    """The messages a change job reads for a start position.

    ``earliest``: everything; ``timestamp``: messages that arrived at or after
    ``start`` (UTC, ``yyyy-MM-dd HH:mm:ss``), whatever their change time;
    ``latest``: only messages arriving after the job starts, so none of the
    stored ones; ``committed`` (the default, also for unknown modes): the
    messages after the last processed ``committed_msg_id`` (all when nothing
    was processed yet).
    """
    if mode == "earliest":
        return messages
    if mode == "timestamp":
        if start is None:
            raise ValueError("the timestamp start mode needs a start time")
        start_ts = second_text_to_timestamp(F.lit(start))
        return messages.where(F.col("msg_time") >= start_ts)
    if mode == "latest":
        return messages.where(F.lit(False))
    if committed_msg_id is None:
        return messages
    return messages.where(F.col("msg_id") > F.lit(committed_msg_id))


def binlog_replay_from_time(spark: SparkSession, data_dir: str, mode: str = "timestamp",
                            start: str = "2026-03-05 00:00:00") -> DataFrame:
    """Trade change rows decoded from a chosen start position (default: a time)."""
    messages = replay_window(landed.trade_messages(spark, data_dir), mode, start)
    return decode_changes(messages).select("msg_id", "pos", "table_name", "sql_type", "ts", "id")


# --- column audit ----------------------------------------------------------------

def column_changes(changes: DataFrame) -> DataFrame:
    """One row per (change, column): before and after values and whether it changed.

    INSERT: before null, after the value.  DELETE: before the value, after
    null.  UPDATE: after the value; before is the earlier value when ``old``
    has the column (which may be null), else equal to after and unchanged.
    """
    cols = changes.select(
        "msg_id", "pos", "table_name", "id", "sql_type", "old",
        F.explode("row").alias("column_name", "value"),
    )
    in_old = F.coalesce(F.map_contains_key(F.col("old"), F.col("column_name")), F.lit(False))
    typ = F.col("sql_type")
    before = (
        F.when(typ == "INSERT", F.lit(None).cast("string"))
        .when(typ == "DELETE", F.col("value"))
        .when(in_old, F.col("old")[F.col("column_name")])
        .otherwise(F.col("value"))
    )
    after = F.when(typ == "DELETE", F.lit(None).cast("string")).otherwise(F.col("value"))
    updated = F.when(typ.isin("INSERT", "DELETE"), F.lit(True)).otherwise(in_old)
    return cols.select(
        "msg_id", "pos", "table_name", "id", "sql_type", "column_name",
        before.alias("before"), after.alias("after"), updated.alias("updated"),
    )


def binlog_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column before and after view of every decoded change."""
    return column_changes(decode_changes(landed.change_messages(spark, data_dir)))


# --- raw landing -----------------------------------------------------------------

RAW_TOPIC_TABLES = ["trade_binlog", "catalog_binlog", "app_log_raw"]


def land_raw(messages: DataFrame, path: str) -> None:
    """Store every non-null message value unchanged, partitioned by topic and UTC day."""
    (
        messages.where(F.col("value").isNotNull())
        .select("value", "topic", utc_date(F.col("msg_time")).alias("day"))
        .hint("rebalance", "topic", "day").write.mode("overwrite").partitionBy("topic", "day").parquet(path)
    )


def raw_message_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw messages of every topic by topic and day.

    Returns ``topic, day, messages, null_values``: values stored and null
    values (not stored), counted in one aggregation over the landed messages.
    """
    messages = None
    for name in RAW_TOPIC_TABLES:
        df = landed.read_messages(spark, f"{data_dir}/{name}.parquet")
        messages = df if messages is None else messages.unionByName(df)
    path = f"{run_dir(spark, 'raw_message_landing')}/raw"
    land_raw(messages, path)
    return (
        messages.groupBy("topic", utc_date(F.col("msg_time")).alias("day"))
        .agg(F.count("value").alias("messages"),
             (F.count(F.lit(1)) - F.count("value")).alias("null_values"))
    )


# --- reference statements ------------------------------------------------------

def _quoted(names) -> str:
    return ", ".join(f"'{n}'" for n in names)


BINLOG_REJECTS_SQL = f"""
WITH m AS (
  SELECT msg_id, topic, value FROM trade_binlog
  UNION ALL SELECT msg_id, topic, value FROM catalog_binlog
),
p AS (
  SELECT msg_id, topic, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN value::JSON END AS j
  FROM m
),
r AS (
  SELECT msg_id, topic, value, CASE
    WHEN j IS NULL THEN 'unparsable'
    WHEN json_type(j, '$.data') IS DISTINCT FROM 'ARRAY' OR json_array_length(j, '$.data') = 0
         OR list_contains(list_transform(json_extract(j, '$.data[*]'),
                                         lambda x: json_type(x) = 'OBJECT'), false)
      THEN 'no_data'
    WHEN json_extract_string(j, '$.database') IS DISTINCT FROM 'shopdb' THEN 'other_database'
    WHEN json_extract_string(j, '$.table') IS NULL
         OR json_extract_string(j, '$.table') NOT IN ({_quoted(SHOP_TABLES)}) THEN 'unknown_table'
    WHEN json_extract_string(j, '$.type') IS NULL
         OR json_extract_string(j, '$.type') NOT IN ('INSERT', 'UPDATE', 'DELETE')
      THEN 'unknown_type'
    WHEN json_type(j, '$.old') IS NOT NULL AND json_type(j, '$.old') <> 'NULL'
         AND (json_type(j, '$.old') <> 'ARRAY'
              OR json_array_length(j, '$.old') < json_array_length(j, '$.data'))
      THEN 'old_too_short'
  END AS reason
  FROM p
)
SELECT msg_id, topic, reason, value FROM r WHERE reason IS NOT NULL
"""

_BOTH_TABLES = ("(SELECT msg_id, value FROM trade_binlog "
                "UNION ALL SELECT msg_id, value FROM catalog_binlog) both_tables")

BINLOG_REPLAY_FROM_TIME_SQL = "WITH " + decoded_changes_cte(
    "(SELECT msg_id, value FROM trade_binlog "
    "WHERE msg_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00') recent", dedupe=False) + """
SELECT msg_id, pos, table_name, sql_type, ts, json_extract_string(r, '$.id') AS id
FROM changes
"""

BINLOG_COLUMN_CHANGES_SQL = "WITH " + decoded_changes_cte(_BOTH_TABLES, dedupe=False) + """,
cols AS (
  SELECT msg_id, pos, table_name, sql_type, r, o, unnest(json_keys(r)) AS column_name
  FROM changes
),
paths AS (SELECT *, '$."' || column_name || '"' AS path FROM cols)
SELECT msg_id, pos, table_name, json_extract_string(r, '$.id') AS id, sql_type, column_name,
       CASE WHEN sql_type = 'INSERT' THEN NULL
            WHEN sql_type = 'DELETE' THEN json_extract_string(r, path)
            WHEN o IS NOT NULL AND json_exists(o, path) THEN json_extract_string(o, path)
            ELSE json_extract_string(r, path) END AS before,
       CASE WHEN sql_type = 'DELETE' THEN NULL ELSE json_extract_string(r, path) END AS after,
       CASE WHEN sql_type IN ('INSERT', 'DELETE') THEN true
            ELSE coalesce(o IS NOT NULL AND json_exists(o, path), false) END AS updated
FROM paths
"""

RAW_MESSAGE_LANDING_SQL = """
WITH m AS (
  SELECT topic, msg_time, value FROM trade_binlog
  UNION ALL SELECT topic, msg_time, value FROM catalog_binlog
  UNION ALL SELECT topic, msg_time, value FROM app_log_raw
)
SELECT topic, CAST(msg_time AT TIME ZONE 'UTC' AS DATE) AS day, count(value) AS messages,
       count(*) - count(value) AS null_values
FROM m GROUP BY ALL
"""

BINLOG_ROUTE_TABLES_SQL = "WITH " + decoded_changes_cte(_BOTH_TABLES, dedupe=False) + """
SELECT table_name, count(*) AS changes,
       CASE table_name """ + "\n            ".join(
    f"WHEN '{t}' THEN [{', '.join(repr(c) for c in [*ARCHIVE_LEAD_COLUMNS, *cols])}]"
    for t, cols in SHOP_TABLES.items()) + """
       END AS columns
FROM changes GROUP BY table_name
"""


def as_map_sql(obj: str) -> str:
    """A JSON object as a text map (JSON null values kept as null)."""
    return (f"CASE WHEN {obj} IS NULL OR json_type({obj}) <> 'OBJECT' THEN NULL ELSE "
            f"map_from_entries(list_transform(json_keys({obj}), lambda k: "
            f"{{'key': k, 'value': json_extract_string({obj}, '$.\"' || k || '\"')}})) END")


BINLOG_DECODE_SQL = "WITH " + decoded_changes_cte(_BOTH_TABLES, dedupe=False) + f"""
SELECT msg_id, pos, 'shopdb' AS database, table_name, sql_type, ts,
       json_extract_string(r, '$.id') AS id, {as_map_sql('r')} AS row, {as_map_sql('o')} AS old
FROM changes
"""
