"""Tracking-event jobs: normalise, name, route and split the flat event log.

``event_log_route`` is the whole job: it reads the event log once, adds event
names from the dictionary, writes the action, exposure and page-view logs as
separate outputs (one write partitioned by route) and returns all rows with
their route.  The other functions expose single steps and feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.cleanse import integer_text, keep_any_non_empty
from emporia.functions.times import flexible_text_to_timestamp
from emporia.operators.event_log import event_fact, load_dictionary, with_route
from emporia.operators.url_params import url_parameters
from emporia.schemas import ACTION_LOG_COLUMNS, EVENT_FACT_COLUMNS, PRESET_COLUMNS
from emporia.session import run_dir, table_path
from emporia.sinks import files
from emporia.sinks.topics import publish_json, read_json_topic
from emporia.sources import csv_json, landed

# Business identifiers an event must carry at least one of to be analysed.
BUSINESS_ID_COLUMNS = ["user_id", "commodity_id", "store_id"]


def normalized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_path = table_path(data_dir, "event_dictionary_lines")
    return event_fact(landed.action_log(spark, data_dir), landed.dictionary_lines(spark, data_dir),
                      lines_bytes=files.size_bytes(spark, lines_path))


def routed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_route(normalized_events(spark, data_dir))


def event_fact_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 43-column event fact with clean names, event time and event names."""
    return normalized_events(spark, data_dir)


def event_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current name of each event code from the dictionary lines."""
    return load_dictionary(landed.dictionary_lines(spark, data_dir))


def _route(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    return routed_events(spark, data_dir).where(F.col("route") == route).select(
        *EVENT_FACT_COLUMNS)


def action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """User action events: neither exposures nor page views."""
    return _route(spark, data_dir, "action")


def exposure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and banner exposure events."""
    return _route(spark, data_dir, "exposure")


def page_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page and screen view events."""
    return _route(spark, data_dir, "page_view")


def write_routed(events: DataFrame, out_dir: str) -> str:
    """One pass over the events writes the three logs, one folder per route."""
    path = f"{out_dir}/event_logs"
    events.write.mode("overwrite").partitionBy("route").parquet(path)
    return path


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """The stored logs of all routes; no rows if none were written."""
    schema = ", ".join(f"{c} {'bigint' if c == 'event_time' else 'string'}" for c in ["route", *EVENT_FACT_COLUMNS])
    return spark.read.schema(schema).parquet(path).select("route", *EVENT_FACT_COLUMNS)


def event_log_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole tracking-event job; returns every stored row with its route."""
    path = write_routed(routed_events(spark, data_dir), run_dir(spark, "event_log_route"))
    return read_routed(spark, path)


def url_params_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of the URL query strings of tracking events, per distinct URL."""
    return url_parameters(landed.action_log(spark, data_dir))


def event_log_non_empty_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking events carrying at least one business identifier, unchanged."""
    return keep_any_non_empty(landed.action_log(spark, data_dir), BUSINESS_ID_COLUMNS)


def csv_to_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported tracking rows as one JSON object per event (empty values left out).

    The tracking rows are exported as CSV files with a header row, read back
    as text columns and converted, the feed path of the raw event topic.
    """
    export = f"{run_dir(spark, 'csv_to_json_events')}/export"
    csv_json.write_export_csv(landed.action_log(spark, data_dir), export)
    rows = csv_json.read_export_csv(spark, export, ACTION_LOG_COLUMNS)
    return csv_json.rows_to_json_objects(rows)


def route_json_events(messages: DataFrame, dictionary_lines: DataFrame, out_dir: str) -> DataFrame:
    """Split raw JSON event messages (``value``) into the three logs under ``out_dir``.

    Messages that are no JSON object, or hold an object or array in place of a
    text, are stored unchanged under ``rejects``.
    """
    parsed = csv_json.parse_json_events(messages.select("value"), ACTION_LOG_COLUMNS, presets=PRESET_COLUMNS)
    parsed.where(~F.col("accepted")).select("value").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    events = parsed.where("accepted").drop("value", "accepted")
    path = write_routed(with_route(event_fact(events, dictionary_lines)), out_dir)
    return read_routed(messages.sparkSession, path)


def json_event_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracking-event job fed from the raw event topic instead of the flat table."""
    return route_json_events(landed.event_messages(spark, data_dir), landed.dictionary_lines(spark, data_dir),
                             run_dir(spark, "json_event_route"))


def csv_to_json_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported tracking rows packed into JSON arrays per app.

    ``pack`` numbers the arrays of an app, each of about ``PACK_ROWS`` rows;
    columns and key (``app_name``, ``pack``) are the same however busy an app is.
    """
    return csv_json.rows_to_json_arrays(landed.action_log(spark, data_dir), "app_name")


def json_array_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of JSON arrays split into one JSON object per line.

    The arrays are the packed export of the tracking rows, written as text
    lines and read back as files.
    """
    folder = f"{run_dir(spark, 'json_array_explode')}/arrays"
    csv_to_json_packs(spark, data_dir).select(F.col("json").alias("value")) \
        .write.mode("overwrite").text(folder)
    return csv_json.explode_json_arrays(spark.read.text(folder))


# Published action log messages are read back with these fields typed.
ACTION_TABLE_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'event_time' else 'string'}" for c in EVENT_FACT_COLUMNS
)


def typed_action_table(messages: DataFrame) -> DataFrame:
    """The action log as a typed table: event time and quantity parsed."""
    return messages.select(
        "event", "user_id", "app_name", "event_time",
        flexible_text_to_timestamp(F.col("event_time_stamp")).alias("event_time_ts"),
        "spu_id",
        integer_text(F.col("spu_quantity")).alias("spu_quantity_n"),
    )


def action_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published action log messages exposed as a typed SQL table ``action_log``."""
    topic = f"{run_dir(spark, 'action_log_table')}/topic/dwd_user_action_log"
    publish_json(action_log(spark, data_dir), topic)
    table = typed_action_table(read_json_topic(spark, topic, ACTION_TABLE_SCHEMA))
    table.createOrReplaceTempView("action_log")
    return table


# --- reference statements ------------------------------------------------------

_DICTIONARY_SQL = r"""
dict_lines AS (SELECT line_no, string_split(line, ',') AS f FROM event_dictionary_lines),
dict_entries AS (
  SELECT regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS event,
         regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS event_name, line_no
  FROM dict_lines WHERE len(f) >= 2
),
dictionary AS (
  SELECT event, arg_max(event_name, line_no) AS event_name, max(line_no) AS line_no
  FROM dict_entries WHERE event <> '' GROUP BY event
)"""

EVENT_DICTIONARY_LOAD_SQL = "WITH " + _DICTIONARY_SQL + "\nSELECT * FROM dictionary"

_MILLIS_OK = (
    r"(regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') "
    r"AND try_strptime(substr(time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

def event_fact_cte(source: str = "user_action_log", keep: str = "") -> str:
    """CTEs ending in ``fact``: the routed event fact of ``source``, led by its columns ``keep``."""
    return _DICTIONARY_SQL + f""",
fact AS (
  SELECT {keep} a.event, d.event_name, a.user_id, a.distinct_id,
         CASE WHEN {_MILLIS_OK}
              THEN epoch_ms(strptime(substr(time, 1, 19), '%Y-%m-%d %H:%M:%S'))
                   + CAST(substr(time, 21, 3) AS BIGINT)
              ELSE 0 END AS event_time,
         a.time AS event_time_stamp, a.app_name, a.app_version, a.is_login, a.is_vip, a.wifi,
         a.page_title, a.page_type, a.platform_type, a.store_id, a.store_name, a.supplier_id,
         a.supplier_name, a.room_id, a.room_name, a.vip_level, a.lib, a.browser,
         a.browser_version, a.carrier, a.province, a.city, a.country, a.os, a.os_version,
         a.model, a.utm_campaign, a.utm_content, a.utm_matching_type, a.utm_medium,
         a.utm_source, a.utm_term, a.url, a.referrer, a.scene, a.commodity_id AS spu_id,
         a.commodity_name AS spu_name, a.commodity_quantity AS spu_quantity,
         CASE WHEN a.event IN ('ProductExposure', 'banner_exposure') THEN 'exposure'
              WHEN a.event IN ('activity_pageview', '$pageview', '$MPViewScreen',
                               '$AppViewScreen') THEN 'page_view'
              ELSE 'action' END AS route
  FROM {source} a LEFT JOIN dictionary d ON a.event = d.event
)"""


EVENT_FACT_CTE = event_fact_cte()

EVENT_FACT_NORMALIZE_SQL = "WITH " + EVENT_FACT_CTE + "\nSELECT * EXCLUDE (route) FROM fact"
EVENT_LOG_ROUTE_SQL = "WITH " + EVENT_FACT_CTE + "\nSELECT * FROM fact"
ACTION_LOG_SQL = "WITH " + EVENT_FACT_CTE + "\nSELECT * EXCLUDE (route) FROM fact WHERE route = 'action'"
EXPOSURE_LOG_SQL = (
    "WITH " + EVENT_FACT_CTE + "\nSELECT * EXCLUDE (route) FROM fact WHERE route = 'exposure'")
PAGE_VIEW_LOG_SQL = (
    "WITH " + EVENT_FACT_CTE + "\nSELECT * EXCLUDE (route) FROM fact WHERE route = 'page_view'")

URL_PARAMS_EXPLODE_SQL = r"""
WITH urls AS (
  SELECT url, count(*) AS rows FROM user_action_log WHERE contains(url, '?') GROUP BY url
),
parts AS (
  SELECT url, rows, unnest(string_split(substr(url, strpos(url, '?') + 1), '&')) AS part,
         unnest(range(1, len(string_split(substr(url, strpos(url, '?') + 1), '&')) + 1)) AS pos
  FROM urls
)
SELECT url, split_part(part, '=', 1) AS name,
       arg_max(substr(part, strpos(part, '=') + 1), pos) AS value, any_value(rows) AS rows
FROM parts WHERE contains(part, '=')
GROUP BY url, split_part(part, '=', 1)
"""

EVENT_LOG_NON_EMPTY_FILTER_SQL = """
SELECT * FROM user_action_log
WHERE coalesce(user_id, '') <> '' OR coalesce(commodity_id, '') <> ''
   OR coalesce(store_id, '') <> ''
"""

ACTION_LOG_TABLE_SQL = "WITH " + EVENT_FACT_CTE + r"""
SELECT event, user_id, app_name, event_time,
       CASE WHEN regexp_full_match(event_time_stamp,
                                   '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?')
                 AND try_strptime(substr(event_time_stamp, 1, 19), '%Y-%m-%d %H:%M:%S')
                     IS NOT NULL
            THEN make_timestamp((epoch_ms(strptime(substr(event_time_stamp, 1, 19),
                                                   '%Y-%m-%d %H:%M:%S'))
                   + CASE WHEN length(event_time_stamp) > 20
                          THEN CAST(rpad(substr(event_time_stamp, 21), 3, '0') AS BIGINT)
                          ELSE 0 END) * 1000)
       END AS event_time_ts,
       spu_id,
       CASE WHEN regexp_full_match(spu_quantity, '[+-]?[0-9]+')
            THEN TRY_CAST(spu_quantity AS BIGINT) END AS spu_quantity_n
FROM fact WHERE route = 'action'
"""
