"""Traffic metric jobs over the routed event logs.

* ``app_pv_10min``: action events per app and 10-minute window, appended to a
  relational metric table.
* ``page_view_10min``: the same count over page views.
* ``daily_uv``: exact distinct users per day, upserted into a keyed store.
* ``daily_uv_approx``: the approximate count with bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators.metrics import (
    daily_distinct_users,
    daily_distinct_users_approx,
    uv_key_rows,
    windowed_counts,
    with_event_time,
)
from emporia.plans.events import EVENT_FACT_CTE, action_log, page_view_log
from emporia.session import run_dir
from emporia.sinks.keyed import KeyedTable
from emporia.sinks.relational import append_rows, read_rows


def app_pv_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action events per app in 10-minute tumbling windows, appended to a metric table."""
    counts = windowed_counts(with_event_time(action_log(spark, data_dir)))
    table = f"{run_dir(spark, 'app_pv_10min')}/app_pv_10min"
    append_rows(counts, table)
    return read_rows(spark, table)


def page_view_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per app in 10-minute tumbling windows."""
    return windowed_counts(with_event_time(page_view_log(spark, data_dir)))


def daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per day as key/field/value rows upserted into a keyed store."""
    rows = uv_key_rows(daily_distinct_users(with_event_time(action_log(spark, data_dir))))
    store = KeyedTable(spark, run_dir(spark, "daily_uv"), keys=["key", "field"])
    store.upsert(rows, batch_id=0)
    return store.read()


def daily_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per day (relative error well under 5%)."""
    return daily_distinct_users_approx(with_event_time(action_log(spark, data_dir)))


# --- reference statements ------------------------------------------------------

_TIMED_SQL = r"""
timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_time_stamp,
                                     '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?')
                   AND try_strptime(substr(event_time_stamp, 1, 19), '%Y-%m-%d %H:%M:%S')
                       IS NOT NULL
              THEN epoch_ms(strptime(substr(event_time_stamp, 1, 19), '%Y-%m-%d %H:%M:%S'))
                   + CASE WHEN length(event_time_stamp) > 20
                          THEN CAST(rpad(substr(event_time_stamp, 21), 3, '0') AS BIGINT)
                          ELSE 0 END
         END AS t_ms
  FROM routed
)"""


def _over(route: str) -> str:
    return ("WITH " + EVENT_FACT_CTE + f",\nrouted AS (SELECT * FROM fact WHERE route = '{route}'),"
            + _TIMED_SQL)


def _windowed(route: str) -> str:
    return _over(route) + """
SELECT app_name, make_timestamp(w * 600000000) AS start_time,
       make_timestamp((w + 1) * 600000000) AS end_time, count(*) AS pv
FROM (SELECT app_name, floor(t_ms / 600000)::BIGINT AS w FROM timed WHERE t_ms IS NOT NULL)
GROUP BY app_name, w
"""


APP_PV_10MIN_SQL = _windowed("action")
PAGE_VIEW_10MIN_SQL = _windowed("page_view")

DAILY_UV_SQL = _over("action") + """
SELECT 'dws_core_point:' || strftime(day, '%Y%m%d') AS key, 'uv' AS field,
       CAST(count(DISTINCT user_id) AS VARCHAR) AS value
FROM (SELECT CAST(make_timestamp(t_ms * 1000) AS DATE) AS day, user_id FROM timed
      WHERE t_ms IS NOT NULL)
GROUP BY day
"""
