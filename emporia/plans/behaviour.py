"""Jobs on the behaviour of visitors and buyers, from the tracking events.

* ``visit_sessions``: visits with length, page views, products, source and payment.
* ``purchase_funnel``: how many visitors get from an exposure to a payment each day.
* ``order_moment_features``: what a user did before each order, for model training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.times import flexible_text_to_timestamp
from emporia.operators.behaviour import daily_funnel, submission_features, visits
from emporia.operators.event_log import event_route
from emporia.plans.event_topic import TOPIC_EVENTS_CTE, topic_events
from emporia.plans.events import event_fact_cte
from emporia.sources import landed
from emporia.sources.binlog import as_one, evaluate_once


def timed_visits_input(log: DataFrame) -> DataFrame:
    """Tracking rows with their time ``t`` in epoch ms and their route; rows without a time are dropped."""
    timed = evaluate_once(log, t=F.unix_millis(flexible_text_to_timestamp(F.col("time"))))
    return timed.where(F.col("t").isNotNull()).withColumn("route", event_route())


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's events grouped into visits by 30 minutes without an event."""
    return visits(timed_visits_input(landed.action_log(spark, data_dir)))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily number of visitors who reach each stage from an exposure to a payment."""
    return daily_funnel(timed_visits_input(landed.action_log(spark, data_dir)))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Events of the raw topic that belong to a user and have a time; each message text counts once."""
    columns = ["user_id", "event_time", "event", "route", "spu_id"]
    events = topic_events(messages, keep=("value",)).where((F.col("user_id") != "") & (F.col("event_time") != 0))
    first = events.groupBy(F.sha2("value", 256).alias("_text"), *columns).agg(F.min("msg_id").alias("msg_id"))
    return as_one(first.select("msg_id", *columns))


def order_moment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over the hour and day before each order submission of a user."""
    return submission_features(first_deliveries(landed.event_messages(spark, data_dir)))


# --- reference statements ------------------------------------------------------

# timed(<tracking columns>, t): tracking rows that have a time, in epoch ms.
TIMED_CTE = r"""
timed AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?')
                        AND try_strptime(substr(time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
                   THEN epoch_ms(strptime(substr(time, 1, 19), '%Y-%m-%d %H:%M:%S'))
                        + CASE WHEN length(time) > 20 THEN CAST(rpad(substr(time, 21), 3, '0') AS BIGINT) ELSE 0 END
              END AS t
    FROM user_action_log) WHERE t IS NOT NULL
)"""

VISIT_SESSIONS_SQL = "WITH " + TIMED_CTE + """,
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY distinct_id ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS begins FROM timed
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY distinct_id ORDER BY t, begins DESC ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT distinct_id, make_timestamp(min(t) * 1000) AS visit_start, make_timestamp(max(t) * 1000) AS visit_end, count(*) AS events,
       count(*) FILTER (event IN ('activity_pageview', '$pageview', '$MPViewScreen', '$AppViewScreen')) AS page_views,
       count(DISTINCT commodity_id) AS products,
       arg_min(utm_source, (t, utm_source)) FILTER (utm_source IS NOT NULL) AS source,
       coalesce(bool_or(event = 'PayOrder'), false) AS paid
FROM numbered GROUP BY distinct_id, visit
"""

PURCHASE_FUNNEL_SQL = "WITH " + TIMED_CTE + """,
staged AS (
  SELECT DISTINCT CAST(make_timestamp(t * 1000) AS DATE) AS day, distinct_id AS v, t,
         list_position(['ProductExposure', 'AddToCart', 'SubmitOrder', 'PayOrder'], event) AS stage
  FROM timed WHERE event IN ('ProductExposure', 'AddToCart', 'SubmitOrder', 'PayOrder')
),
r1 AS (SELECT day, v, min(t) AS t FROM staged WHERE stage = 1 GROUP BY ALL),
r2 AS (SELECT s.day, s.v, min(s.t) AS t FROM staged s JOIN r1 r ON s.day = r.day AND s.v = r.v AND s.stage = 2 AND s.t >= r.t GROUP BY ALL),
r3 AS (SELECT s.day, s.v, min(s.t) AS t FROM staged s JOIN r2 r ON s.day = r.day AND s.v = r.v AND s.stage = 3 AND s.t >= r.t GROUP BY ALL),
r4 AS (SELECT s.day, s.v, min(s.t) AS t FROM staged s JOIN r3 r ON s.day = r.day AND s.v = r.v AND s.stage = 4 AND s.t >= r.t GROUP BY ALL),
reached AS (SELECT 1 AS stage, day FROM r1 UNION ALL SELECT 2, day FROM r2 UNION ALL SELECT 3, day FROM r3 UNION ALL SELECT 4, day FROM r4),
counts AS (
  SELECT d.day, s.stage, s.event, (SELECT count(*) FROM reached r WHERE r.day = d.day AND r.stage = s.stage) AS visitors
  FROM (SELECT DISTINCT day FROM staged) d,
       (VALUES (1, 'ProductExposure'), (2, 'AddToCart'), (3, 'SubmitOrder'), (4, 'PayOrder')) s(stage, event)
)
SELECT *, visitors / nullif(max(visitors) FILTER (stage = 1) OVER (PARTITION BY day), 0) AS rate FROM counts
"""

ORDER_MOMENT_FEATURES_SQL = "WITH " + TOPIC_EVENTS_CTE + """,
good_events AS (SELECT * FROM topic_events WHERE reason IS NULL
                QUALIFY row_number() OVER (PARTITION BY value ORDER BY msg_id) = 1),
""" + event_fact_cte("good_events", keep="a.msg_id,") + """,
e AS (SELECT * FROM fact WHERE user_id <> '' AND event_time <> 0)
SELECT o.msg_id, o.user_id, o.event_time,
       count(e.msg_id) FILTER (e.event_time >= o.event_time - 3600000) AS events_1h,
       count(e.msg_id) FILTER (e.event_time >= o.event_time - 86400000 AND e.route = 'page_view') AS page_views_24h,
       count(e.msg_id) FILTER (e.event_time >= o.event_time - 86400000 AND e.event = 'AddToCart') AS carts_24h,
       count(DISTINCT e.spu_id) FILTER (e.event_time >= o.event_time - 86400000) AS products_24h,
       o.event_time - max(e.event_time) FILTER (e.event = 'PayOrder') AS since_payment_ms
FROM e o LEFT JOIN e ON e.user_id = o.user_id AND e.event_time < o.event_time
WHERE o.event = 'SubmitOrder' GROUP BY o.msg_id, o.user_id, o.event_time
"""
