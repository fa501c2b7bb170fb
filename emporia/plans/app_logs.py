"""App log jobs: nested app log messages to start, display and page logs.

``app_log_split`` is the whole job: it parses the messages once (persisted
for the three outputs), writes the start, display and page logs as separate
tables, quarantines records that cannot be classified, and returns the three
logs in one keyed layout.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.app_log import (
    display_rows,
    nested_parts,
    page_rows,
    parse_records,
    rejected_records,
    start_rows,
)
from emporia.session import run_dir
from emporia.sources import landed


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(landed.app_log_messages(spark, data_dir))


def start_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per app start record."""
    return start_rows(_parsed(spark, data_dir))


def display_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per product or banner display of an app page record."""
    return display_rows(_parsed(spark, data_dir))


def page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per app page record."""
    return page_rows(_parsed(spark, data_dir))


def app_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """App log messages that cannot be classified, with a reason."""
    return rejected_records(_parsed(spark, data_dir))


def app_log_nested_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested parts of app log records as text and typed values."""
    return nested_parts(_parsed(spark, data_dir))


def write_app_logs(messages: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse once, write start/display/page logs and the quarantine; return paths."""
    parsed = parse_records(messages).persist(StorageLevel.MEMORY_AND_DISK)
    paths = {}
    try:
        for name, rows in (("dwd_start_log", start_rows(parsed)),
                           ("dwd_display_log", display_rows(parsed)),
                           ("dwd_page_log", page_rows(parsed)),
                           ("rejects", rejected_records(parsed))):
            path = f"{out_dir}/{name}"
            rows.write.mode("overwrite").parquet(path)
            paths[name] = path
    finally:
        parsed.unpersist()
    return paths


def read_split(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The three stored logs in the keyed layout of ``split_rows``."""
    start = spark.read.parquet(paths["dwd_start_log"]).select(
        F.lit("start").alias("log_type"), "msg_id", F.lit(0).alias("pos"), "ts", "mid", "uid",
        F.lit(None).cast("string").alias("page_id"))
    display = spark.read.parquet(paths["dwd_display_log"]).select(
        F.lit("display").alias("log_type"), "msg_id", "pos", "ts", "mid", "uid", "page_id")
    page = spark.read.parquet(paths["dwd_page_log"]).select(
        F.lit("page").alias("log_type"), "msg_id", F.lit(0).alias("pos"), "ts", "mid", "uid",
        "page_id")
    return start.unionByName(display).unionByName(page)


def app_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole app log job; returns the stored start, display and page rows."""
    paths = write_app_logs(landed.app_log_messages(spark, data_dir), run_dir(spark, "app_log_split"))
    return read_split(spark, paths)



# --- reference statements ------------------------------------------------------

_COMMON = ["ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc"]


def _text(path: str) -> str:
    """The text rule: strings as they are, other values as compact JSON, null absent."""
    return (f"CASE WHEN json_type(j, '{path}') IS NULL OR json_type(j, '{path}') = 'NULL' "
            f"THEN NULL WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') "
            f"ELSE CAST(json_extract(j, '{path}') AS VARCHAR) END")


def _long(path: str) -> str:
    """The long rule: integer numbers or digit text, anything else 0."""
    return (f"COALESCE(CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '{path}') AS BIGINT) "
            f"WHEN json_type(j, '{path}') = 'VARCHAR' AND "
            f"regexp_full_match(json_extract_string(j, '{path}'), '-?[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(j, '{path}') AS BIGINT) END, 0)")


def _present(path: str) -> str:
    return f"(json_type(j, '{path}') IS NOT NULL AND json_type(j, '{path}') <> 'NULL')"


_PARSED_CTE = f"""
parsed AS (
  SELECT msg_id, value::JSON AS j FROM app_log_raw
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
    AND json_type(value::JSON, '$.common') = 'OBJECT'
),
typed AS (
  SELECT *, CASE WHEN {_present('$.start')} THEN 'start'
                 WHEN {_present('$.displays')} THEN 'display' ELSE 'page' END AS log_type
  FROM parsed
)"""

_COMMON_SQL = ", ".join(f"{_text('$.common.' + c)} AS {c}" for c in _COMMON)

START_LOG_SQL = "WITH " + _PARSED_CTE + f"""
SELECT msg_id, {_long('$.ts')} AS ts, {_COMMON_SQL}, {_text('$.start.entry')} AS entry,
       {_long('$.start.loading_time')} AS loading_time, {_long('$.start.open_ad_id')} AS open_ad_id,
       {_long('$.start.open_ad_ms')} AS open_ad_ms,
       {_long('$.start.open_ad_skip_ms')} AS open_ad_skip_ms
FROM typed WHERE log_type = 'start'
"""

PAGE_LOG_SQL = "WITH " + _PARSED_CTE + f"""
SELECT msg_id, {_long('$.ts')} AS ts, {_COMMON_SQL},
       {_long('$.page.during_time')} AS during_time,
       {", ".join(f"{_text('$.page.' + c)} AS {c}" for c in
                  ["page_id", "last_page_id", "item", "item_type", "source_type"])}
FROM typed WHERE log_type = 'page'
"""

# JSON path of the current display element (``pos`` is the unnested index).
_ELEMENT = "$.displays[' || pos || ']"

DISPLAY_LOG_SQL = "WITH " + _PARSED_CTE + f""",
displays AS (
  SELECT msg_id, j, unnest(range(json_array_length(j, '$.displays')::BIGINT)) AS pos
  FROM typed WHERE log_type = 'display' AND json_type(j, '$.displays') = 'ARRAY'
)
SELECT msg_id, CAST(pos AS INTEGER) AS pos, {_long('$.ts')} AS ts, {_COMMON_SQL},
       {", ".join(f"{_text(_ELEMENT + '.' + c)} AS {c}"
                  for c in ["display_type", "item", "item_type"])},
       {_long(_ELEMENT + '.order')} AS "order", {_text(_ELEMENT + '.pos_id')} AS pos_id,
       {_text('$.page.page_id')} AS page_id
FROM displays
WHERE json_type(j, '{_ELEMENT}') = 'OBJECT'
"""

APP_LOG_REJECTS_SQL = """
SELECT msg_id,
       CASE WHEN value IS NULL OR NOT json_valid(value) OR json_type(value::JSON) <> 'OBJECT'
            THEN 'unparsable' ELSE 'no_common' END AS reason,
       value
FROM app_log_raw
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value::JSON) <> 'OBJECT'
   OR json_type(value::JSON, '$.common') IS DISTINCT FROM 'OBJECT'
"""


def _body(sql: str) -> str:
    """The final SELECT of a statement that starts with the shared parse CTEs."""
    return sql.split(_PARSED_CTE, 1)[1]


_DISPLAY_CTE, _DISPLAY_SELECT = _body(DISPLAY_LOG_SQL).split("\n)\nSELECT", 1)

APP_LOG_SPLIT_SQL = "WITH " + _PARSED_CTE + _DISPLAY_CTE + """
),
start_rows AS (""" + _body(START_LOG_SQL) + """),
page_rows AS (""" + _body(PAGE_LOG_SQL) + """),
display_rows AS (SELECT""" + _DISPLAY_SELECT + """)
SELECT 'start' AS log_type, msg_id, 0 AS pos, ts, mid, uid, NULL AS page_id FROM start_rows
UNION ALL
SELECT 'display', msg_id, pos, ts, mid, uid, page_id FROM display_rows
UNION ALL
SELECT 'page', msg_id, 0, ts, mid, uid, page_id FROM page_rows
"""
