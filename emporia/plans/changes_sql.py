"""Plain SQL statements of the change decode, used to cross-check the jobs.

The statements are written for an embedded SQL engine with JSON functions
(DuckDB) over the landed tables registered as views under their own names.
They state the decode rules in the most direct form and serve as reference
results for the Spark jobs in tests.
"""

from __future__ import annotations

from emporia.schemas import SHOP_TABLES

SHOP_TABLE_LIST = ", ".join(f"'{t}'" for t in SHOP_TABLES)


def decoded_changes_cte(source: str, dedupe: bool = True, prefix: str = "") -> str:
    """CTEs ``first_msgs``, ``valid`` and ``changes`` over the view ``source``.

    ``changes(msg_id, pos, table_name, sql_type, ts, r, o)``: one row per data
    element of a decodable envelope, ``r`` the element as JSON.  ``prefix``
    is put before every CTE name, so several decodes fit in one statement.
    """
    if dedupe:
        first = f"SELECT value, min(msg_id) AS msg_id FROM {source} GROUP BY value"
    else:
        first = f"SELECT value, msg_id FROM {source}"
    p = prefix
    return f"""
{p}first_msgs AS ({first}),
{p}env AS (
  SELECT msg_id, value::JSON AS j FROM {p}first_msgs
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
{p}valid AS (
  SELECT msg_id, json_extract_string(j, '$.table') AS table_name,
         json_extract_string(j, '$.type') AS sql_type,
         TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts,
         json_extract(j, '$.data') AS data, json_extract(j, '$.old') AS old
  FROM {p}env
  WHERE json_extract_string(j, '$.database') = 'shopdb'
    AND json_type(j, '$.data') = 'ARRAY' AND json_array_length(j, '$.data') > 0
    AND NOT list_contains(list_transform(json_extract(j, '$.data[*]'),
                                         lambda x: json_type(x) = 'OBJECT'), false)
    AND json_extract_string(j, '$.table') IN ({SHOP_TABLE_LIST})
    AND json_extract_string(j, '$.type') IN ('INSERT', 'UPDATE', 'DELETE')
    AND (json_type(j, '$.old') IS NULL OR json_type(j, '$.old') = 'NULL'
         OR (json_type(j, '$.old') = 'ARRAY'
             AND json_array_length(j, '$.old') >= json_array_length(j, '$.data')))
),
{p}exploded AS (
  SELECT msg_id, table_name, sql_type, ts, data, old,
         unnest(range(json_array_length(data)::BIGINT)) AS pos
  FROM {p}valid
),
{p}changes AS (
  SELECT msg_id, CAST(pos AS INTEGER) AS pos, table_name, sql_type, ts,
         json_extract(data, '$[' || pos || ']') AS r,
         CASE WHEN old IS NULL OR json_type(old) = 'NULL' THEN NULL
              ELSE json_extract(old, '$[' || pos || ']') END AS o
  FROM {p}exploded
)"""


# Exact second-text time with a real date, in the engine's own terms.
SECOND_TEXT_OK = (
    "(regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)


def second_text_ok(column: str) -> str:
    return SECOND_TEXT_OK.format(c=column)
