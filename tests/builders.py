"""Builders of small landed inputs for tests (all records are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from emporia.schemas import ACTION_LOG_COLUMNS, LANDED_MESSAGE_SCHEMA

T0 = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC in epoch ms


def envelope(table: str, rows: list[dict], typ: str = "INSERT", ts: int = T0,
             old: list | None = None, database: str = "shopdb", **extra) -> str:
    body = {"database": database, "table": table, "type": typ, "ts": ts, "data": rows,
            "old": old, "isDdl": False}
    body.update(extra)
    return json.dumps(body)


def messages(spark, values: list[str | None], topic: str = "shopdb.test"):
    """A landed message table: msg_id in list order, one message per value."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, topic, base + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LANDED_MESSAGE_SCHEMA)


def action_rows(spark, rows: list[dict]):
    """Flat tracking rows; unspecified columns are null."""
    data = [tuple(r.get(c) for c in ACTION_LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in ACTION_LOG_COLUMNS))
