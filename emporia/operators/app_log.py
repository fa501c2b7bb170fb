"""App log records: parse, classify and flatten into start, display and page logs.

A record is a JSON object with ``common`` (device fields), one of ``start``
or ``page``, optional ``displays`` and ``actions`` arrays, and ``ts``.  It is
parsed once with an explicit all-text schema; nested objects are re-read as
``map<string,string>``.  Leaf rules:

* text: a JSON string as is; a number or object as its compact JSON text;
  absent or JSON null gives null;
* long: an integer number, or text of an optional minus and digits, gives its
  value; anything else gives 0.

Classification, first match wins: ``start`` present -> start log; else
``displays`` present -> display log (one row per object element, an empty
array gives none); else page log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.cleanse import json_long
from emporia.schemas import APP_COMMON_FIELDS
from emporia.sources.binlog import (
    evaluate_once,
    json_array,
    json_object,
    object_elements,
    object_field,
    single_json_value,
)

RECORD_SCHEMA = (
    "common string, start string, page string, displays string, actions string, ts string, "
    "_corrupt_record string"
)
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}

START_LONGS = ["loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]
PAGE_TEXTS = ["page_id", "last_page_id", "item", "item_type", "source_type"]
DISPLAY_TEXTS = ["display_type", "item", "item_type"]


def parse_records(messages: DataFrame) -> DataFrame:
    """Parse app log messages once.

    Adds ``_ok`` (value is a JSON object), the raw text of the top-level parts
    and ``_common`` / ``_start`` / ``_page`` as maps (null when absent or not
    an object), ``_displays`` as an array of element maps (null elements for
    non-objects), ``_actions`` as an array of element texts (both null when
    absent or not an array), ``log_type`` and ``reject_reason``.  The record
    and each display element are parsed once.
    """
    rec = F.from_json(F.col("value"), RECORD_SCHEMA, _JSON_OPTIONS)
    raw = evaluate_once(messages, _rec=rec)
    parsed = evaluate_once(
        raw,
        _ok=F.col("value").isNotNull() & F.col("_rec").isNotNull()
        & F.col("_rec._corrupt_record").isNull() & single_json_value(F.col("value")),
        _common=object_field(F.col("value"), "common", json_object(F.col("_rec.common"))),
        _start_text=F.col("_rec.start"),
        _start=object_field(F.col("value"), "start", json_object(F.col("_rec.start"))),
        _page_text=F.col("_rec.page"),
        _page=object_field(F.col("value"), "page", json_object(F.col("_rec.page"))),
        _displays_text=F.col("_rec.displays"),
        _displays=object_elements(
            F.col("value"), "displays", F.transform(json_array(F.col("_rec.displays")), json_object)),
        _actions=json_array(F.col("_rec.actions")),
        _ts_text=F.col("_rec.ts"),
    ).drop("_rec")
    log_type = (
        F.when(~F.col("_ok"), F.lit(None))
        .when(F.col("_common").isNull(), F.lit(None))
        .when(F.col("_start_text").isNotNull(), "start")
        .when(F.col("_displays_text").isNotNull(), "display")
        .otherwise("page")
    )
    reason = (
        F.when(~F.col("_ok"), "unparsable")
        .when(F.col("_common").isNull(), "no_common")
    )
    return parsed.withColumns({"log_type": log_type, "reject_reason": reason})


def _common_columns() -> list[Column]:
    return [F.col("_common")[f].alias(f) for f in APP_COMMON_FIELDS]


def start_rows(parsed: DataFrame) -> DataFrame:
    """One row per start record: device fields, entry and start timings."""
    return parsed.where(F.col("log_type") == "start").select(
        "msg_id",
        json_long(F.col("_ts_text")).alias("ts"),
        *_common_columns(),
        F.col("_start")["entry"].alias("entry"),
        *[json_long(F.col("_start")[f]).alias(f) for f in START_LONGS],
    )


def page_rows(parsed: DataFrame) -> DataFrame:
    """One row per page record (no start, no displays), page fields null when absent."""
    return parsed.where(F.col("log_type") == "page").select(
        "msg_id",
        json_long(F.col("_ts_text")).alias("ts"),
        *_common_columns(),
        json_long(F.col("_page")["during_time"]).alias("during_time"),
        *[F.col("_page")[f].alias(f) for f in PAGE_TEXTS],
    )


def display_rows(parsed: DataFrame) -> DataFrame:
    """One row per object element of ``displays``; ``pos`` is its array index.

    Elements that are not objects are skipped without affecting the others.
    """
    exploded = parsed.where(F.col("log_type") == "display").select(
        "msg_id", "_ts_text", "_common", "_page",
        F.posexplode("_displays").alias("pos", "_d"),
    ).where(F.col("_d").isNotNull())
    return exploded.select(
        "msg_id",
        F.col("pos").cast("int").alias("pos"),
        json_long(F.col("_ts_text")).alias("ts"),
        *_common_columns(),
        *[F.col("_d")[f].alias(f) for f in DISPLAY_TEXTS],
        json_long(F.col("_d")["order"]).alias("order"),
        F.col("_d")["pos_id"].alias("pos_id"),
        F.col("_page")["page_id"].alias("page_id"),
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Messages that cannot be classified, with the reason and the text unchanged."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "msg_id", F.col("reject_reason").alias("reason"), "value")


def nested_parts(parsed: DataFrame) -> DataFrame:
    """Nested parts of every JSON-object record as text and typed values.

    ``page_json``: the page value as JSON text; ``display_count``: elements of
    ``displays`` (null when absent or not an array); ``display_items``: item of
    each object element in order; ``action_count``; ``mid``.
    """
    items = F.transform(F.filter(F.col("_displays"), lambda m: m.isNotNull()),
                        lambda m: m["item"])
    # A page that is a plain text has lost its quotes in the parse.
    page = F.try_variant_get(F.try_parse_json("value"), "$.page", "variant")
    is_text = F.col("value").rlike(r'"page"\s*:\s*"') & (F.schema_of_variant(page) == "STRING")
    return parsed.where(F.col("_ok")).select(
        "msg_id",
        F.col("_common")["mid"].alias("mid"),
        F.when(is_text, F.to_json(page)).otherwise(F.col("_page_text")).alias("page_json"),
        F.when(F.col("_displays").isNotNull(), F.size("_displays")).alias("display_count"),
        F.when(F.col("_displays_text").isNotNull(), items).alias("display_items"),
        F.when(F.col("_actions").isNotNull(), F.size("_actions")).alias("action_count"),
    )
