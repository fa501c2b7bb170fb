"""Flat tracking events: dictionary, normalisation, event names and routing.

* The event dictionary comes as ``code,name[,more]`` text lines; the later
  line of a code wins.
* Normalising renames product columns (``commodity_*`` to ``spu_*``), keeps
  the time text as ``event_time_stamp`` and parses it to epoch ms as
  ``event_time`` (0 unless exactly ``yyyy-MM-dd HH:mm:ss.SSS``).
* Event names are a left lookup on the exact event code.
* Routing tags each row ``exposure``, ``page_view`` or ``action`` from its
  exact, case-sensitive code; a null code is an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.times import event_time_millis
from emporia.operators.lookups import checked_broadcast, stored_broadcast
from emporia.schemas import EVENT_FACT_COLUMNS

# Event codes of product and banner exposures.
EXPOSURE_EVENTS = ["ProductExposure", "banner_exposure"]
# Event codes of page and screen views.
PAGE_VIEW_EVENTS = ["activity_pageview", "$pageview", "$MPViewScreen", "$AppViewScreen"]

# Raw column -> event fact column where the name changes.
RENAMED = {
    "commodity_id": "spu_id",
    "commodity_name": "spu_name",
    "commodity_quantity": "spu_quantity",
    "time": "event_time_stamp",
}

# Dictionary fields are trimmed of surrounding white space (space, tab, line breaks).
_TRIM = r"^\s+|\s+$"


def load_dictionary(lines: DataFrame) -> DataFrame:
    """``event, event_name, line_no``: the current name of each code.

    Lines with fewer than two comma-separated fields, or an empty trimmed
    code, are ignored; fields after the second are ignored.  For a code listed
    twice the line with the highest ``line_no`` wins.
    """
    parts = lines.select("line_no", F.split(F.col("line"), ",", -1).alias("_f"))
    entries = parts.where(F.size("_f") >= 2).select(
        "line_no",
        F.regexp_replace(F.col("_f")[0], _TRIM, "").alias("event"),
        F.regexp_replace(F.col("_f")[1], _TRIM, "").alias("event_name"),
    ).where(F.col("event") != "")
    return entries.groupBy("event").agg(
        F.max_by("event_name", "line_no").alias("event_name"),
        F.max("line_no").alias("line_no"),
    )


def normalize(raw: DataFrame, zone: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw 41-column events to the event fact layout without ``event_name``.

    ``keep`` names further columns that stay as they are.
    """
    cols = [F.col(c) for c in keep]
    for c in EVENT_FACT_COLUMNS:
        if c == "event_name":
            continue
        if c == "event_time":
            cols.append(event_time_millis(F.col("time"), zone).alias("event_time"))
            continue
        source = next((k for k, v in RENAMED.items() if v == c), c)
        cols.append(F.col(source).alias(c))
    return raw.select(*cols)


def add_event_names(events: DataFrame, dictionary: DataFrame,
                    max_broadcast_rows: int = 1_000_000,
                    source_bytes: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Left lookup of ``event_name`` by exact event code (null when missing).

    The dictionary holds one row per code and is broadcast, so the large
    event side is never shuffled for it.  Its size is checked first: from
    ``source_bytes`` (the stored size of the lines it was loaded from, an
    upper bound of the dictionary) when given, else by counting rows.
    """
    names = dictionary.select(F.col("event").alias("_code"), "event_name")
    if source_bytes is not None:
        names = stored_broadcast(names, source_bytes * 20)
    else:
        names = checked_broadcast(names, max_broadcast_rows)
    joined = events.join(names, events["event"] == names["_code"], "left")
    return joined.select(*keep, *EVENT_FACT_COLUMNS)


def event_route():
    """The route of an event code: exposure, page_view, else action (null included)."""
    code = F.col("event")
    return (
        F.when(code.isin(EXPOSURE_EVENTS), "exposure")
        .when(code.isin(PAGE_VIEW_EVENTS), "page_view")
        .otherwise("action")
    )


def with_route(events: DataFrame) -> DataFrame:
    """Events with a leading ``route`` column."""
    return events.select(event_route().alias("route"), *events.columns)


def event_fact(raw: DataFrame, dictionary_lines: DataFrame, zone: str = "UTC",
               lines_bytes: int | None = None) -> DataFrame:
    """The 43-column event fact: normalised events with event names.

    ``lines_bytes`` is the stored size of the dictionary lines, if known.
    """
    return add_event_names(normalize(raw, zone), load_dictionary(dictionary_lines),
                           source_bytes=lines_bytes)
