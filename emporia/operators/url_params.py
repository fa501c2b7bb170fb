"""URL query strings to a parameter table.

The query is the text after the first ``?``; it is split on ``&`` and each
part cut at its first ``=`` (name before, value after, which may be empty or
hold more ``=``).  Parts without ``=`` are dropped; a name repeated within one
URL keeps its last part.  Nothing is decoded, trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def url_parameters(events: DataFrame, url_col: str = "url") -> DataFrame:
    """``url, name, value, rows``: one row per distinct URL and parameter name.

    ``rows`` counts the event rows carrying that exact URL.  Rows are first
    counted per URL (a partial aggregation, so a very common URL costs one
    row per task); each distinct URL is then split once.  The per-name
    reduction groups on (url, name), which the URL partitioning already
    satisfies, so it adds no shuffle.
    """
    urls = (
        events.where(F.col(url_col).contains("?"))
        .groupBy(F.col(url_col).alias("url"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    query = F.expr("substr(url, instr(url, '?') + 1)")
    parts = urls.select("url", "rows", F.posexplode(F.split(query, "&", -1)).alias("pos", "part"))
    named = parts.where(F.col("part").contains("=")).select(
        "url", "rows", "pos",
        F.substring_index(F.col("part"), "=", 1).alias("name"),
        F.expr("substr(part, instr(part, '=') + 1)").alias("value"),
    )
    return named.groupBy("url", "name").agg(
        F.max_by("value", "pos").alias("value"),
        F.first("rows").alias("rows"),
    )
