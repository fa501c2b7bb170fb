"""Ordered calculations over keys of any size.

A window over all rows of a key runs in one task, which one very busy key can
overwhelm.  Here time is cut into slices, and each slice gets one extra row, the
hand-over, which stands for all rows of the key before the slice (or after it).
A window over one slice then sees what a window over the whole key would.  The
hand-overs come from one summary row per key and slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLICE_MS = 600_000


def with_hand_overs(rows: DataFrame, keys: list[str], time: str, totals: dict[str, Callable[[str], Column]],
                    later: bool = False, slice_ms: int = SLICE_MS) -> DataFrame:
    """``rows`` plus a hand-over per key and slice; adds ``_slice`` and ``_handed``.

    ``totals`` maps a column to the aggregate (``sum``, ``min`` or ``max``) that a
    hand-over holds of it; other columns are null there.  Its ``time`` is the last
    millisecond before the slice; with ``later`` it stands for the rows after the
    slice and its time is the first one after it.
    """
    rows = rows.withColumn("_slice", F.floor(F.col(time) / F.lit(slice_ms)))
    order = F.col("_slice").desc() if later else F.col("_slice")
    others = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    edge = (F.col("_slice") + 1) * slice_ms if later else F.col("_slice") * slice_ms - 1
    summaries = rows.groupBy(*keys, "_slice").agg(*[total(c).alias(c) for c, total in totals.items()])
    handed = summaries.select(*keys, "_slice", edge.alias(time), *[total(c).over(others).alias(c) for c, total in totals.items()],
                              F.lit(True).alias("_handed"))
    return rows.withColumn("_handed", F.lit(False)).unionByName(handed, allowMissingColumns=True)


def slice_window(keys: list[str], time: str) -> WindowSpec:
    """The rows of one slice of a key in order of ``time``."""
    return Window.partitionBy(*keys, "_slice").orderBy(time)
