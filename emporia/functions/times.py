"""Time text rules.

Times arrive as text.  Each rule checks the exact shape with a regular
expression first and then builds the instant with ``try_make_timestamp`` in
an explicit zone, so results never depend on the session time zone and an
impossible date (30 February, hour 24, second 60) gives null instead of being
clamped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock text with exactly three fraction digits, the event log format.
MILLIS_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\.(\d{3})\z"
# Wall-clock text with an optional fraction of one to three digits.
FLEX_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,3}))?\z"
# Wall-clock text to the second, the database format.
SECOND_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

DAY_MS = 86_400_000


def _build(text: Column, pattern: str, with_fraction: bool, zone: str) -> Column:
    # The shape check fixes every field's position, so plain substrings give
    # the parts: yyyy-MM-dd HH:mm:ss[.fff]
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    if with_fraction:
        frac = F.rpad(F.substring(text, 21, 3), 6, "0")
    else:
        frac = F.lit("000000")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), frac).try_cast("decimal(8,6)")
    built = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit(zone))
    # make_timestamp rolls second 60 into the next minute; a wall clock never shows it.
    return F.when(text.rlike(pattern) & (part(18, 2) < 60), built)


def millis_text_to_timestamp(text: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` (exactly three digits) to a timestamp, else null."""
    return _build(text, MILLIS_TEXT, True, zone)


def flexible_text_to_timestamp(text: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional 1-3 digit fraction ('.5' is 500 ms)."""
    return _build(text, FLEX_TEXT, True, zone)


def second_text_to_timestamp(text: Column, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` exactly, a real date and time, else null."""
    return _build(text, SECOND_TEXT, False, zone)


def event_time_millis(text: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds of millisecond text; 0 when the text is not exact."""
    return F.coalesce(F.unix_millis(millis_text_to_timestamp(text, zone)), F.lit(0).cast("bigint"))


def day_string(text: Column, zone: str = "UTC") -> Column:
    """``yyyyMMdd`` of second text, null when the text is not a real time."""
    ts = second_text_to_timestamp(text, zone)
    return F.when(ts.isNotNull(), F.regexp_replace(F.substring(text, 1, 10), "-", ""))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(DAY_MS)).cast("int"))
