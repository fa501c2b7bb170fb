"""Value cleansing rules for money, JSON leaves and non-empty checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text holding only an optional minus sign and digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Decimal text, with an exponent and white space around it allowed; no NaN, infinity or type letter.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def amount(text: Column) -> Column:
    """Money text to double; null or non-numeric text is 0.0."""
    return F.coalesce(F.when(text.cast("string").rlike(NUMBER_TEXT), text.try_cast("double")), F.lit(0.0))


def amounts_cleanse(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each money column by its cleansed double."""
    return df.withColumns({c: amount(F.col(c)) for c in columns})


def json_long(text: Column) -> Column:
    """The long rule for JSON leaves read as text.

    An integer number, or text holding only an optional minus and digits,
    gives its value; anything else (absent, fractional, non-numeric,
    out of range) gives 0.
    """
    return F.coalesce(
        F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint")), F.lit(0).cast("bigint")
    )


def integer_text(text: Column) -> Column:
    """Text as bigint when it is an optional sign and digits only, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def any_non_empty(columns: Iterable[str]) -> Column:
    """True when some column is neither null nor the empty string."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | (F.coalesce(F.col(c), F.lit("")) != "")
    return cond


def keep_any_non_empty(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows where at least one listed column carries a value (white space counts)."""
    return df.where(any_non_empty(list(columns)))
