"""Removal of personal data of deleted accounts from archived change messages."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.sources.binlog import ENVELOPE_FIELDS, change_order, json_array, json_object, parse_envelopes, sole_object, table_changes

# Per table: the column naming the account, and the columns with personal data.
PERSONAL = {
    "user_info": ("id", ["login_name", "nick_name", "passwd", "name", "phone_num", "email", "head_img", "birthday", "gender"]),
    "order_info": ("user_id", ["consignee", "consignee_tel", "delivery_address", "order_comment"]),
}


def deleted_accounts(messages: DataFrame) -> DataFrame:
    """``account``: ids of users whose last change is a delete."""
    changes = table_changes(messages, "user_info", ["id"]).where(F.col("id").isNotNull())
    last = changes.groupBy(F.col("id").alias("account")).agg(F.max_by("sql_type", change_order()).alias("_last"))
    return last.where(F.col("_last") == "DELETE").select("account")


def text_eraser() -> Callable[[str, list[str], set[int]], str]:
    """A function that puts ``null`` for some fields of a change message and keeps all other characters.

    It takes the message, the fields, and the positions in ``data`` and ``old``; a
    message that is not plain JSON raises ``ValueError`` or ``IndexError``.
    """
    string = json.decoder.scanstring
    blank = re.compile(r"[ \t\r\n]*")

    def skip(text: str, at: int) -> int:
        return blank.match(text, at).end()

    def parts(text: str, at: int, named: bool) -> Iterator[tuple[str | None, int, int]]:
        """Key, start and end of each value of the object or array at ``at``."""
        at, key, decode = skip(text, at + 1), None, json.JSONDecoder(strict=False).raw_decode
        while text[at] not in "}]":
            if named:
                key, at = string(text, at + 1, False)
                at = skip(text, skip(text, at) + 1)
            end = decode(text, at)[1]
            yield key, at, end
            at = skip(text, end)
            at = skip(text, at + 1) if text[at] == "," else at

    def erase(text: str, fields: list[str], positions: set[int]) -> str:
        out, done = [], 0
        for key, rows, _ in parts(text, skip(text, 0), True):
            if key not in ("data", "old") or text[rows] != "[":
                continue
            for position, (_, row, _) in enumerate(parts(text, rows, False)):
                if position not in positions or text[row] != "{":
                    continue
                for field, start, end in parts(text, row, True):
                    if field in fields:
                        out += [text[done:start], "null"]
                        done = end
        return "".join(out) + text[done:]

    return erase


def _erased(value: Column, table: Column, positions: Column) -> Column:
    """The cleaned message, or null where it is no plain JSON."""
    fields, erase = {table: columns for table, (_, columns) in PERSONAL.items()}, text_eraser()

    def clean(values: pd.Series, tables: pd.Series, marks: pd.Series) -> pd.Series:
        def one(value: str | None, table: str | None, mark) -> str | None:
            try:
                return None if value is None else erase(value, fields[table], {int(m) for m in mark})
            except (ValueError, IndexError):
                return None
        return pd.Series([one(*row) for row in zip(values, tables, marks)], dtype=object)

    return F.pandas_udf(clean, "string")(value, table, positions)


def _rebuilt(value: Column, table: Column, positions: Column) -> Column:
    """The message written anew from its parsed fields, for texts that only a lenient parser reads."""
    def cleaned(rows: Column) -> Column:
        def row(fields: Column, at: Column) -> Column:
            hit = lambda key: F.array_contains(positions, at.cast("int")) & F.coalesce(
                *[F.when(table == name, key.isin(columns)) for name, (_, columns) in PERSONAL.items()], F.lit(False))
            return F.transform_values(fields, lambda key, text: F.when(~hit(key), text))
        return F.transform(rows, row)

    def written(env: Column) -> Column:
        old = F.transform(json_array(env["old"]), json_object)
        return F.to_json(F.struct(env["database"].alias("database"), env["table"].alias("table"), env["type"].alias("type"),
                                  env["ts"].alias("ts"), cleaned(env["data"]).alias("data"), cleaned(old).alias("old")), {"ignoreNullFields": "false"})

    return F.get(F.transform(F.array(sole_object(value, ENVELOPE_FIELDS)), written), F.lit(0))


def erase_accounts(messages: DataFrame) -> DataFrame:
    """All landed change messages, without personal data of deleted accounts.

    The personal columns of a deleted user, and of the orders of one, become null in
    ``data`` and in the ``old`` element at the same position, wherever they exist.
    Messages without such data keep every character.  Messages of an unknown type or
    with too few ``old`` elements are cleaned as well; texts that can't be parsed, or
    belong to another database, stay as they are.
    """
    envelopes = parse_envelopes(messages.select("value"))
    readable = F.col("reason").isNull() | F.col("reason").isin("unknown_type", "old_too_short")
    keys = F.coalesce(*[F.when(F.col("table_name") == table, key) for table, (key, _) in PERSONAL.items()])
    owner = F.transform("data_rows", lambda row: row[keys])
    owned = envelopes.where(readable & F.col("table_name").isin(list(PERSONAL))).select(
        F.sha2("value", 256).alias("_text"), F.col("table_name").alias("_table"), F.posexplode(owner).alias("_pos", "account"))
    marks = owned.join(deleted_accounts(messages), "account", "left_semi").groupBy("_text", "_table").agg(
        F.collect_set("_pos").alias("_marks"))
    # Marks are few and short beside the messages; adaptive execution broadcasts them where they fit.
    marked = messages.withColumn("_text", F.sha2("value", 256)).join(marks, "_text", "left")
    touched = F.when(F.col("_marks").isNotNull(), F.col("value"))  # other texts don't travel to Python
    args = F.col("_table"), F.col("_marks")
    value = F.when(F.col("_marks").isNull(), F.col("value")).otherwise(
        F.coalesce(F.col("_erased"), _rebuilt(F.col("value"), *args)))
    return marked.withColumn("_erased", _erased(touched, *args)).select(
        *[value.alias("value") if c == "value" else c for c in messages.columns])
