"""Change-capture envelopes: parse, validate, quarantine and decode.

A landed change message holds one JSON envelope: ``database``, ``table``,
``type``, ``ts`` (epoch ms of the database change), ``data`` (one object per
changed row) and ``old`` (the earlier values, paired by position with
``data``).  Decoding yields one change row per element of ``data``.

Everything is built from Spark expressions: the envelope is parsed once with
an explicit schema that reads each changed row as a ``map<string,string>``; a
field of an unexpected type is null and never voids the whole record.  Records that cannot be used get a ``reason`` instead
of failing the job.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.schemas import CHANGE_TYPES, SHOP_DATABASE, SHOP_TABLES

# The changed rows are read as text maps at once; ``old`` keeps its JSON text, which
# only updates have and which is parsed again below.
ENVELOPE_FIELDS = (
    "database string, `table` string, type string, ts string, data array<map<string,string>>, old string"
)

ROW_MAP = "map<string,string>"


def json_object(text: Column) -> Column:
    """``text`` as a map of its top-level fields, or null if not a JSON object."""
    return F.from_json(text, ROW_MAP)


def json_array(text: Column) -> Column:
    """``text`` as an array of element texts, or null if not a JSON array."""
    return F.from_json(text, "array<string>")


# A JSON text value whose content starts like an object or array.
ENCODED_JSON = r'"\s*(\\[nrt]\s*)*[\[{]'


def _json_type(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit(""))


def object_field(message: Column, field: str, content: Column) -> Column:
    """``content``, read from ``field`` of a JSON message, or null if the field is no object.

    ``from_json`` reads a text holding JSON like the JSON itself.  Only a
    message with such a text is parsed again, as a variant, which tells them apart.
    """
    parsed = F.try_parse_json(message)
    is_object = _json_type(F.try_variant_get(parsed, f"$.{field}", "variant")).startswith("OBJECT")
    return F.when(message.rlike(ENCODED_JSON) & parsed.isNotNull() & ~is_object, F.lit(None)).otherwise(content)


def object_elements(message: Column, field: str, elements: Column) -> Column:
    """``elements``, read from array ``field`` of a JSON message, null where one is no object.

    Null as a whole if the field is a text holding an array (see ``object_field``).
    """
    parsed = F.try_parse_json(message)
    typed = F.try_variant_get(parsed, f"$.{field}", "array<variant>")
    strict = F.zip_with(elements, typed, lambda m, v: F.when(_json_type(v).startswith("OBJECT"), m))
    return F.when(message.rlike(ENCODED_JSON) & parsed.isNotNull(), strict).otherwise(elements)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each evaluated exactly once per row.

    The optimizer substitutes a projected expression into every predicate and
    projection that refers to it; for a JSON parse that means parsing the
    same text again for each reference.  Producing the values through a
    one-row ``inline`` generator keeps them as computed columns that later
    filters refer to but cannot re-inline.
    """
    packed = F.array(F.struct(*[col.alias(name) for name, col in columns.items()]))
    return df.select("*", F.inline(packed))


def as_one(df: DataFrame) -> DataFrame:
    """``df``, computed with all its columns whichever of them a consumer needs.

    Consumers that need different columns would each get a plan of their own; behind a
    generator they share one, and with it the shuffle and all before it.
    """
    whole = df.select(F.struct("*").alias("_whole"))
    return evaluate_once(whole, **{c: F.col("_whole")[c] for c in df.columns}).drop("_whole")


def single_json_value(text: Column) -> Column:
    """True when the text is one JSON value with nothing after it."""
    return F.coalesce(F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1, F.lit(False))


def sole_object(text: Column, fields: str) -> Column:
    """``text`` as a struct of ``fields`` if it is exactly one JSON object, else null.

    One parse serves both the check and the fields.  The text is read as the first
    element of an array that ends in a mark: cut-off text breaks the array, and text
    after the object adds elements or hides the mark.  A field of another type is null.
    """
    marked = F.concat(F.lit("["), text, F.lit(',{"#end":"#"}]'))
    parsed = F.from_json(marked, f"array<struct<{fields}, `#end` string>>")
    only = lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1))["#end"] == "#"), F.get(p, F.lit(0)))
    return F.get(F.transform(F.array(parsed), only), F.lit(0))


def parse_envelopes(messages: DataFrame, shop_tables: list[str] | None = None,
                    database: str = SHOP_DATABASE) -> DataFrame:
    """Add the parsed envelope and a ``reason`` (null when the message decodes).

    Adds ``database, table_name, sql_type, ts, data_rows, old_rows, reason``:
    ``data_rows`` / ``old_rows`` hold each element of ``data`` / ``old`` as a
    text map (null for an element that is not an object).  Every message is
    parsed once.
    """
    tables = list(shop_tables or SHOP_TABLES)
    env = evaluate_once(messages, _env=sole_object(F.col("value"), ENVELOPE_FIELDS))
    old = object_elements(F.col("value"), "old", F.transform(json_array(F.col("_env.old")), json_object))
    items = evaluate_once(
        env,
        _ok=F.col("_env").isNotNull(),
        _old_text=F.col("_env.old"),
        database=F.col("_env.database"),
        table_name=F.col("_env.table"),
        sql_type=F.col("_env.type"),
        ts=F.col("_env.ts").try_cast("bigint"),
        data_rows=F.col("_env.data"),
        old_rows=F.when(F.col("_env.old").isNotNull(), old),
    ).drop("_env")
    objects_only = F.forall(F.col("data_rows"), lambda m: m.isNotNull())
    reason = (
        F.when(~F.col("_ok"), "unparsable")
        .when(F.col("data_rows").isNull() | (F.size("data_rows") == 0) | ~objects_only, "no_data")
        .when(F.col("database").isNull() | (F.col("database") != database), "other_database")
        .when(F.col("table_name").isNull() | ~F.col("table_name").isin(tables), "unknown_table")
        .when(F.col("sql_type").isNull() | ~F.col("sql_type").isin(CHANGE_TYPES), "unknown_type")
        .when(
            F.col("old_rows").isNull() & F.col("_old_text").isNotNull()
            | (F.size("old_rows") < F.size("data_rows")),
            "old_too_short",
        )
    )
    return items.withColumn("reason", reason).drop("_ok", "_old_text")


def valid_envelopes(messages: DataFrame, shop_tables: list[str] | None = None) -> DataFrame:
    """Messages that decode into change rows, with their parsed envelope."""
    return parse_envelopes(messages, shop_tables).where(F.col("reason").isNull()).drop("reason")


def reject_envelopes(messages: DataFrame, shop_tables: list[str] | None = None) -> DataFrame:
    """Messages that decode into nothing, with the first reason that applies."""
    return (
        parse_envelopes(messages, shop_tables)
        .where(F.col("reason").isNotNull())
        .select("msg_id", "topic", "reason", "value")
    )


def explode_changes(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One change row per element of ``data``, paired by position with ``old``.

    Output: ``msg_id, pos, database, table_name, sql_type, ts, id, row, old``
    plus any ``keep`` columns of the envelope rows.
    """
    extra = [c for c in (keep or []) if c not in ("msg_id",)]
    exploded = envelopes.select(
        "msg_id", "database", "table_name", "sql_type", "ts", "old_rows", *extra,
        F.posexplode("data_rows").alias("pos", "row"),
    )
    return exploded.select(
        "msg_id", F.col("pos").cast("int").alias("pos"), "database", "table_name", "sql_type",
        "ts", F.col("row")["id"].alias("id"), "row",
        F.get(F.col("old_rows"), F.col("pos")).alias("old"), *extra,
    )


def decode_changes(messages: DataFrame, shop_tables: list[str] | None = None) -> DataFrame:
    """Landed change messages to change rows (repeated messages decode again)."""
    return explode_changes(valid_envelopes(messages, shop_tables))


def change_order() -> Column:
    """Arrival order of a change: event time, then landing sequence, then position."""
    return F.struct(F.col("ts"), F.col("msg_id"), F.col("pos"))


def first_deliveries(changes: DataFrame) -> DataFrame:
    """Collapse redelivered messages: changes of identical texts count once, at
    their smallest ``msg_id``.

    ``changes`` has ``text_hash``, the SHA-256 of the message text.  A hash
    aggregation with a ``min`` buffer combines repeats on each map task, so a
    message delivered many times costs one row per task; the shuffle carries
    the changed columns, not the message texts.
    """
    named = [c for c in changes.columns if c not in ("msg_id", "row", "old")]
    # Grouping takes no maps: they travel as lists of their entries.
    packed = changes.select("msg_id", F.struct(
        *named, F.map_entries("row").alias("row"), F.map_entries("old").alias("old")).alias("_change"))
    first = packed.groupBy("_change").agg(F.min("msg_id").alias("msg_id"))
    # Behind the generator no consumer's filter reaches below the shuffle, so the jobs
    # that read several tables share one parse and one shuffle.
    back = evaluate_once(first, **{c: F.col("_change")[c] for c in named},
                         row=F.map_from_entries(F.col("_change.row")), old=F.map_from_entries(F.col("_change.old")))
    return back.drop("_change")


def tables_changes(messages: DataFrame, tables: list[str], types: list[str] | None = None,
                   dedupe: bool = True, text_hash: bool = False,
                   columns: Collection[str] | None = None) -> DataFrame:
    """Change rows of some shop tables: ``msg_id, pos, ts, sql_type, table_name, row, old``.

    With ``text_hash`` also that column, the SHA-256 of the message text, by
    which later deliveries of the same message are known.  ``columns`` limits
    ``row`` to these keys; then ``old`` is null.

    With ``dedupe`` a message delivered more than once counts once, at its
    smallest msg_id.
    """
    env = valid_envelopes(messages.select("msg_id", "value")).where(F.col("table_name").isin(tables))
    if types:
        env = env.where(F.col("sql_type").isin(types))
    hashed = env.withColumn("text_hash", F.sha2("value", 256))
    # A change is ordered by (ts, msg_id, pos); one without a landing position
    # cannot be placed.
    rows = explode_changes(hashed, ["text_hash"]).where(F.col("msg_id").isNotNull())
    row, old = F.col("row"), F.col("old")
    if columns is not None:
        row, old = F.map_filter(row, lambda k, v: k.isin(list(columns))), F.lit(None).cast(ROW_MAP)
    rows = rows.select("msg_id", "pos", "ts", "sql_type", "table_name", row.alias("row"), old.alias("old"), "text_hash")
    if dedupe:
        rows = first_deliveries(rows)
    extra = ["text_hash"] if text_hash else []
    return rows.select("msg_id", "pos", "ts", "sql_type", "table_name", "row", "old", *extra)


def flatten_row(changes: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Promote the listed keys of ``row`` to text columns (missing keys are null)."""
    return changes.select(
        "msg_id", "pos", "ts", "sql_type", *keep,
        *[F.col("row")[c].alias(c) for c in columns],
    )


def table_changes(messages: DataFrame, table: str, columns: list[str],
                  types: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Change rows of one shop table, flattened to its columns as text.

    Output: ``msg_id, pos, ts, sql_type, <columns>``.
    """
    return flatten_row(tables_changes(messages, [table], types, dedupe, columns=columns), columns)
