"""Keyed dimension tables kept current from change rows (last write wins).

One generic operator serves all six dimensions.  A change is a write whatever
its type (a DELETE writes the deleted row's values) unless ``apply_deletes``
is asked for.  A change with a null key or a null required column is skipped
entirely.  The current row per id is the change with the highest arrival
order ``(ts, msg_id, pos)``.

The reduction is a single ``groupBy(id)`` with ``max_by``: it aggregates
partially on each map task before the shuffle, so an id changed millions of
times costs one row per task, not one row per change, and no group is ever
collected whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.slices import slice_window, with_hand_overs
from emporia.sources.binlog import change_order


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is built from one shop table."""

    name: str
    table: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    # Columns where a null keeps the last non-null value instead of writing null.
    sticky: tuple[str, ...] = field(default_factory=tuple)


# The six dimensions of the warehouse: kept columns (besides id) and the
# columns a change must carry.
DIMENSIONS: dict[str, DimensionSpec] = {
    "dim_user": DimensionSpec(
        "dim_user", "user_info",
        ("login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday",
         "gender", "create_time"),
        ("login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday",
         "gender", "create_time"),
    ),
    "dim_spu": DimensionSpec(
        "dim_spu", "spu_info",
        ("spu_name", "description", "category3_id", "tm_id"),
        ("spu_name", "description", "category3_id", "tm_id"),
    ),
    "dim_sku": DimensionSpec(
        "dim_sku", "sku_info",
        ("spu_id", "price", "sku_name", "weight", "tm_id", "category3_id", "sku_default_img",
         "is_sale", "create_time"),
        ("spu_id", "price", "sku_name", "weight", "tm_id", "category3_id", "sku_default_img",
         "is_sale", "create_time"),
    ),
    "dim_province": DimensionSpec(
        "dim_province", "base_province",
        ("name", "region_id", "area_code", "iso_code", "iso_3166_2"),
        ("name", "region_id", "area_code", "iso_code", "iso_3166_2"),
    ),
    "dim_trademark": DimensionSpec(
        "dim_trademark", "base_trademark",
        ("tm_name", "logo_url"),
        ("tm_name",),
        sticky=("logo_url",),
    ),
    "dim_category3": DimensionSpec(
        "dim_category3", "base_category3",
        ("name", "category2_id"),
        ("name", "category2_id"),
    ),
}


def required_present(spec: DimensionSpec):
    """True when the key and every required column of ``spec`` are non-null."""
    cond = F.col("id").isNotNull()
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def reduce_to_current(changes: DataFrame, spec: DimensionSpec, apply_deletes: bool = False) -> DataFrame:
    """Current row per id from ordered change rows.

    ``changes`` has ``id, ts, msg_id, pos, sql_type`` and the spec's columns.    """
    order = change_order()
    plain = [c for c in spec.columns if c not in spec.sticky]
    aggs = [F.max_by(F.struct("sql_type", *plain), order).alias("_last")]
    for c in spec.sticky:
        sticky_order = F.when(F.col(c).isNotNull(), order)
        aggs.append(F.max_by(F.col(c), sticky_order).alias(c))
    current = changes.groupBy("id").agg(*aggs)
    if apply_deletes:
        current = current.where(F.col("_last.sql_type") != "DELETE")
    cols = [F.col("id")] + [
        (F.col(c) if c in spec.sticky else F.col(f"_last.{c}")).alias(c) for c in spec.columns
    ]
    return current.select(*cols)


def deciding_changes(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The changes that can still decide an id's current row.

    ``changes`` also has ``text_hash``, the hash of the message text.  Kept
    are an id's changes at its highest ``ts`` (for a sticky column also those
    at the highest ``ts`` with a value), one per message text, at its first
    arrival.  A message delivered again later is thereby known as a repeat,
    and ``reduce_to_current`` of the kept changes equals that of all changes.
    """
    columns = ["sql_type", *spec.columns]
    first = changes.groupBy("id", "ts", "text_hash", "pos").agg(
        F.min("msg_id").alias("msg_id"), F.first(F.struct(*columns)).alias("_row")
    ).select("id", "ts", "text_hash", "pos", "msg_id", "_row.*")
    highest = [F.max("ts"), *[F.max(F.when(F.col(c).isNotNull(), F.col("ts"))) for c in spec.sticky]]
    tops = changes.groupBy(F.col("id").alias("_id")).agg(F.array(*highest).alias("_times")).select(
        "_id", F.explode(F.array_distinct("_times")).alias("_ts"))
    return first.join(tops, F.expr("id = _id AND ts <=> _ts"), "left_semi")


def as_attribute_rows(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``dim, id, attrs``: a dimension in the shared keyed layout of all six."""
    pairs = []
    for c in spec.columns:
        pairs += [F.lit(c), F.col(c)]
    return dim.select(F.lit(spec.table).alias("dim"), "id", F.create_map(*pairs).alias("attrs"))


def states(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``dim, id, ts, values, kept``: an id's row after all changes of one ``ts``.

    ``values`` holds the plain columns as entries; ``kept`` is the sticky column, of
    which a dimension has at most one, null where no change of this ``ts`` sets it.
    """
    if len(spec.sticky) > 1:
        raise ValueError("a history carries one sticky column at most")
    order = F.struct("msg_id", "pos")
    entry = lambda c: F.struct(F.lit(c).alias("key"), F.col(c).alias("value"))
    kept = F.col(spec.sticky[0]) if spec.sticky else F.lit(None).cast("string")
    rows = changes.select("id", "ts", order.alias("_order"), kept.alias("kept"),
                          F.array(*[entry(c) for c in spec.columns if c not in spec.sticky]).alias("values"))
    return rows.groupBy(F.lit(spec.table).alias("dim"), "id", "ts").agg(
        F.max_by("values", "_order").alias("values"),
        F.max_by("kept", F.when(F.col("kept").isNotNull(), F.col("_order"))).alias("kept"))


# Sorts before any time; stands for a change without one.
NO_TIME = -(10**15)


def versions(states: DataFrame) -> DataFrame:
    """``dim, id, valid_from, valid_to, is_current, attrs``: each period with one state.

    A sticky value stays until another is set.  A state equal to the one before
    starts no version.  Changes without a ``ts`` precede all others; a version that
    begins with them has a null ``valid_from``.
    """
    keys = ["dim", "id"]
    at = F.coalesce("ts", F.lit(NO_TIME))
    rows = states.select(*keys, at.alias("_at"), F.struct(at.alias("at"), "values").alias("last"),
                         F.when(F.col("kept").isNotNull(), F.struct(at.alias("at"), "kept")).alias("kept"))
    full = with_hand_overs(rows, keys, "_at", {"last": F.max, "kept": F.max})
    in_order = slice_window(keys, "_at")
    carried = full.select(*keys, "_slice", "_at", "_handed",
                          F.struct(F.col("last.values"), F.max("kept").over(in_order)["kept"].alias("kept")).alias("state"))
    before = F.lag("state").over(in_order)
    begun = carried.withColumn("_before", before).where(~F.col("_handed") & ~F.col("_before").eqNullSafe(F.col("state")))
    begun = begun.select(*keys, "_at", F.col("_at").alias("_next"), "state")
    ended = with_hand_overs(begun, keys, "_at", {"_next": F.min}, later=True).withColumn(
        "valid_to", F.lead("_next").over(in_order)).where(~F.col("_handed"))
    sticky = {spec.table: spec.sticky[0] for spec in DIMENSIONS.values() if spec.sticky}
    entries = F.col("state.values")
    for table, column in sticky.items():
        kept = F.array(F.struct(F.lit(column).alias("key"), F.col("state.kept").alias("value")))
        entries = F.when(F.col("dim") == table, F.concat(F.col("state.values"), kept)).otherwise(entries)
    return ended.select(*keys, F.nullif(F.col("_at"), F.lit(NO_TIME)).alias("valid_from"), "valid_to",
                        F.col("valid_to").isNull().alias("is_current"), F.map_from_entries(entries).alias("attrs"))
