"""Left lookups of fact rows against current dimension rows.

A lookup keeps every fact row; a null or unknown key leaves the looked-up
columns null.  The dimension side is broadcast only when its row count is
known to be under ``max_broadcast_rows``; otherwise Spark shuffles both sides
(sort-merge join, with adaptive execution free to switch to a broadcast at
run time and to split a skewed key such as a busy test account).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.schemas import ORDER_FACT_COLUMNS

# A dimension up to this many rows is broadcast to every task.
MAX_BROADCAST_ROWS = 500_000


def checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast when it holds at most ``max_rows`` rows.

    Counting reads the dimension once; dimensions are small stored snapshots
    whose row counts come from Parquet footers.
    """
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


# A stored dimension up to this many bytes on disk is broadcast to every task.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def stored_broadcast(dim: DataFrame, stored_bytes: int,
                     max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``dim`` marked for broadcast when its stored snapshot is at most ``max_bytes``."""
    return F.broadcast(dim) if stored_bytes <= max_bytes else dim


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str], max_broadcast_rows: int = MAX_BROADCAST_ROWS,
           stored_bytes: int | None = None) -> DataFrame:
    """Add ``columns`` (output name -> dimension column) looked up by key.

    The dimension must hold at most one row per key (a current snapshot).
    With ``stored_bytes`` (its size on disk) the broadcast check needs no
    extra job; otherwise the rows are counted up to the bound.
    """
    side = dim.select(
        F.col(dim_key).alias("_lookup_key"),
        *[F.col(src).alias(out) for out, src in columns.items()],
    )
    if stored_bytes is not None:
        side = stored_broadcast(side, stored_bytes)
    else:
        side = checked_broadcast(side, max_broadcast_rows)
    fact = fact.drop(*[c for c in columns if c in fact.columns])
    joined = fact.join(side, fact[fact_key] == side["_lookup_key"], "left")
    return joined.drop("_lookup_key")


def enrich_order_fact(fact: DataFrame, dims: dict[str, DataFrame],
                      sizes: dict[str, int] | None = None) -> DataFrame:
    """Left lookups of current user, province and catalogue rows.

    ``sizes`` gives the stored bytes of each dimension snapshot, when known.
    The sku lookup runs first: it supplies the spu, trademark and category
    keys of the catalogue lookups that follow.
    """
    sizes = sizes or {}

    def look(df, name, key, cols):
        return lookup(df, dims[name], key, "id", cols, stored_bytes=sizes.get(name))

    fact = look(fact, "dim_user", "user_id", {
        "user_birthday": "birthday", "user_gender": "gender", "user_login_name": "login_name"})
    fact = look(fact, "dim_province", "province_id", {
        "province_name": "name", "province_area_code": "area_code",
        "province_iso_code": "iso_code", "province_3166_2_code": "iso_3166_2"})
    fact = look(fact, "dim_sku", "sku_id", {
        "spu_id": "spu_id", "tm_id": "tm_id", "category3_id": "category3_id"})
    fact = look(fact, "dim_spu", "spu_id", {"spu_name": "spu_name"})
    fact = look(fact, "dim_trademark", "tm_id", {"tm_name": "tm_name"})
    fact = look(fact, "dim_category3", "category3_id", {"category3_name": "name"})
    return fact.select(*ORDER_FACT_COLUMNS)
