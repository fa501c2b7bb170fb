"""Dimension jobs: the six keyed dimension tables kept current from changes.

Each ``dim_*`` function reads the landed change messages of a warehouse data
folder and returns the current dimension.  ``dimension_sync`` is the whole
job: it decodes the change messages once, writes the six keyed snapshots, a
log of changes skipped for missing required columns and a quarantine of
messages that cannot be decoded, and returns the snapshots in one keyed
layout ``(dim, id, attrs)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.dimensions import (
    DIMENSIONS,
    DimensionSpec,
    as_attribute_rows,
    reduce_to_current,
    required_present,
    states,
    versions,
)
from emporia.plans.changes_sql import decoded_changes_cte
from emporia.session import run_dir, run_jobs, table_path
from emporia.sources import landed
from emporia.sources.binlog import flatten_row, reject_envelopes, tables_changes

def _source_messages(spark: SparkSession, data_dir: str, spec: DimensionSpec) -> DataFrame:
    # User rows come with the trade changes; the catalogue tables with the catalog changes.
    return landed.read_messages(spark, table_path(data_dir, source_of(spec)))


def build_dimension(messages: DataFrame, spec: DimensionSpec, apply_deletes: bool = False) -> DataFrame:
    """One dimension from landed change messages (redeliveries counted once)."""
    changes = flatten_row(tables_changes(messages, [spec.table], columns=["id", *spec.columns]),
                          ["id", *spec.columns])
    return reduce_to_current(changes.where(required_present(spec)), spec, apply_deletes)


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current user row per user id (deleted users keep their last values)."""
    spec = DIMENSIONS["dim_user"]
    return build_dimension(_source_messages(spark, data_dir, spec), spec)


def dim_user_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current user row per id, leaving out users whose last change is a delete."""
    spec = DIMENSIONS["dim_user"]
    return build_dimension(_source_messages(spark, data_dir, spec), spec, apply_deletes=True)


def dim_spu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current product (spu) row per id."""
    spec = DIMENSIONS["dim_spu"]
    return build_dimension(_source_messages(spark, data_dir, spec), spec)


def dim_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock-keeping unit row per id."""
    spec = DIMENSIONS["dim_sku"]
    return build_dimension(_source_messages(spark, data_dir, spec), spec)


def dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current province row per id."""
    spec = DIMENSIONS["dim_province"]
    return build_dimension(_source_messages(spark, data_dir, spec), spec)


def dim_trademark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trademark row per id; a change without a logo keeps the earlier logo."""
    spec = DIMENSIONS["dim_trademark"]
    return build_dimension(_source_messages(spark, data_dir, spec), spec)


def dim_category3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current third-level category row per id."""
    spec = DIMENSIONS["dim_category3"]
    return build_dimension(_source_messages(spark, data_dir, spec), spec)


def sync_dimensions(sources: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write the six dimension snapshots, the skip log and the quarantine.

    ``sources`` maps a source name to its landed change messages and each
    dimension to the source that carries its table (see ``source_of``).  The
    decoded change rows of a source are persisted once and reduced per
    dimension.  Changes skipped for a missing required column are logged to ``_skipped`` and undecodable messages to
    ``_rejects``.  Returns the snapshot paths.
    """
    paths: dict[str, str] = {}
    writes, persisted = [], []
    try:
        for source, messages in sources.items():
            specs = [s for s in DIMENSIONS.values() if source_of(s) == source]
            if not specs:
                continue
            columns = sorted({"id", *(c for s in specs for c in s.columns)})
            changes = tables_changes(messages, sorted({s.table for s in specs}), columns=columns)
            changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(changes)
            skipped = None
            for spec in specs:
                flat = flatten_row(changes.where(F.col("table_name") == spec.table),
                                   ["id", *spec.columns])
                current = reduce_to_current(flat.where(required_present(spec)), spec)
                path = f"{out_dir}/{spec.name}"
                writes.append(lambda df=current, p=path: df.write.mode("overwrite").parquet(p))
                paths[spec.name] = path
                rows = flat.where(~required_present(spec)).select(
                    F.lit(spec.table).alias("table_name"), "msg_id", "pos", "ts", "sql_type",
                    "id")
                skipped = rows if skipped is None else skipped.unionByName(rows)
            # The skip log unions one frame per dimension; it is small, so it is
            # written from as many tasks as the cluster has cores.
            cores = messages.sparkSession.sparkContext.defaultParallelism
            writes.append(lambda df=skipped.coalesce(cores), p=f"{out_dir}/_skipped/{source}":
                          df.write.mode("overwrite").parquet(p))
            writes.append(lambda m=messages, p=f"{out_dir}/_rejects/{source}":
                          reject_envelopes(m).write.mode("overwrite").parquet(p))
        run_jobs(writes)
    finally:
        for df in persisted:
            df.unpersist()
    return paths


def source_of(spec: DimensionSpec) -> str:
    """The landed message table that carries a dimension's changes."""
    return "trade_binlog" if spec.table == "user_info" else "catalog_binlog"


def read_snapshot(spark: SparkSession, path: str, spec: DimensionSpec) -> DataFrame:
    """A stored dimension snapshot as ``id`` plus the spec's columns."""
    return spark.read.parquet(path).select("id", *spec.columns)


def dimension_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dimension job; returns ``dim, id, attrs`` of all six snapshots."""
    sources = {
        "trade_binlog": landed.trade_messages(spark, data_dir),
        "catalog_binlog": landed.catalog_messages(spark, data_dir),
    }
    paths = sync_dimensions(sources, run_dir(spark, "dimension_sync"))
    parts = [as_attribute_rows(read_snapshot(spark, paths[name], DIMENSIONS[name]),
                               DIMENSIONS[name]) for name in DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the six dimension tables with its validity period."""
    parts = []
    for source in ("trade_binlog", "catalog_binlog"):
        specs = [s for s in DIMENSIONS.values() if source_of(s) == source]
        columns = sorted({"id", *(c for s in specs for c in s.columns)})
        changes = tables_changes(landed.read_messages(spark, table_path(data_dir, source)), sorted(s.table for s in specs), columns=columns)
        for spec in specs:
            flat = flatten_row(changes.where(F.col("table_name") == spec.table), ["id", *spec.columns])
            parts.append(states(flat.where(required_present(spec)), spec))
    # Stored once, as the versions are found by reading the states several times.
    found, path = reduce(DataFrame.unionByName, parts), f"{run_dir(spark, 'dimension_history')}/states"
    found.write.parquet(path)
    return versions(spark.read.schema(found.schema).parquet(path))


# --- reference statements ------------------------------------------------------

def dimension_select(spec: DimensionSpec, changes: str = "changes",
                     apply_deletes: bool = False) -> str:
    """Reference query of one dimension over a decoded-changes CTE named ``changes``."""
    fields = ",\n           ".join(
        f"json_extract_string(r, '$.{c}') AS {c}" for c in ("id", *spec.columns))
    required = " AND ".join(f"{c} IS NOT NULL" for c in ("id", *spec.required))
    order = "ts DESC, msg_id DESC, pos DESC"
    plain = [c for c in spec.columns if c not in spec.sticky]
    sticky = [
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY id ORDER BY {order} ROWS BETWEEN "
        f"UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {c}" for c in spec.sticky]
    cols = ", ".join(["id", *plain, "sql_type", *sticky])
    deletes = " AND sql_type <> 'DELETE'" if apply_deletes else ""
    return f"""SELECT id, {", ".join(spec.columns)} FROM (
  SELECT {cols}, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn
  FROM (
    SELECT ts, msg_id, pos, sql_type,
           {fields}
    FROM {changes} WHERE table_name = '{spec.table}'
  ) flat
  WHERE {required}
) ranked WHERE rn = 1{deletes}"""


def dimension_sql(spec: DimensionSpec, apply_deletes: bool = False) -> str:
    """Reference statement of one dimension: the last valid change per id."""
    return ("WITH " + decoded_changes_cte(source_of(spec)) + "\n"
            + dimension_select(spec, "changes", apply_deletes))


DIM_USER_SQL = dimension_sql(DIMENSIONS["dim_user"])
DIM_USER_APPLY_DELETES_SQL = dimension_sql(DIMENSIONS["dim_user"], apply_deletes=True)
DIM_SPU_SQL = dimension_sql(DIMENSIONS["dim_spu"])
DIM_SKU_SQL = dimension_sql(DIMENSIONS["dim_sku"])
DIM_PROVINCE_SQL = dimension_sql(DIMENSIONS["dim_province"])
DIM_TRADEMARK_SQL = dimension_sql(DIMENSIONS["dim_trademark"])
DIM_CATEGORY3_SQL = dimension_sql(DIMENSIONS["dim_category3"])


DIMENSION_SYNC_SQL = (
    "WITH " + decoded_changes_cte("trade_binlog", prefix="t_") + ","
    + decoded_changes_cte("catalog_binlog", prefix="c_") + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{spec.table}' AS dim, id, "
        f"MAP([{', '.join(repr(c) for c in spec.columns)}], [{', '.join(spec.columns)}]) AS attrs "
        f"FROM ({dimension_select(spec, 't_changes' if spec.table == 'user_info' else 'c_changes')})"
        f" d_{spec.name}"
        for spec in DIMENSIONS.values())
)


def history_select(spec: DimensionSpec, changes: str) -> str:
    """Reference query of one dimension's versions over a decoded-changes CTE."""
    fields = ", ".join(f"json_extract_string(r, '$.{c}') AS {c}" for c in ("id", *spec.columns))
    required = " AND ".join(f"{c} IS NOT NULL" for c in ("id", *spec.required))
    state = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY id ORDER BY ts, msg_id, pos ROWS UNBOUNDED PRECEDING) AS {c}"
        if c in spec.sticky else c for c in spec.columns)
    packed = f"[{', '.join(spec.columns)}]"
    return f"""SELECT '{spec.table}' AS dim, id, ts AS valid_from, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS valid_to,
       lead(ts) OVER (PARTITION BY id ORDER BY ts) IS NULL AS is_current,
       MAP([{', '.join(repr(c) for c in spec.columns)}], {packed}) AS attrs
FROM (SELECT *, lag({packed}) OVER (PARTITION BY id ORDER BY ts) AS before
      FROM (SELECT id, ts, msg_id, pos, {state} FROM (SELECT ts, msg_id, pos, {fields} FROM {changes} WHERE table_name = '{spec.table}') f
            WHERE {required}) s
      QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY msg_id DESC, pos DESC) = 1) v
WHERE before IS DISTINCT FROM {packed}"""


DIMENSION_HISTORY_SQL = (
    "WITH " + decoded_changes_cte("trade_binlog", prefix="t_") + "," + decoded_changes_cte("catalog_binlog", prefix="c_") + "\n"
    + "\nUNION ALL\n".join(f"SELECT * FROM ({history_select(spec, 't_changes' if spec.table == 'user_info' else 'c_changes')}) h_{spec.name}"
                           for spec in DIMENSIONS.values())
)
