"""Physical plan checks and stored-table behaviour of the jobs."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporia.plans import binlog, dimensions, events, metrics, orders
from emporia.session import local_path, run_dir
from emporia.sources import landed

JOBS = [
    binlog.binlog_decode, binlog.binlog_column_changes, dimensions.dim_user,
    dimensions.dim_trademark, orders.order_detail_interval_join,
    orders.order_coupon_session_join, orders.order_detail_unmatched, events.event_log_route,
    events.url_params_explode, metrics.page_view_10min, metrics.daily_uv_approx,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_in_the_jvm_and_never_pair_all_rows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job.__name__} plan holds {bad}"


def test_event_names_are_broadcast(spark, sf0001):
    plan = _plan(events.event_fact_normalize(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = events.url_params_explode(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<url:string>" in scan


def test_backfill_replaces_only_chosen_days(spark, sf0001):
    work = local_path(run_dir(spark, "backfill_test"))
    path = f"{work}/fact"
    dims = orders.sync_order_dimensions(spark, sf0001, work)
    orders.write_order_fact(orders.build_order_fact(spark, sf0001, work, dims), path)
    before = _files(path)
    for _ in range(2):
        orders.backfill_order_fact(spark, sf0001, work, path, "20260304", "20260305", dims)
    after = _files(path)
    chosen = ("dt=20260304", "dt=20260305")
    untouched = {k: v for k, v in before.items() if not k.startswith(chosen)}
    assert untouched and all(after.get(k) == v for k, v in untouched.items())
    stored = orders.read_order_fact(spark, path)
    assert stored.count() == orders.build_order_fact(spark, sf0001, work, dims).count()


def _files(root: str) -> dict:
    out = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(folder, name)
                with open(full, "rb") as fh:
                    out[os.path.relpath(full, root)] = fh.read()
    return out


def test_raw_landing_stores_values_unchanged(spark, sf0001):
    from emporia.plans.binlog import land_raw
    from emporia.sources import landed

    messages = landed.trade_messages(spark, sf0001)
    path = f"{run_dir(spark, 'raw_landing_test')}/raw"
    land_raw(messages, path)
    stored = spark.read.parquet(path).select("topic", "value")
    source = messages.where(F.col("value").isNotNull()).select("topic", "value")
    assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0


def test_lookup_broadcasts_only_within_the_bound(spark):
    from emporia.operators.lookups import lookup

    fact = spark.range(100).selectExpr("cast(id % 7 as string) as k", "id")
    dim = spark.range(7).selectExpr("cast(id as string) as id", "concat('n', id) as name")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        small = lookup(fact, dim, "k", "id", {"name": "name"}, stored_bytes=1_000)
        large = lookup(fact, dim, "k", "id", {"name": "name"}, stored_bytes=10**12)
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_spread_only_touches_inputs_with_few_splits(spark):
    from emporia.sources.landed import spread

    cores = spark.sparkContext.defaultParallelism
    few = spark.range(10).coalesce(1)
    many = spark.range(1000).repartition(cores * 2)
    assert spread(few).rdd.getNumPartitions() == cores
    assert spread(many) is many


def test_json_events_give_the_same_routes_as_the_flat_log(spark, sf0001):
    from emporia.plans import events

    counts = lambda df: {(r["route"], r["event_time"]): r["count"] for r in df.groupBy("route", "event_time").count().collect()}
    feed = events.csv_to_json_events(spark, sf0001).select(F.col("json").alias("value"))
    routed = events.route_json_events(feed, landed.dictionary_lines(spark, sf0001), run_dir(spark, "json_feed_test"))
    assert counts(routed) == counts(events.event_log_route(spark, sf0001))


def test_every_landed_event_message_is_routed_or_rejected(spark, sf0001, monkeypatch):
    from emporia.plans import events

    folder = run_dir(spark, "json_topic_test")
    monkeypatch.setattr(events, "run_dir", lambda *_: folder)
    texts = [r["value"] for r in landed.event_messages(spark, sf0001).collect()]
    good, libs = 0, []
    for text in texts:
        try:
            event = json.loads(text or "")
        except ValueError:
            continue
        if isinstance(event, dict) and not any(isinstance(v, (dict, list)) for v in event.values()):
            good += 1
            lib = event.get("$lib")
            libs.append(event.get("lib") if lib is None else lib)
    rows = events.json_event_route(spark, sf0001).collect()
    rejects = spark.read.parquet(f"{folder}/rejects").count()
    assert len(rows) == good and rejects == len(texts) - good > 0
    assert Counter(r["lib"] for r in rows) == Counter(lib or None for lib in libs)


def test_order_fact_gets_few_files_a_day(spark):
    path = f"{run_dir(spark, 'few_files_test')}/fact"
    fact = spark.range(0, 4000, 1, 16).selectExpr("id", "concat('2026030', id % 4) AS dt")
    orders.write_order_fact(fact, path)
    assert len(_files(local_path(path))) <= 8
