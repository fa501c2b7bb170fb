"""Retention, campaign credit, identities and erasure against small models in plain Python.

All visitors, orders and accounts are made up for the tests.
"""

import json
import random
from collections import Counter

import pytest

from emporia.operators.audience import identities, last_touches, retention
from emporia.operators.behaviour import DAY_MS
from emporia.operators.erasure import erase_accounts, text_eraser
from emporia.sources.binlog import decode_changes
from tests.builders import T0, envelope, messages


def test_retention_counts_returning_visitors(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["busy", "busy", *"abcdef"]), T0 + rng.randrange(6 * DAY_MS)) for _ in range(60)] + [("once", T0 - 1), ("a", T0), ("a", T0)]
    days = {who: {t // DAY_MS for w, t in rows if w == who} for who, _ in rows}
    want = Counter((min(d), day - min(d)) for d in days.values() for day in d)
    got = retention(spark.createDataFrame(rows, "distinct_id string, t bigint")).selectExpr(
        "unix_date(first_day)", "day_number", "returned", "new_visitors", "rate").collect()
    assert {(r[0], r[1]): r[2] for r in got} == want and len(got) == len(want)
    assert all(r[3] == want[r[0], 0] and r[4] == r[2] / r[3] for r in got)


def test_orders_get_the_last_touch_before_them(spark):
    rng = random.Random(2)
    time = lambda: T0 + rng.randrange(300) * 60_000
    touches = [(rng.choice(["busy", "busy", "a"]), time(), rng.choice("xyz"), rng.choice([None, "m", ""]), rng.choice([None, "c"])) for _ in range(200)]
    orders = [(str(i), rng.choice(["busy", "a", "none", None, ""]), None if i == 3 else time()) for i in range(150)]
    orders += [("early", "busy", T0 - 1), ("late", "a", T0 + 90 * DAY_MS)]
    want = []
    for order, user, ts in orders:
        seen = [t for t in touches if t[0] == user and ts is not None and t[1] <= ts]
        best = min(seen, key=lambda t: (-t[1], [(v is not None, v or "") for v in t[2:]]), default=(None,) * 5)
        want.append((order, user, ts, *best[1:]))
    got = last_touches(spark.createDataFrame(orders, "order_id string, user_id string, order_ts bigint"),
                       spark.createDataFrame(touches, "user_id string, t bigint, utm_source string, utm_medium string, utm_campaign string"))
    got = got.selectExpr("order_id", "user_id", "order_ts", "unix_millis(touch_time)", "utm_source", "utm_medium", "utm_campaign")
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_identities_follow_links_of_any_length(spark):
    rng = random.Random(3)
    devices = [(f"m{rng.randrange(60)}", f"u{rng.randrange(90)}") for _ in range(70)]
    devices += [("shop", f"u{i}") for i in range(4)] + [("m0", None), ("", "u1"), (None, None), ("alone", None), ("u1", "U1 "), *devices[:5]]
    visitors = [(f"c{i}", f"v{i}") for i in range(20)] + [(f"c{i + 1}", f"v{i}") for i in range(20)] + [("u5", "v:5"), (None, "v99"), ("", "v3")]
    users = {d: {u for e, u in devices if e == d and u} for d, _ in devices}
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for kinds, pairs in ((("device", "user"), devices), (("user", "visitor"), visitors)):
        for pair in pairs:
            ids = [f"{kind}:{value}" for kind, value in zip(kinds, pair) if value]
            roots = sorted({root(i) for i in ids})
            if len(roots) == 2 and not (kinds[0] == "device" and len(users[pair[0]]) > 3):
                parent[roots[1]] = roots[0]
    sizes = Counter(root(x) for x in parent)
    want = {(*x.split(":", 1), root(x), sizes[root(x)]) for x in list(parent)}
    got = identities(spark.createDataFrame(devices, "device string, user string"), spark.createDataFrame(visitors, "user string, visitor string")).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_eraser_keeps_all_other_characters():
    text = ' { "data" : [ {"name":"A \\"b\\" }", "n": 1.50 , "x":{"name":[1]}}, {"name" :null}] ,"old":[{"name":"é"},null], "name":"t"}'
    want = ' { "data" : [ {"name":null, "n": 1.50 , "x":{"name":[1]}}, {"name" :null}] ,"old":[{"name":null},null], "name":"t"}'
    assert text_eraser()(text, ["name"], {0}) == want
    assert text_eraser()(text, ["name"], {1}) == text
    with pytest.raises((ValueError, IndexError)):
        text_eraser()('{"data": [{"name": ', ["name"], {0})


def test_deleted_accounts_lose_their_personal_data(spark):
    user = lambda i, **more: {"id": i, "name": f"name {i}", "email": None, "user_level": "1", **more}
    order = lambda i, who: {"id": i, "user_id": who, "consignee": "someone", "total_amount": 1.50}
    lenient = "{'database':'shopdb','table':'user_info','type':'INSERT','ts':5,'data':[{'id':'1','name':'left'},{'id':'2','name':'kept'}]}"
    texts = [
        envelope("user_info", [user("1"), user("2")]),
        envelope("user_info", [user("1")], "DELETE", T0 + 9),
        envelope("user_info", [user("2")], "DELETE", T0 + 1),
        envelope("user_info", [user("2", name="back")], "UPDATE", T0 + 2, old=[{"name": "name 2"}]),
        envelope("user_info", [user("1", name="new")], "UPDATE", T0 + 2, old=[{"name": "name 1", "user_level": "0"}]),
        envelope("order_info", [order("7", "1"), order("8", "2"), order("9", None)]),
        envelope("order_info", [order("7", 1)], "ARCHIVE"),
        envelope("user_info", [user("1")], database="elsewhere"),
        lenient, "no message", None,
    ]
    texts.append(texts[0])
    source = messages(spark, texts)
    cleaned = {r["msg_id"]: r["value"] for r in erase_accounts(source).collect()}
    assert len(cleaned) == len(texts)
    assert [i for i, text in enumerate(texts) if cleaned[i] == text] == [2, 3, 7, 9, 10]
    assert json.loads(cleaned[6])["data"][0] == {"id": "7", "user_id": 1, "consignee": None, "total_amount": 1.5}
    rows = lambda df: {(r["msg_id"], r["pos"]): (r["row"], r["old"]) for r in decode_changes(df).collect()}
    before, after = rows(source), rows(erase_accounts(source))
    gone = {(0, 0), (1, 0), (4, 0), (5, 0), (8, 0), (11, 0)} & set(before)
    assert before.keys() == after.keys() and {k for k in before if before[k] != after[k]} == gone
    assert after[4, 0] == ({"id": "1", "name": None, "email": None, "user_level": "1"}, {"name": None, "user_level": "0"})
    assert after[5, 0][0]["consignee"] is None and after[5, 0][0]["total_amount"] == before[5, 0][0]["total_amount"]
