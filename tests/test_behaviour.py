"""Visits, funnels, features, versions and buyer scores against small models in plain Python.

All events and changes are made up for the tests: one very busy key with events close to
each other and to the edges of time slices, and a few quiet ones.
"""

import random
from collections import Counter

from emporia.operators.behaviour import DAY_MS, HOUR_MS, VISIT_GAP_MS, daily_funnel, submission_features, visits
from emporia.operators.dimensions import DIMENSIONS, states, versions
from emporia.operators.sales import rated, score_floors
from tests.builders import T0

STAGES = ["ProductExposure", "AddToCart", "SubmitOrder", "PayOrder"]
SCHEMA = ("msg_id bigint, distinct_id string, user_id string, t bigint, event_time bigint, event string, route string, "
          "commodity_id string, spu_id string, utm_source string")


def _events(seed: int, n: int = 900) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        who = "busy" if rng.random() < 0.7 else f"u{rng.randrange(6)}"
        # Steps of 10 minutes hit the edges of slices, days and gaps exactly.
        t = T0 + rng.randrange(3 * 144) * 600_000 + rng.choice([0, 0, 1, -1, 599_999, rng.randrange(600_000)])
        event = rng.choice([*STAGES, "$pageview", None])
        product = rng.choice([None, "", "p1", "p2", "p3"])
        rows.append((i, who, who, t, t, event, "page_view" if event == "$pageview" else "action", product, product,
                     rng.choice([None, None, "ad", ""])))
    return rows + rows[:20]


def test_visits_of_a_busy_visitor(spark):
    rows = _events(1)
    want = []
    for who in {r[1] for r in rows}:
        visit = []
        for r in [*sorted((r for r in rows if r[1] == who), key=lambda r: r[3]), None]:
            if visit and (r is None or r[3] - visit[-1][3] > VISIT_GAP_MS):
                sources = sorted((v[3], v[9]) for v in visit if v[9] is not None)
                want.append((who, visit[0][3], visit[-1][3], len(visit), sum(v[6] == "page_view" for v in visit),
                             len({v[7] for v in visit} - {None}), sources[0][1] if sources else None, any(v[5] == "PayOrder" for v in visit)))
                visit = []
            visit.append(r)
    got = visits(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "distinct_id", "unix_millis(visit_start)", "unix_millis(visit_end)", "events", "page_views", "products", "source", "paid")
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_funnel_takes_stages_in_order_of_time(spark):
    rows = _events(2, 250)
    want = {}
    for day in {(r[3] // DAY_MS) for r in rows if r[5] in STAGES}:
        for who in {r[1] for r in rows}:
            last = -1
            for k, stage in enumerate(STAGES, 1):
                times = [r[3] for r in rows if r[1] == who and r[3] // DAY_MS == day and r[5] == stage and r[3] >= last]
                last = min(times, default=float("inf"))
                want[day, k] = want.get((day, k), 0) + bool(times)
    got = daily_funnel(spark.createDataFrame(rows, SCHEMA)).selectExpr("unix_date(day)", "stage", "visitors", "rate").collect()
    assert {(r[0], r[1]): r[2] for r in got} == want and len(got) == len(want)
    assert all(r[3] == (r[2] / want[r[0], 1] if want[r[0], 1] else None) for r in got)


def test_features_see_only_earlier_events(spark):
    rows = _events(3)[:900]
    want = set()
    for o in (r for r in rows if r[5] == "SubmitOrder"):
        earlier = [r for r in rows if r[2] == o[2] and r[4] < o[4]]
        day = [r for r in earlier if r[4] >= o[4] - DAY_MS]
        paid = max((r[4] for r in earlier if r[5] == "PayOrder"), default=None)
        want.add((o[0], o[2], o[4], sum(r[4] >= o[4] - HOUR_MS for r in day), sum(r[6] == "page_view" for r in day),
                  sum(r[5] == "AddToCart" for r in day), len({r[8] for r in day} - {None}), None if paid is None else o[4] - paid))
    got = submission_features(spark.createDataFrame(rows, SCHEMA)).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_versions_of_a_busy_row_keep_the_logo(spark):
    rng, spec = random.Random(4), DIMENSIONS["dim_trademark"]
    rows = [(i, 0, None if i == 5 else T0 + rng.randrange(40) * 300_000, rng.choice("aab"), rng.choice("xxy"), rng.choice([None, None, "l1", "l2"]))
            for i in range(300)]
    want = []
    for key in "ab":
        states_of, logo = {}, None
        for r in sorted((r for r in rows if r[3] == key), key=lambda r: (r[2] or 0, r[0])):
            logo = r[5] or logo
            states_of[r[2]] = {"tm_name": r[4], "logo_url": logo}
        kept = [(at, s) for (at, s), (_, before) in zip(states_of.items(), [(0, None), *states_of.items()]) if s != before]
        want += [(key, at, after, after is None, s) for (at, s), (after, _) in zip(kept, [*kept[1:], (None, None)])]
    changes = spark.createDataFrame(rows, "msg_id bigint, pos int, ts bigint, id string, tm_name string, logo_url string")
    got = versions(states(changes, spec)).select("id", "valid_from", "valid_to", "is_current", "attrs").collect()
    order = lambda r: (r[0], r[1] or 0)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_scores_of_users_with_equal_values(spark):
    rng = random.Random(5)
    values = [float(rng.choice([1, 1, 1, 2, 3, rng.randrange(50)])) for _ in range(333)]
    users = spark.createDataFrame([(v,) for v in values], "v double")
    got = users.select("v", rated("v", score_floors(users, "v", ranges=7)).alias("score")).distinct().collect()
    assert {r["v"]: r["score"] for r in got} == {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}
    none = users.where("v < 0")
    assert none.select(rated("v", score_floors(none, "v"))).collect() == []
