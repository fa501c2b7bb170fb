"""Dimension reduction and incremental merge against a plain Python model.

The change rows are random and made up for the test.
"""

import random

from emporia.operators.dimensions import DIMENSIONS, reduce_to_current

SPEC = DIMENSIONS["dim_trademark"]


def _random_changes(rng, n=300):
    rows = []
    for i in range(n):
        rows.append((
            f"{rng.randrange(12)}" if rng.random() > 0.03 else None,   # id
            rng.randrange(0, 40),                                     # ts (many ties)
            rng.randrange(0, 10_000),                                 # msg_id
            rng.randrange(0, 3),                                      # pos
            rng.choice(["INSERT", "UPDATE", "DELETE"]),
            rng.choice(["a", "b", "c", None]),                        # tm_name (required)
            rng.choice(["l1", "l2", None, None]),                     # logo_url (sticky)
        ))
    return rows


SCHEMA = ("id string, ts long, msg_id long, pos int, sql_type string, tm_name string, "
          "logo_url string")


def _model(rows):
    kept = [r for r in rows if r[0] is not None and r[5] is not None]
    out = {}
    for rid in {r[0] for r in kept}:
        mine = sorted((r for r in kept if r[0] == rid), key=lambda r: (r[1], r[2], r[3]))
        logos = [r[6] for r in mine if r[6] is not None]
        out[rid] = (mine[-1][5], logos[-1] if logos else None)
    return out


def _as_dict(df):
    return {r["id"]: (r["tm_name"], r["logo_url"]) for r in df.collect()}


def _usable(df):
    return df.where("id IS NOT NULL AND tm_name IS NOT NULL")


def test_batch_reduction_matches_model(spark):
    rows = _random_changes(random.Random(3))
    got = reduce_to_current(_usable(spark.createDataFrame(rows, SCHEMA)), SPEC)
    assert _as_dict(got) == _model(rows)
