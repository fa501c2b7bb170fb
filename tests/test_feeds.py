"""Export feeds checked against the landed rows read independently."""

import json
import os
from collections import Counter

import duckdb

from emporia.plans import events
from tests.conftest import data_root


def _landed_rows(folder: str) -> list[dict]:
    path = os.path.join(data_root(), folder, "user_action_log.parquet")
    con = duckdb.connect()
    df = con.execute(f"SELECT * FROM read_parquet('{path}')").df()
    return [{k: (None if v is None or v != v else v) for k, v in rec.items()}
            for rec in df.to_dict("records")]


def _key(obj: dict) -> str:
    return json.dumps(obj, sort_keys=True, ensure_ascii=False)


def test_csv_export_to_json_objects_round_trip(spark, odd):
    got = Counter(_key(json.loads(r["json"])) for r in
                  events.csv_to_json_events(spark, odd).collect())
    want = Counter(_key({k: v for k, v in row.items() if v not in (None, "")})
                   for row in _landed_rows("odd"))
    assert got == want


def test_packed_arrays_explode_back_to_the_rows(spark, odd):
    got = Counter(_key(json.loads(r["json"])) for r in
                  events.json_array_explode(spark, odd).collect())
    want = Counter(_key(row) for row in _landed_rows("odd"))
    assert got == want
    arrays = events.csv_to_json_packs(spark, odd).collect()
    assert sum(r["rows"] for r in arrays) == sum(want.values())
