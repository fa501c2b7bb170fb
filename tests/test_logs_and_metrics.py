"""App log classification, event routing, URL parameters, feeds and metrics.

Every record here is made up for the tests.
"""

import json

from emporia.operators.app_log import (
    display_rows,
    nested_parts,
    page_rows,
    parse_records,
    rejected_records,
    start_rows,
)
from emporia.operators.event_log import event_fact, load_dictionary, with_route
from emporia.operators.url_params import url_parameters
from emporia.schemas import EVENT_DICTIONARY_SCHEMA
from tests.builders import action_rows, messages

COMMON = {"mid": "m1", "uid": "8", "ar": 1.50}


def _parsed(spark, records):
    values = [r if isinstance(r, str) or r is None else json.dumps(r) for r in records]
    return parse_records(messages(spark, values, topic="ods_base_log"))


def test_app_log_classification(spark):
    parsed = _parsed(spark, [
        {"common": COMMON, "start": {"entry": "icon", "loading_time": "12"},
         "displays": [{"item": "1"}], "ts": 5},                                     # 0 start
        {"common": COMMON, "page": {"page_id": "home"}, "displays": [], "ts": 6},   # 1 nothing
        {"page": {"page_id": "home"}, "ts": 7},                                     # 2 no common
        {"common": COMMON, "page": {"page_id": "p"},
         "displays": [{"item": "a", "order": 1, "pos_id": 2}, 5, {"item": {"k": 1}}],
         "ts": 8},                                                                  # 3 display
        {"common": COMMON, "ts": 9},                                                # 4 page
        {"common": None, "page": {}, "ts": 10},                                     # 5 no common
        "{broken", "", "null", None,                                                # 6-9 bad
        {"common": COMMON, "page": {"during_time": 1.9, "item": {"a": 1}}, "ts": "11"},  # 10
    ])
    starts = start_rows(parsed).collect()
    assert [(r["msg_id"], r["entry"], r["loading_time"], r["open_ad_id"], r["ar"])
            for r in starts] == [(0, "icon", 12, 0, "1.5")]
    displays = sorted((r["msg_id"], r["pos"], r["item"], r["order"], r["pos_id"], r["page_id"])
                      for r in display_rows(parsed).collect())
    assert displays == [(3, 0, "a", 1, "2", "p"), (3, 2, '{"k":1}', 0, None, "p")]
    pages = {r["msg_id"]: r for r in page_rows(parsed).collect()}
    assert set(pages) == {4, 10}
    assert pages[4]["during_time"] == 0 and pages[4]["page_id"] is None
    assert pages[10]["during_time"] == 0 and pages[10]["item"] == '{"a":1}'
    assert pages[10]["ts"] == 11
    rejects = {r["msg_id"]: r["reason"] for r in rejected_records(parsed).collect()}
    assert rejects == {2: "no_common", 5: "no_common", 6: "unparsable", 7: "unparsable",
                       8: "unparsable", 9: "unparsable"}


def test_nested_parts(spark):
    parsed = _parsed(spark, [
        {"page": {"page_id": "x"}, "displays": [{"item": "a"}, 3, {"item": 7}],
         "actions": [{}, {}], "ts": 1},
        {"common": {"mid": "m"}, "displays": "not-an-array", "ts": 2},
    ])
    rows = {r["msg_id"]: r for r in nested_parts(parsed).collect()}
    assert json.loads(rows[0]["page_json"]) == {"page_id": "x"}
    assert rows[0]["display_count"] == 3 and rows[0]["display_items"] == ["a", "7"]
    assert rows[0]["action_count"] == 2 and rows[0]["mid"] is None
    assert rows[1]["page_json"] is None and rows[1]["display_count"] is None
    assert rows[1]["action_count"] is None and rows[1]["mid"] == "m"


def _dictionary(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), EVENT_DICTIONARY_SCHEMA)


def test_dictionary_lines(spark):
    d = load_dictionary(_dictionary(spark, [
        "a,first", " b , spaced name ", "", "# comment", "noComma", "a,second,extra", ",empty"]))
    got = {r["event"]: (r["event_name"], r["line_no"]) for r in d.collect()}
    assert got == {"a": ("second", 6), "b": ("spaced name", 2)}


def test_event_normalisation_and_routing(spark):
    raw = action_rows(spark, [
        {"event": "ProductExposure", "time": "2026-03-02 00:00:01.250", "commodity_id": "5"},
        {"event": "productexposure", "time": "2026-03-02 00:00:01"},
        {"event": None, "time": "2026-03-02 00:00:01.5"},
        {"event": "$pageview", "time": "2026/03/02 00:00:01.000"},
        {"event": " a ", "time": "2026-02-30 00:00:01.000", "utm_matching_type": "m"},
    ])
    dictionary = _dictionary(spark, ["ProductExposure,shown", "a,padded code"])
    rows = with_route(event_fact(raw, dictionary)).collect()
    got = [(r["route"], r["event_name"], r["event_time"], r["spu_id"]) for r in rows]
    assert got == [("exposure", "shown", 1772409601250, "5"), ("action", None, 0, None),
                   ("action", None, 0, None), ("page_view", None, 0, None),
                   ("action", None, 0, None)]
    assert rows[4]["utm_matching_type"] == "m"
    assert rows[2]["event_time_stamp"] == "2026-03-02 00:00:01.5"


def test_url_parameters(spark):
    raw = action_rows(spark, [{"url": "http://x/p?a=1&b&a=2=3&c="}, {"url": "http://x/p?a=1&b&a=2=3&c="},
                              {"url": "http://x/q"}, {"url": None}, {"url": "http://x/r?"}])
    got = {(r["name"], r["value"], r["rows"]) for r in url_parameters(raw).collect()}
    assert got == {("a", "2=3", 2), ("c", "", 2)}


def test_dictionary_from_a_text_file(spark, tmp_path):
    from emporia.sources.landed import read_dictionary_text

    path = tmp_path / "events.txt"
    path.write_text("a,first\n\n# comment\nb , bee\na,second\n", encoding="utf-8")
    got = {r["event"]: r["event_name"] for r in
           load_dictionary(read_dictionary_text(spark, str(path))).collect()}
    assert got == {"a": "second", "b": "bee"}


def test_money_cleansing_and_raw_text(spark, tmp_path):
    from emporia.functions.cleanse import amounts_cleanse
    from emporia.sources.landed import raw_text

    df = spark.createDataFrame([("12.50", None), ("abc", " 3 "), ("", "1e2")], "a string, b string")
    got = [tuple(r) for r in amounts_cleanse(df, ["a", "b"]).collect()]
    assert got == [(12.5, 0.0), (0.0, 3.0), (0.0, 100.0)]
    path = tmp_path / "lines.txt"
    path.write_text("{bad\n\n{\"a\": 1}\n", encoding="utf-8")
    assert [r["value"] for r in raw_text(spark, str(path)).collect()] == ["{bad", "", '{"a": 1}']
