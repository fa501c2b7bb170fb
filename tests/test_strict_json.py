"""Texts that hold JSON are no objects or arrays (all messages are made up for the tests)."""

import json

from emporia.operators.app_log import display_rows, nested_parts, parse_records, rejected_records
from emporia.sources.binlog import reject_envelopes
from tests.builders import envelope, messages


def test_change_rows_sent_as_text_are_rejected(spark):
    row = {"id": "1", "name": '{"a": 1}'}
    values = [envelope("user_info", json.dumps([row])), envelope("user_info", [json.dumps(row), row]),
              envelope("user_info", [row]), envelope("user_info", [row]) + " junk"]
    rejects = {r["msg_id"]: r["reason"] for r in reject_envelopes(messages(spark, values)).collect()}
    assert rejects == {0: "no_data", 1: "no_data", 3: "unparsable"}


def test_app_log_parts_sent_as_text(spark):
    common, shown = {"mid": "m"}, {"item": "7"}
    values = [{"common": json.dumps(common), "page": {}}, {"common": common, "page": "home"},
              {"common": common, "displays": [json.dumps(shown), shown]}, {"common": common, "page": {"page_id": "a"}}]
    parsed = parse_records(messages(spark, [json.dumps(v) for v in values])).cache()
    assert [(r["msg_id"], r["reason"]) for r in rejected_records(parsed).collect()] == [(0, "no_common")]
    assert [(r["msg_id"], r["pos"], r["item"]) for r in display_rows(parsed).collect()] == [(2, 1, "7")]
    pages = {r["msg_id"]: r["page_json"] for r in nested_parts(parsed).collect()}
    assert pages == {0: "{}", 1: '"home"', 2: None, 3: '{"page_id":"a"}'}
