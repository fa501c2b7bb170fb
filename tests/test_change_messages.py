"""Change-envelope decoding, quarantine, column audit and dimension rules.

All messages here are made up for the tests.
"""

from pyspark.sql import functions as F

from emporia.operators.dimensions import DIMENSIONS
from emporia.plans.binlog import column_changes, replay_window
from emporia.plans.dimensions import build_dimension
from emporia.sources.binlog import decode_changes, reject_envelopes
from tests.builders import T0, envelope, messages


def test_bad_messages_are_quarantined_with_reasons(spark):
    values = [
        "{bad", "", "null", None, "[1, 2]",
        envelope("user_info", [], typ="INSERT"),
        json_ddl(),
        envelope("user_info", [{"id": "1"}], database="mysql"),
        envelope("undo_log", [{"id": "1"}]),
        envelope("user_info", [{"id": "1"}], typ="TRUNCATE"),
        envelope("user_info", [{"id": "1"}, {"id": "2"}], typ="UPDATE", old=[{"name": "x"}]),
        envelope("user_info", [{"id": "1"}]),
    ]
    rejects = {r["msg_id"]: r["reason"] for r in reject_envelopes(messages(spark, values)).collect()}
    assert rejects == {
        0: "unparsable", 1: "unparsable", 2: "unparsable", 3: "unparsable", 4: "unparsable",
        5: "no_data", 6: "no_data", 7: "other_database", 8: "unknown_table",
        9: "unknown_type", 10: "old_too_short",
    }
    assert decode_changes(messages(spark, values)).count() == 1


def json_ddl() -> str:
    return ('{"database": "shopdb", "table": "user_info", "type": "ALTER", "ts": 1, '
            '"isDdl": true, "data": null, "sql": "ALTER TABLE user_info ADD c int"}')


def test_multi_row_envelope_pairs_old_by_position(spark):
    value = envelope("user_info", [{"id": "1", "email": "a"}, {"id": "2", "email": None}],
                     typ="UPDATE", old=[{"email": "x"}, {"email": None}])
    rows = decode_changes(messages(spark, [value])).orderBy("pos").collect()
    assert [(r["pos"], r["id"]) for r in rows] == [(0, "1"), (1, "2")]
    assert rows[0]["old"] == {"email": "x"}
    assert rows[1]["old"] == {"email": None}
    assert rows[1]["row"]["email"] is None


def test_column_changes_tell_null_before_from_unchanged(spark):
    value = envelope("user_info", [{"id": "7", "email": "new", "name": "n"}], typ="UPDATE",
                     old=[{"email": None}])
    out = {r["column_name"]: r for r in
           column_changes(decode_changes(messages(spark, [value]))).collect()}
    assert out["email"]["before"] is None and out["email"]["after"] == "new"
    assert out["email"]["updated"] is True
    assert out["name"]["before"] == "n" and out["name"]["updated"] is False


def test_column_changes_for_insert_and_delete(spark):
    values = [envelope("user_info", [{"id": "1", "name": "a"}]),
              envelope("user_info", [{"id": "1", "name": "a"}], typ="DELETE")]
    rows = column_changes(decode_changes(messages(spark, values))).where(
        F.col("column_name") == "name").orderBy("msg_id").collect()
    assert (rows[0]["before"], rows[0]["after"], rows[0]["updated"]) == (None, "a", True)
    assert (rows[1]["before"], rows[1]["after"], rows[1]["updated"]) == ("a", None, True)


def user(uid: str, **over) -> dict:
    row = {"id": uid, "login_name": "u" + uid, "nick_name": "n", "name": "nm",
           "phone_num": "1", "email": "e@x", "user_level": "1", "birthday": "2000-01-01",
           "gender": "F", "create_time": "2026-03-01 00:00:00", "passwd": "made-up"}
    row.update(over)
    return row


def test_null_required_column_skips_the_change(spark):
    values = [envelope("user_info", [user("1")], ts=T0),
              envelope("user_info", [user("1", email=None, name="later")], typ="UPDATE",
                       ts=T0 + 1, old=[{"email": "e@x"}])]
    dim = build_dimension(messages(spark, values), DIMENSIONS["dim_user"]).collect()
    assert len(dim) == 1 and dim[0]["name"] == "nm" and dim[0]["email"] == "e@x"


def test_delete_is_a_write_unless_deletes_apply(spark):
    values = [envelope("user_info", [user("1")], ts=T0),
              envelope("user_info", [user("1", name="gone")], typ="DELETE", ts=T0 + 1),
              envelope("user_info", [user("2")], typ="DELETE", ts=T0),
              envelope("user_info", [user("2", name="back")], ts=T0 + 5)]
    spec = DIMENSIONS["dim_user"]
    kept = {r["id"]: r["name"] for r in build_dimension(messages(spark, values), spec).collect()}
    assert kept == {"1": "gone", "2": "back"}
    live = {r["id"] for r in build_dimension(messages(spark, values), spec,
                                             apply_deletes=True).collect()}
    assert live == {"2"}


def test_trademark_without_logo_keeps_the_earlier_logo(spark):
    values = [envelope("base_trademark", [{"id": "7", "tm_name": "A", "logo_url": "l1"}], ts=T0),
              envelope("base_trademark", [{"id": "7", "tm_name": "B", "logo_url": None}],
                       typ="UPDATE", ts=T0 + 1, old=[{"tm_name": "A"}]),
              envelope("base_trademark", [{"id": "8", "tm_name": "C", "logo_url": None}], ts=T0)]
    dim = {r["id"]: (r["tm_name"], r["logo_url"]) for r in
           build_dimension(messages(spark, values), DIMENSIONS["dim_trademark"]).collect()}
    assert dim == {"7": ("B", "l1"), "8": ("C", None)}


def test_redelivery_counts_at_its_first_arrival(spark):
    first = envelope("user_info", [user("1", name="first")], ts=T0, id=1)
    other = envelope("user_info", [user("1", name="other")], ts=T0, id=2)
    # The first message arrives again after the other one, with the same text.
    dim = build_dimension(messages(spark, [first, other, first]), DIMENSIONS["dim_user"])
    assert dim.collect()[0]["name"] == "other"


def test_latest_change_wins_by_change_time_not_arrival(spark):
    newer = envelope("user_info", [user("1", name="newer")], ts=T0 + 10)
    older = envelope("user_info", [user("1", name="older")], ts=T0)
    dim = build_dimension(messages(spark, [newer, older]), DIMENSIONS["dim_user"])
    assert dim.collect()[0]["name"] == "newer"


def test_replay_window_modes(spark):
    msgs = messages(spark, ["a", "b", "c", "d"])
    assert replay_window(msgs, "earliest").count() == 4
    assert replay_window(msgs, "latest").count() == 0
    assert replay_window(msgs, "timestamp", "2026-03-02 00:00:02").count() == 2
    assert replay_window(msgs, "committed", committed_msg_id=0).count() == 3
    assert replay_window(msgs, "unknown-mode").count() == 4
