from emporia.plans import orders
from tests.compare import assert_same_rows, duck_result


def test_interval_join_matches_reference(spark, sf001):
    got = orders.order_detail_interval_join(spark, sf001)
    want = duck_result(sf001, orders.ORDER_DETAIL_INTERVAL_JOIN_SQL)
    assert len(want) > 0
    assert_same_rows(got, want)


def test_interval_join_on_odd_rows(spark, odd):
    got = orders.order_detail_interval_join(spark, odd)
    want = duck_result(odd, orders.ORDER_DETAIL_INTERVAL_JOIN_SQL)
    assert_same_rows(got, want)


def test_unmatched_matches_reference(spark, sf001):
    got = orders.order_detail_unmatched(spark, sf001)
    want = duck_result(sf001, orders.ORDER_DETAIL_UNMATCHED_SQL)
    assert len(want) > 0
    assert_same_rows(got, want)
