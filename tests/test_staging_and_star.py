"""Landing and star-schema rules on small hand-made feeds.

All payloads here are made up for the tests."""

from decimal import Decimal as Dm

from parcelbook.operators import dimensions as D
from parcelbook.operators import staging as S
from parcelbook.operators.star import StarSchema

from helpers import delivery, feed, sorted_rows


def test_first_arrival_wins_and_bad_rows_are_quarantined(spark):
    f = feed(spark, [
        {"_id": "c1", "name": "Анна"},
        {"_id": "c1", "name": "Анна Другая"},  # a rename: ignored
        '{"_id": "c2", "name": "Бор',  # truncated JSON
        {"name": "без ключа"},
        {"_id": 5, "name": "numeric key"},
        '["not", "an", "object"]',
        (2, {"_id": "c1", "name": "Анна Другая"}),  # a copy of position 2
        (8, {"_id": "c3", "name": "Аня", "status": "active"}),
    ])
    staged = S.stage_couriers(f)
    assert sorted_rows(staged, "id", "object_key") == [(1, "c1"), (8, "c3")]
    bad = S.quarantine(f, "_id")
    assert sorted_rows(bad, "seq", "reason") == [(3, "unparsable"), (4, "missing_key"), (5, "missing_key"), (6, "unparsable")]
    dims = D.dim_couriers(staged)
    assert sorted_rows(dims) == [(1, "c1", "Анна"), (8, "c3", "Аня")]


def test_typed_fields_and_tolerated_variants(spark):
    f = feed(spark, [
        delivery("o1", rate="5", total="1020.15", tip=None),
        delivery("o2", rate=4.7),
        delivery("o3", total="abc"),
        delivery("o4", order_ts="2023-01-10 10:00:00.123456", rate=5.0, total=12345678.91),
        delivery("o5", order_ts="2023-01-10T10:00:00"),
        delivery("o6", total=2.345, comment="extra field"),
        delivery("o7", rate=True),
    ])
    p = S.parse_deliveries(S.stage_deliveries(f)).orderBy("id").collect()
    by = {r.order_id: r for r in p}
    assert by["o1"].rate == 5 and by["o1"].sum == Dm("1020.15") and by["o1"].tip_sum is None
    assert by["o2"].rate is None and by["o2"].delivery_ok is False
    assert by["o3"].sum is None and by["o3"].order_ok is False
    assert by["o4"].rate == 5 and by["o4"].sum == Dm("12345678.91") and by["o4"].order_ts.microsecond == 123456
    assert by["o5"].order_ts is None
    assert by["o6"].sum == Dm("2.35")
    assert by["o7"].rate is None


def _facts_for(spark, couriers, deliveries):
    s = StarSchema(feed(spark, couriers), feed(spark, deliveries))
    return s, s.facts


def test_repeated_address_second_delivery_and_shared_delivery_id(spark):
    couriers = [{"_id": "c1", "name": "Анна"}]
    deliveries = [
        delivery("o1", delivery_id="d1", address="A"),
        delivery("o1", delivery_id="d2", address="B"),  # second delivery of o1: dropped at staging
        delivery("o2", delivery_id="d1", address="A"),  # reuses d1: one delivery row, one fact for o1
        delivery("o3", delivery_id="d3", address="A "),  # trailing space: another address
    ]
    s, facts = _facts_for(spark, couriers, deliveries)
    assert sorted_rows(s.staged_deliveries, "id", "object_key") == [(1, "o1"), (3, "o2"), (4, "o3")]
    assert sorted_rows(s.addresses) == [(1, "A"), (4, "A ")]
    assert sorted_rows(s.orders, "id", "order_id") == [(1, "o1"), (3, "o2"), (4, "o3")]
    assert sorted_rows(s.deliveries, "id", "delivery_id") == [(1, "d1"), (4, "d3")]
    assert sorted_rows(facts, "id", "order_id", "courier_id", "address_id") == [(1, 1, 1, 1), (4, 4, 1, 4)]


def test_missing_dimensions_hold_facts(spark):
    couriers = [{"_id": "c1", "name": "Анна"}, {"_id": "c2", "name": None}]
    deliveries = [
        delivery("o1"),
        delivery("o2", courier_id="c9"),  # never arrives
        delivery("o3", courier_id="c2"),  # courier with a null name is not loaded
        delivery("o4", address=None),
        delivery("o5", total="abc"),  # invalid order
    ]
    s, facts = _facts_for(spark, couriers, deliveries)
    assert sorted_rows(facts, "id") == [(1,)]
    held = sorted_rows(s.held, "id", "order_missing", "courier_missing", "address_missing")
    assert held == [(2, False, True, False), (3, False, True, False), (4, False, False, True), (5, True, False, False)]


def test_keys_are_found_without_the_payloads(spark):
    f = feed(spark, [delivery("o1"), delivery("o2"), delivery("o1", total=7)])
    keys = S.stage_deliveries(f).select("id", "object_key")
    shuffled = keys._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[1].splitlines()[0]
    assert "fetched_at" not in shuffled and "object_value" not in shuffled
    assert sorted_rows(keys) == [(1, "o1"), (2, "o2")]
