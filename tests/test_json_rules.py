"""The payload typing rules against a plain-Python statement of them, on
many random payloads made up for the test (odd types, nulls, missing
fields, numeric text, fractions, nested values)."""

import datetime as dt
import json
import random
import re
from parcelbook.functions import json_fields as J
from pyspark.sql import functions as F
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from parcelbook.operators import staging as S
from parcelbook.schemas import STAGED

TS = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")

VALUES = [
    "x", "", "Ул. Тестовая, 1", "  spaced  ", "5", "4.0", "4.7", "abc", "1e3", "-2.345", "12345678.91",
    0, 5, -3, 4.0, 4.7, 2.345, 1020.15, 12345678.91, 10**20, True, False, None, [1], {"k": 1},
    "2023-01-31 23:50:00", "2023-01-31 23:50:00.123456", "2023-01-31T23:50:00", "2023-02-30 10:00:00",
    "2023-01-31 23:50:00.1234567", "2023-01-31 23:50",
]
FIELDS = ["order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]


def _text(obj, name):
    v = obj.get(name)
    return v if isinstance(v, str) else None


def _ts(obj, name):
    v = _text(obj, name)
    if v is None or not TS.fullmatch(v):
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None


def _dec(obj, name, places="0.01"):
    v = obj.get(name)
    if isinstance(v, bool) or not isinstance(v, (int, float, str)):
        return None
    try:
        d = Decimal(v if isinstance(v, str) else repr(v)).quantize(Decimal(places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if not d.is_finite() or abs(d) >= Decimal(10) ** 17:
        return None
    return d


def _rate(obj):
    d = _dec(obj, "rate", "0.000000001")
    if d is None or d != d.to_integral_value() or not -(2**31) <= d < 2**31:
        return None
    return int(d)


def test_typed_fields_follow_the_rules(spark):
    rng = random.Random(7)
    payloads = []
    for i in range(400):
        obj = {"order_id": f"o{i}"}
        for name in FIELDS:
            if rng.random() < 0.85:
                obj[name] = rng.choice(VALUES)
        payloads.append(obj)
    staged = spark.createDataFrame(
        [(i + 1, p["order_id"], json.dumps(p, ensure_ascii=rng.random() < 0.5)) for i, p in enumerate(payloads)],
        STAGED,
    )
    got = {r.id: r for r in S.parse_deliveries(staged).collect()}
    for i, obj in enumerate(payloads):
        r = got[i + 1]
        assert r.delivery_id == _text(obj, "delivery_id"), obj
        assert r.courier_id == _text(obj, "courier_id"), obj
        assert r.address == _text(obj, "address"), obj
        assert r.order_ts == _ts(obj, "order_ts"), obj
        assert r.delivery_ts == _ts(obj, "delivery_ts"), obj
        assert r.sum == _dec(obj, "sum"), obj
        assert r.tip_sum == _dec(obj, "tip_sum"), obj
        assert r.rate == _rate(obj), obj
        assert r.order_ok == (r.order_ts is not None and r.sum is not None)


def test_near_whole_ratings_and_trailing_newlines_are_invalid(spark):
    rows = [('{"rate": 4.9999999999, "t": "2023-01-01 00:00:00\\n"}',), ('{"rate": 5.0, "t": "2023-01-01 00:00:00"}',)]
    parsed = J.with_parsed(spark.createDataFrame(rows, "payload string"), "payload")
    got = parsed.select(J.whole_number(F.col("_v"), "rate").alias("rate"), J.timestamp(F.col("_v"), "t").isNull().alias("no_time")).collect()
    assert [tuple(r) for r in got] == [(None, True), (5, False)]


def test_numbers_are_typed_with_one_look_at_their_kind(spark):
    assert str(J.decimal(F.col("_v"), "sum")).count("schema_of_variant") == 1
    assert str(J.whole_number(F.col("_v"), "rate")).count("schema_of_variant") <= 2


def test_equal_objects_have_one_canonical_text(spark):
    """Made-up objects; those in a row are equal, those in different rows are not."""
    long = "123456789012345678901234567890123456789012"
    groups = [
        ['{"a":100}', '{"a":1e2}', '{ "a": 100.0 }'], ['{"a":1.5}', '{"a":1.50}', '{"a":15E-1}'], ['{"a":0}', '{"a":-0}', '{"a":0.00}'], ['{"a":"1e2"}'],
        [f'{{"a":{long}}}', f'{{"a":{long}.0}}'], [f'{{"a":{long[:-1]}3}}'], ['{"a":1e999999}'], ['{"a":0.1}'],
        ['{"b":"x\\u001f\\n\\"1.5\\\\","a":[1e2,null,true]}', '{"a":[100,null,true],"b":"x\\u001F\\u000a\\"1.5\\\\"}'],
        ['{"/":"\\u0410\\u007f\\ud83d\\ude00","n":1.0}', '{"n":1,"/":"А\x7f😀"}'],
    ]
    rows = [(i, text) for i, group in enumerate(groups) for text in group]
    found = spark.createDataFrame(rows, "i int, payload string").select("i", J.canonical(F.col("payload")).alias("c")).distinct().collect()
    assert len(found) == len({r.c for r in found}) == len(groups)
    read = lambda text: json.loads(text, parse_float=Decimal, parse_int=Decimal)
    assert all(read(r.c) == read(groups[r.i][0]) for r in found)
