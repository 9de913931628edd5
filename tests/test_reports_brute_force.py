"""Jobs without an exact SQL statement, checked against brute force in Python."""

import json
import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from parcelbook import jobs

from helpers import data_dir


@pytest.fixture(scope="module")
def d():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def facts(spark, d):
    return jobs.fct_deliveries(spark, d).collect()


def _month(ts):
    return ts.year, ts.month


def test_distinct_addresses_within_five_percent(spark, d, facts):
    exact = defaultdict(set)
    for f in facts:
        exact[_month(f.order_ts)].add(f.address_id)
    got = {(r.settlement_year, r.settlement_month): r.distinct_addresses
           for r in jobs.approx_distinct_addresses(spark, d).collect()}
    assert set(got) == set(exact)
    for m, ids in exact.items():
        assert abs(got[m] - len(ids)) <= 0.05 * len(ids)


def test_delivery_time_quantiles_rank_tolerance(spark, d, facts):
    minutes = defaultdict(list)
    for f in facts:
        minutes[_month(f.order_ts)].append((f.delivery_ts - f.order_ts).total_seconds() / 60)
    got = {(r.settlement_year, r.settlement_month): r for r in jobs.delivery_time_quantiles(spark, d).collect()}
    assert set(got) == set(minutes)
    for m, values in minutes.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v - 1e-9) + 1
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - 0.005 * n - 1 <= target <= hi + 0.005 * n + 1, (m, q, v)


def test_hot_addresses_follow_the_share_rules(spark, d, facts):
    counts = Counter(f.address_id for f in facts)
    total = len(facts)
    got = {r.address_id: r for r in jobs.approx_hot_addresses(spark, d).collect()}
    for address_id, n in counts.items():
        if n >= 0.01 * total:
            assert address_id in got
        if n < 0.005 * total:
            assert address_id not in got
    for address_id, r in got.items():
        assert abs(r.deliveries - counts[address_id]) <= 0.001 * total


def test_surrogate_keys_laws(spark, d):
    rows = jobs.surrogate_keys(spark, d, stored_max=500).collect()
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > 500
    ordered = sorted(rows, key=lambda r: r.first_seen)
    assert all(a.id < b.id for a, b in zip(ordered, ordered[1:]))
    assert len(rows) == jobs.dim_addresses(spark, d).count()


def test_canonical_json_laws(spark, d):
    rows = jobs.canonical_json(spark, d).collect()
    feed = {r.seq: r.payload for r in spark.read.parquet(f"{d}/courier_feed.parquet").collect()}
    by_object = defaultdict(set)
    for r in rows:
        obj = json.loads(r.canonical)
        assert obj == json.loads(feed[r.seq])
        by_object[json.dumps(obj, sort_keys=True, ensure_ascii=False)].add(r.canonical)
    assert all(len(texts) == 1 for texts in by_object.values())
    assert len({r.canonical for r in rows}) == len(by_object)


def test_address_variants_match_python_folding(spark, d):
    addresses = jobs.dim_addresses(spark, d).collect()
    groups = defaultdict(list)
    for a in addresses:
        groups[" ".join(unicodedata.normalize("NFC", a.address).split())].append(a.id)
    want = {(i, f, min(ids)) for f, ids in groups.items() if len(ids) > 1 for i in ids}
    got = {(r.address_id, r.folded, r.group_min_id) for r in jobs.address_variants(spark, d).collect()}
    assert got == want
