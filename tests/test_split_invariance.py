"""Property: once every courier has arrived, loading a feed in any split of
batches gives the same facts and ledger as one whole load.

The feeds are random and made up for the test: repeated orders, reused
delivery ids, renamed couriers, couriers arriving after their deliveries,
bad payloads and copies of positions."""

import random

import pytest

from parcelbook.operators import ledger as L
from parcelbook.operators.star import StarSchema
from parcelbook.plans.warehouse import Warehouse

from helpers import delivery, feed


def _random_feeds(rng):
    couriers = [f"c{i}" for i in range(4)]
    deliveries = []
    for i in range(40):
        order = f"o{rng.randrange(30)}"
        day = rng.randrange(1, 28)
        month = rng.choice([1, 2, 3])
        deliveries.append(
            delivery(
                order,
                delivery_id=f"d{rng.randrange(35)}",
                courier_id=rng.choice(couriers),
                address=rng.choice(["A", "B", "B ", "C"]),
                order_ts=f"2023-0{month}-{day:02d} 1{rng.randrange(10)}:00:00",
                rate=rng.choice([1, 3, 4, 5, 5, "5", 4.7]),
                total=rng.choice([100, 250.5, "99.99", 1000]),
                tip=rng.choice([0, 5, 10.25]),
            )
        )
    deliveries.insert(5, '{"order_id": "broken"')  # truncated on purpose
    courier_rows = [{"_id": c, "name": f"name {c}"} for c in couriers]
    courier_rows.insert(2, {"_id": "c0", "name": "renamed"})
    return courier_rows, deliveries


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_gives_the_whole_load(spark, scratch, seed):
    rng = random.Random(seed)
    courier_rows, delivery_rows = _random_feeds(rng)
    cf_all = feed(spark, courier_rows)
    df_all = feed(spark, delivery_rows)
    whole = StarSchema(cf_all, df_all)
    want_facts = whole.facts
    want_ledger = L.all_months(whole.facts, whole.couriers)

    wh = Warehouse(spark, f"{scratch}/wh{seed}", hot_share=0.3)
    cuts = sorted(rng.sample(range(1, len(delivery_rows)), 2)) + [len(delivery_rows)]
    c_cuts = [1, 3, len(courier_rows)]  # couriers trail the deliveries
    for c_cut, d_cut in zip(c_cuts, cuts):
        wh.run(cf_all.where(f"seq <= {c_cut}"), df_all.where(f"seq <= {d_cut}"))
        if rng.random() < 0.5:  # a copy of the same batch
            wh.run(cf_all.where(f"seq <= {c_cut}"), df_all.where(f"seq <= {d_cut}"))
    got_facts = wh.facts()
    got_ledger = wh.ledger()
    assert got_facts.exceptAll(want_facts).count() == 0 and want_facts.exceptAll(got_facts).count() == 0
    assert got_ledger.exceptAll(want_ledger).count() == 0 and want_ledger.exceptAll(got_ledger).count() == 0
    assert want_ledger.groupBy().sum("orders_count").first()[0] == want_facts.count()
