"""Building small feeds for tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from parcelbook.schemas import FEED

T0 = dt.datetime(2023, 1, 1, 0, 0, 0)


def data_dir(scale: str) -> str:
    """A folder of landed tables; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def feed(spark, payloads, start_seq: int = 1, fetched_at=None):
    """A feed from payloads: dicts become JSON text, strings are kept as is.
    An item may be (seq, payload) to set the position explicitly."""
    rows = []
    seq = start_seq
    for item in payloads:
        if isinstance(item, tuple):
            seq, payload = item
        else:
            payload = item
        text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
        rows.append((seq, fetched_at or T0 + dt.timedelta(minutes=seq), text))
        seq += 1
    return spark.createDataFrame(rows, FEED)


def delivery(order_id, courier_id="c1", address="Ул. Тестовая, 1", delivery_id=None, order_ts="2023-01-10 10:00:00",
             delivery_ts="2023-01-10 10:30:00", rate=5, total=1000, tip=0, **extra):
    d = {
        "order_id": order_id,
        "order_ts": order_ts,
        "delivery_id": delivery_id or ("d" + order_id[1:] if order_id else None),
        "courier_id": courier_id,
        "address": address,
        "delivery_ts": delivery_ts,
        "rate": rate,
        "sum": total,
        "tip_sum": tip,
    }
    d.update(extra)
    return d


def sorted_rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
