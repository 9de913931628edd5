"""Jobs against their DuckDB reference SQL on the landed tables."""

import duckdb
import pytest

from parcelbook import jobs, reference_sql

from helpers import data_dir

NAMES = reference_sql.available()


@pytest.fixture(scope="module", params=["sf0.01", "sf0.001"])
def tables(request):
    d = data_dir(request.param)
    con = duckdb.connect()
    for t in ["courier_feed", "delivery_feed", "settled_ledger", "cursor_log"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    d, con = tables
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, d).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(reference_sql.statement(name)).fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
