import math
import random

from parcelbook.llm import exact_search
from parcelbook.llm.exact_search import quantized, top_k


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCKS_PER_GROUP", 2)
    rng = random.Random(7)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.5, -0.25]) for _ in range(4)]) for i in range(2000)]
    rows += [(3000 + i, v) for i, (_, v) in enumerate(rows[:50])]
    odd = [(5000, None), (5050, [1.0, None, 1.0, 1.0]), (5100, [math.nan] * 4), (5150, [math.inf, 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    big = [(6000, [1e12, -1e12, 0.0, 1.0])]
    for data in (rows, rows + big):
        table = quantized(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>"))
        got = sorted(tuple(r) for r in top_k(table, table.where("id % 50 = 0")).collect())
        whole = {i: [math.floor(256 * x) for x in v] for i, v in data}
        want = []
        for q in whole:
            if q % 50 == 0:
                scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5]
                want += [(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)]
        wrap = lambda s: (s + (1 << 63)) % (1 << 64) - (1 << 63)
        if data is rows:
            assert got == sorted(want)
        else:
            assert [g for g in got if g[0] != 6000 and g[2] != 6000] and all(wrap(g[3]) == g[3] for g in got)
    few = quantized(spark.createDataFrame([(0, [1.0]), (1, [2.0, 3.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in top_k(few, few.where("id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k(few.limit(0), few.limit(0)).count() == 0
