import random
import re

from parcelbook.llm.decontaminate import contained_items


def shingles(text, n=5):
    found = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def test_matches_brute_force(spark, documents):
    rng = random.Random(6)
    make = lambda n: [rng.choice(["Käse", "the", "Of", "x1", "lamp", "tree"]) + str(rng.randrange(5)) for _ in range(n)]
    items = [(i, " ".join(make(rng.choice([1, 3, 5, 9, 30, 60])))) for i in range(30)] + [(90, None), (91, ""), (None, "a b c d e f")]
    rows = []
    for i in range(80):
        text = make(rng.choice([0, 20, 300, 2000]))
        for _ in range(rng.randrange(3)):
            item = rng.choice(items[:30])[1].upper().split()
            for _ in range(rng.randrange(3)):
                item[rng.randrange(len(item))] = "other"
            text[5:5] = item
        rows.append((i, "; ".join(text)))
    rows += [(200, None), (201, " ., "), (202, rows[7][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.containment, 9) for r in contained_items(documents(rows).withColumnRenamed("lang", "shingle"), bench).collect()}
    want = {}
    for i, text in rows:
        held = set().union(*(shingles(text, n) for n in range(1, 6)))  # an item of fewer than 5 words is one shingle
        for j, item in items:
            own = shingles(item)
            if j is not None and own and len(own & held) >= 0.8 * len(own):
                want[i, j] = round(len(own & held) / len(own), 9)
    assert got == want and len(want) > 30
    assert contained_items(documents([]), bench).count() == contained_items(documents(rows), bench.limit(0)).count() == 0
