import random

from parcelbook.llm.substring_dedup import remove_repeats


def plain(rows, window):
    seen, out = set(), {}
    for i, text in sorted(rows):
        found = (text or "").split()
        gone = set()
        for s in range(len(found) - window + 1):
            key = tuple(found[s : s + window])
            if key in seen:
                gone.update(range(s, s + window))
            seen.add(key)
        out[i] = (len(found), len(gone), " ".join(w for j, w in enumerate(found) if j not in gone))
    return out


def test_matches_a_plain_search(documents):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(6))
    make = lambda n: [word() for _ in range(n)]
    passages = [make(n) for n in (19, 20, 21, 45, 120)]
    rows = []
    for i in range(60):
        text = make(rng.choice([0, 5, 19, 20, 60, 150]))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(passages)[rng.randrange(3) :]
        rows.append((rng.choice([i, 10_000 - i]), rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(300, None), (301, ""), (302, " ".join(["la"] * 90)), (303, " ".join(["la"] * 25 + ["x"] + ["la"] * 30))]
    rows += [(304, rows[9][1]), (305, " ".join(make(3) * 30)), (306, "É " * 30 + rows[8][1]), (307, "w" * 50_000)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(documents(rows).withColumnRenamed("lang", "places")).collect()}
    assert got == plain(rows, 20)
    assert sum(x[1] for x in got.values()) > 1000
    assert remove_repeats(documents([])).count() == 0
