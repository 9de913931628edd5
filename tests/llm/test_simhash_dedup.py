import random

import xxhash

from parcelbook.llm.simhash_dedup import near_duplicates, similar_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most):
    found = {}
    for i in sorted(prints):
        if i in found:
            continue
        todo, found[i] = [i], i
        while todo:
            x = todo.pop()
            for j in prints:
                if j not in found and (prints[x] ^ prints[j]).bit_count() <= most:
                    found[j] = i
                    todo.append(j)
    return found


def test_documents_match_a_brute_force_search(documents):
    rng = random.Random(1)
    word = lambda: rng.choice(["Ab", "the", "é", "zz9", "Of", "lamp", "x.", "tree"]) + str(rng.randrange(9))
    rows = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 3, 40, 300])))) for i in range(60)]
    rows += [(100 + i, rows[i * 3][1].replace("the1", "THE1", 1) + " \n end") for i in range(20)]
    rows += [(200, None), (201, " \t\n"), (202, rows[5][1]), (203, "a" * 100_000)]
    got = {r.doc_id: r for r in near_duplicates(documents(rows).withColumnRenamed("lang", "component")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_components(prints, 4)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    assert near_duplicates(documents([])).count() == 0


def test_groups_match_brute_force_on_chains_and_large_balls(spark):
    rng = random.Random(2)
    prints = set()
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(40):
            prints.add(x)
            y = x
            for b in rng.sample(range(64), rng.choice([1, 4, 5, 6])):
                y ^= 1 << b
            x = y if rng.random() < 0.5 else x
            prints.add(y)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    got = {r.bits: r.component for r in similar_groups(spark.createDataFrame([(signed(x),) for x in prints], "bits long")).collect()}
    want = plain_components({signed(x): x for x in prints}, 4)
    for x in want:
        got.setdefault(x, x)
    assert len(set(want.values())) == len(set(got.values())) == len({(want[x], got[x]) for x in want})
