import hashlib
import random
import re
from collections import defaultdict

from parcelbook.llm import conversation_trie
from parcelbook.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"  # with a column named like one of the result


def by_hand(rows, ids=()):
    """Every opening and the conversations that begin with it."""
    spoken = {c: [] for c in ids} | {r[0]: [] for r in rows if r[0] is not None}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            spoken[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, turns in spoken.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    out = []
    for opening, who in members.items():
        below = [k for k in members if k[: len(opening)] == opening]
        children = [k for k in below if len(k) == len(opening) + 1]
        leaves = [k for k in below if not any(j[:-1] == k for j in below if j)]
        words = sum((len(members[k]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) for k in below if k)
        ends = ",".join(str(c) for c in sorted(who) if len(spoken[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        out.append((min(who), len(opening), parent, len(who), len(children), len(leaves), words, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_equals_listing_every_opening(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "RANGE", 8)
    chance = random.Random(2)
    rows = [(c, t, chance.choice("ab"), chance.choice(["x", "y z", None]), "") for c in range(60) for t in range(chance.randrange(1, 5))]
    rows += [(c, t, "a", "once more", "") for c in range(100, 140) for t in range(3)]  # one opening that many share
    rows += [(200, t, "a", "b", "") for t in range(70)]  # a long conversation
    rows += [(201, None, None, None, None), (201, 5, "a", "b", ""), (201, 5, "a", "b", ""), (202, 1, "ab", "c", ""), (203, 1, "a", "bc", ""), (None, 1, "a", "b", "")]
    ids = spark.createDataFrame([(300,), (1,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    assert sorted(map(tuple, found.collect()), key=repr) == by_hand(rows, [300])


def test_without_conversations_there_is_no_root(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
