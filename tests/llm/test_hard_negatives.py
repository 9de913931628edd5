import random

import numpy as np

from parcelbook.llm.hard_negatives import hard_negatives, spanning_tree

ROWS = "id long, label long, terms array<long>"


def by_hand(rows, anchors):
    rows = [r for r in rows if None not in r]
    score = lambda x, y: sum(a * b for a, b in zip(x, y))
    out = []
    for own, label, terms in anchors:
        ranked = sorted((-score(terms, t), i, tag) for i, tag, t in rows if i != own)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [(n, i) for n, i, tag in ranked if tag != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(own, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)]
    return sorted(out)


def test_equals_scoring_every_pair(spark):
    chance = random.Random(5)
    vector = lambda: [chance.randrange(-9, 10) for _ in range(chance.choice([4, 4, 6]))]
    rows = [(i, chance.randrange(3), vector()) for i in range(300)]
    rows += [(300 + i, i % 2, [9, 9, 9, 9]) for i in range(40)]  # copies, whose scores tie
    rows += [(400, 7, [1, 2, 3, 4]), (401, None, [1]), (402, 1, None), (403, 1, []), (None, 1, [5]), (404, 2, [3 * 10**8] * 4)]
    anchors = [r for r in rows if r[0] is not None and r[0] % 10 == 0]
    found = hard_negatives(spark.createDataFrame(rows, ROWS), spark.createDataFrame([*anchors, anchors[0]], ROWS))
    want = by_hand(rows, anchors)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 500


def test_no_rows_or_no_anchors_give_nothing(spark):
    empty, one = spark.createDataFrame([], ROWS), spark.createDataFrame([(1, 1, [1])], ROWS)
    assert hard_negatives(empty, empty).count() == hard_negatives(one, empty).count() == hard_negatives(one, one).count() == 0


def test_a_spanning_tree_joins_near_neighbours_from_the_root_outwards():
    order, parent, distance = spanning_tree(np.array([[0], [10], [1], [11], [3]]))
    assert order.tolist() == [0, 2, 4, 1, 3]
    assert parent.tolist() == [0, 0, 1, 2, 3]
    assert distance.tolist() == [0, 1, 2, 7, 1]
